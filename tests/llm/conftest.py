"""Small tables with odd rows that every operator must take."""

import pytest

LONG = " ".join(f"word{i % 997} tail{i % 13}" for i in range(6000))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty and very long texts, repeated rows, a null key, and columns named like those the operators add."""
    text = "The quick brown fox jumps over the lazy dog and then it runs home to its den near the old mill by the river."
    rows = [(1, text, "en", "a", 7), (2, text, "en", "a", 7), (2, text, "en", "a", 7), (3, None, None, None, None),
            (4, "", "en", "a", 0), (5, LONG, "en", "b", 1), (None, "Nobody knows this one", "en", None, 2), (6, " \n\t ", None, "b", 3)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").selectExpr(
        "*", "1 as n_words", "2 as kept", "3 as fp", "4 as score", "5 as items", "6 as found", "7 as size", "8 as shard", "9 as n_pseudonyms")
