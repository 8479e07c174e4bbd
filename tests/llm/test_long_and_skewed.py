"""Very long texts, pages of little else than shared lines, languages without word lists, and texts with many copies."""

import random
import time
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from logweave.llm import char_models, line_frequency, main_text, pseudonyms, queries, repeated_spans, sharding

SCHEMA = "doc_id bigint, text string, source string"


def prose(pick, n):
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(6)) for _ in range(n))


@pytest.mark.parametrize("shared, own", [(60, 30), (240, 30), (400, 25)])
def test_pages_of_shared_lines_are_rejected_and_copies_stay(spark, shared, own):
    pick = random.Random(shared)
    furniture = [prose(pick, 20) for _ in range(shared // 20)]
    article = [prose(pick, 20) for _ in range(15)]
    rows = [(i, "\n".join([*furniture, prose(pick, own)]), "pages") for i in range(60)]
    for i in range(200):  # one article in many copies, each with a word changed and a greeting of its own
        lines = [x.split() for x in article]
        lines[i % 15][i % 20] = prose(pick, 1)
        rows.append((1000 + i, "\n".join([*map(" ".join, lines), f"Hello {prose(pick, 1)}"]), "articles"))
    got = {r.doc_id: r for r in line_frequency.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, source in rows:
        assert (got[i].kept, got[i].clean_text) == ((True, text) if source == "articles" else (False, text.split("\n")[-1]))


def test_copies_of_a_text_share_a_shard(spark):
    rows = [(i, f"text number {i % 100} " * 5, "s") for i in range(4000)]
    for ranges in (4, 32, 200):
        places = defaultdict(set)
        for r in sharding.shard_by_bytes(spark.createDataFrame(rows, SCHEMA), 8, ranges=ranges).collect():
            places[r.text_crc32].add(r.shard)
        assert len(places) == 100 and sum(len(s) > 1 for s in places.values()) <= 7


def test_unlabelled_documents_have_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id bigint, text string, lang string").selectExpr("*", "true AS learn")
    got = char_models.learn_and_score(docs, "learn").collect()
    assert [(r.lang_pred, r.score, r.bits, r.trusted) for r in got] == [("und", 0.0, None, False)] * 2
    assert char_models.learn_and_score(docs.limit(0), "learn").count() == 0


def test_long_lines_take_seconds():
    """Made-up lines of a megabyte, with and without values to replace."""
    replace, restore = pseudonyms.replacer(b"k" * 32), pseudonyms.replacer(b"k" * 32, back=True)
    start = time.process_time()
    for text, values in (("z" * 1_000_000 + "1", 0), ("0123456789abcdef" * 60_000, 1), ("anna.b@example.org, " * 50_000, 50_000),
                         ("." * 1_000_000 + "@", 0), ("x" * 5000 + "@example.org", 1)):
        new, n = replace(text)
        assert n == values and len(new) == len(text) and restore(new)[0] == text and (new != text) == (n > 0)
    assert main_text.main_blocks(main_text.blocks_of("<p>Text.</p>" + "<a " * 300_000)) is not None
    assert time.process_time() - start < 30


def test_sessions_without_a_key_get_a_random_one(spark):
    spark.conf.unset(queries.PSEUDONYM_KEY)
    first = queries.pseudonym_key(spark)
    assert queries.pseudonym_key(spark) == first
    spark.conf.unset(queries.PSEUDONYM_KEY)
    assert queries.pseudonym_key(spark) != first


@pytest.mark.parametrize("sentences", [
    "Сегодня утром жители города увидели первый снег, который выпал раньше обычного срока. Дети радовались и играли во дворах до вечера.",
    "今天早上市民看到了今年的第一场雪，比往年来得更早。孩子们在院子里一直玩到很晚才回家。",
    "في صباح اليوم شاهد سكان المدينة أول ثلوج هذا العام التي هطلت قبل موعدها المعتاد. لعب الأطفال في الساحات حتى وقت متأخر من المساء.",
    "Questa mattina gli abitanti della città hanno visto la prima neve. I bambini giocavano felici nei cortili fino a tarda sera.",
])
def test_articles_in_any_language_are_found_next_to_links(sentences):
    links = "<ul>" + "".join(f"<li><a href='/{i}'>{sentences[:20]}</a></li>" for i in range(15)) + "</ul>"
    page = f"{links}<div><h2>{sentences[:15]}</h2><p>{sentences}</p><p>{sentences[::-1]}</p><p>{sentences}</p></div>{links}"
    assert main_text.main_blocks(main_text.blocks_of(page))[-3:] == [sentences, sentences[::-1], sentences]


def test_copies_of_a_text_leave_no_more_to_compare(spark, monkeypatch):
    rng = random.Random(4)
    made_up = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, one, other = made_up(400), made_up(300), made_up(300)
    written, covered = [], repeated_spans._covered
    monkeypatch.setattr(repeated_spans, "_covered", lambda *given: written.append(covered(*given).persist()) or written[-1])

    def runs_with(copies: int) -> int:
        written.clear()
        docs = [(0, one + passage + one)] + [(i + 1, other + passage + other) for i in range(copies)]
        rows = repeated_spans.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
        assert {r.doc_id: r.n_removed for r in rows if r.doc_id > 1} == {i: 1000 for i in range(2, copies + 1)}
        assert {r.doc_id: r.n_removed for r in rows if r.doc_id < 2}[1] >= 400
        return written[-1].count()

    assert runs_with(30) == runs_with(1) > 0


def test_covering_long_texts_takes_little_memory():
    texts = pa.array([random.Random(5).randbytes(3 << 20)], pa.binary())
    tracemalloc.start()
    try:
        for data, ends, _, _ in repeated_spans._pieces(texts, 50):
            cover = repeated_spans.Cover(data, ends, 50)
            cover.ranks(np.arange(len(cover.first)))
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()
