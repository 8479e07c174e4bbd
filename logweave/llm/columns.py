"""Helpers shared by the operators: working columns that never clash with a table's own."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import file_system, work_path

# White space as the word rules define it: space and the control characters tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Working names for ``df``: each name, with underscores added until no column has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def quoted(name: str) -> Column:
    """The column of this exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def words_of(text: Column) -> Column:
    """The text's runs of characters other than :data:`SPACES`, in order."""
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))  # plain replacements are faster than a pattern
    return F.array_remove(F.split(text, " "), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared work folder and read again; much smaller there than a checkpoint."""
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def stored_briefly(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a table that is removed at the end of the block."""
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield df.sparkSession.read.parquet(path)
    finally:
        files, where = file_system(df.sparkSession, path)
        files.delete(where, True)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Jobs within drop their shuffle files when they end, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
