"""Readers for the site's tables and landed log files.

Tables are Parquet, one folder or file per table, read with fixed schemas
where the jobs depend on the column types.  Column pruning and filter
pushdown reach the scan because every reader returns a plain lazy DataFrame.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.session import file_system


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` as a stream of its files: one file, or a folder of them like :func:`read_table` reads.
    A missing table is an error, not an empty stream."""
    path = table_path(folder, name)
    files, where = file_system(spark, path)
    reader = spark.readStream.schema(schema)
    if files.getFileStatus(where).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


SCAN_PARTITIONS = "spark.logweave.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows to as many partitions as ``spark.logweave.scanPartitions`` says.

    Parsing JSON dominates the cost of every job, and a Parquet file with a
    single row group is read by a single task.  For such files, set this to the
    number of cores.  Without the setting, the scan keeps its own splits and no
    text is shuffled.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def log_lines(spark: SparkSession, folder: str, spread_rows: bool = True) -> DataFrame:
    """``line_id, file_name, line_no, line``: one row per line of a landed log file.

    With ``spread_rows=False`` the scan is returned as is, for callers that
    filter it first and spread only what they keep."""
    df = read_table(spark, folder, "log_lines")
    return spread(df) if spread_rows else df


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, host, arrived_at, encoding``: one row per upload notice."""
    return read_table(spark, folder, "landing_files")


def visit_messages(spark: SparkSession, folder: str) -> DataFrame:
    """``partition, offset, msg_key, payload, publish_ts``: one row per delivered message."""
    return spread(read_table(spark, folder, "visit_messages"))


def visitor_pool(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visitor_pool")


def ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ip_ranges")


def read_landed_text(spark: SparkSession, folder: str, pattern: str = "*.out") -> DataFrame:
    """Every line of every file matching ``pattern`` in ``folder`` (not recursive), as
    ``file_name, line``.  Blank lines are kept, so that they fail validation.
    A folder with no matching file is an error, not an empty input.

    Text splits are read in parallel; line numbers are not recoverable from a
    split file without a shuffle, so jobs that need them read ``log_lines``.
    """
    return _text_lines(spark, f"{folder.rstrip('/')}/{pattern}")


def _text_lines(spark: SparkSession, *paths: str) -> DataFrame:
    # Only a line feed ends a line; a carriage return may be part of a record.
    return spark.read.text(list(paths), lineSep="\n").select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


PACKED_NAMES = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst", ".zstd")  # endings that Spark's text reader unpacks
READ_BYTES = 1 << 22


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of whole files in ``content``, a few megabytes at a time."""
    def lines_of(content: memoryview, packed: bool) -> Iterator[list[bytes]]:
        inflate, rest = zlib.decompressobj(31), b""
        for start in range(0, len(content), READ_BYTES):
            data = content[start:start + READ_BYTES]
            while data:
                out = inflate.decompress(data, READ_BYTES) if packed else data
                data = inflate.unconsumed_tail if packed else b""
                if packed and inflate.eof:  # a packed file may consist of several parts
                    data, inflate = inflate.unused_data, zlib.decompressobj(31)
                *whole, rest = (rest + bytes(out)).split(b"\n")
                yield whole
        if packed:
            rest += inflate.flush()
        yield [rest] if rest else []

    for batch in batches:
        for name, packed, content in zip(*(batch.column(c) for c in ("file_name", "packed", "content"))):
            for lines in lines_of(memoryview(content.as_buffer()), packed.as_py()):
                texts = pa.array([x.decode("utf-8", "replace") for x in lines], pa.string())
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(texts)), texts], ["file_name", "line"])


def noticed_lines(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """``file_name, line``: every line of the files in ``files``, read from their paths below ``folder``.

    ``file_name`` is exactly as given.  ``encoding`` alone decides whether a file is
    unpacked: ``json-lines+gzip`` is, whatever its name ends in.  Plain files are
    read in splits; packed ones by one task each.  A missing file is an error.
    Only the files' names reach Spark's driver."""
    files_of, where = file_system(spark, folder)
    root = files_of.makeQualified(where).toUri().getRawPath().rstrip("/")
    given = [(r.file_name, r.encoding.endswith("+gzip")) for r in files.select("file_name", "encoding").collect()]
    path = lambda name: f"{folder.rstrip('/')}/" + re.sub(r"([{}\[\]*?\\])", r"\\\1", name)
    # Spark gives paths as URLs, in which a plus sign stands for itself.
    below = F.substring(F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", ""), len(root) + 2, 1 << 30)
    name = F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))
    plain = [n for n, packed in given if not packed and not n.endswith(PACKED_NAMES)]
    whole = [(n, packed) for n, packed in given if packed or n.endswith(PACKED_NAMES)]
    found = spark.createDataFrame([], "file_name string, line string")
    if plain:
        texts = spark.read.text([path(n) for n in plain], lineSep="\n")
        found = texts.select(name.alias("file_name"), F.col("value").alias("line"))
    if whole:
        raw = spark.read.format("binaryFile").load([path(n) for n, _ in whole]).select(name.alias("file_name"), "content")
        packed = F.broadcast(spark.createDataFrame(whole, "file_name string, packed boolean"))
        found = found.unionByName(raw.join(packed, "file_name").mapInArrow(_unpacked, "file_name string, line string"))
    return found
