"""Sinks: the per-visitor text report, schema-conformed table appends, and event-log text files."""

from __future__ import annotations

import json
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def python_repr_text(c: Column) -> Column:
    """Quote a string the way Python's ``repr`` does: single quotes unless the
    text holds a single quote and no double quote; backslash, the chosen quote,
    newline, carriage return and tab escaped.  Null prints as ``None``."""
    esc = F.regexp_replace(c, r"\\", r"\\\\")
    esc = F.regexp_replace(F.regexp_replace(F.regexp_replace(esc, "\n", r"\\n"), "\r", r"\\r"), "\t", r"\\t")
    use_double = c.contains("'") & ~c.contains('"')
    single = F.concat(F.lit("'"), F.regexp_replace(esc, "'", r"\\'"), F.lit("'"))
    double = F.concat(F.lit('"'), esc, F.lit('"'))
    return F.when(c.isNull(), F.lit("None")).otherwise(F.when(use_double, double).otherwise(single))


def visitor_report_lines(report: DataFrame) -> DataFrame:
    """One text line per visitor row, as a Python dict literal:
    ``{'id': '...', 'page_views': n, 'total_bytes': n, 'max_bytes': n, 'min_bytes': n}``."""
    def num(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("None"))

    return report.select(
        F.concat(
            F.lit("{'id': "), python_repr_text(F.col("id")),
            F.lit(", 'page_views': "), num("page_views"),
            F.lit(", 'total_bytes': "), num("total_bytes"),
            F.lit(", 'max_bytes': "), num("max_bytes"),
            F.lit(", 'min_bytes': "), num("min_bytes"),
            F.lit("}"),
        ).alias("value")
    )


def write_text_report(report: DataFrame, out_root: str, run_ms: int | None = None) -> str:
    """Write the per-visitor report as dict-style text lines into ``<out_root>/<run_ms>``,
    where ``run_ms`` is the run's start time in epoch milliseconds.  Returns the folder."""
    run_ms = int(time.time() * 1000) if run_ms is None else int(run_ms)
    path = f"{out_root.rstrip('/')}/{run_ms}"
    visitor_report_lines(report).write.mode("errorifexists").text(path)
    return path


_SIMPLE_TYPES = {
    "STRING": T.StringType(), "INTEGER": T.LongType(), "INT64": T.LongType(), "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(), "BOOLEAN": T.BooleanType(), "BOOL": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(), "DATE": T.DateType(),
}


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    """Read a target schema from a JSON file on any file system that Spark can reach.

    Accepts Spark's own schema JSON (``{"type": "struct", "fields": [...]}``),
    or a list of ``{"name": ..., "type": ...}`` columns (optionally under a
    ``"fields"`` key) with warehouse type names such as STRING and INTEGER.
    """
    spec = json.loads(spark.read.text(path, wholetext=True).first()[0])
    if isinstance(spec, dict) and spec.get("type") == "struct":
        return T.StructType.fromJson(spec)
    cols = spec["fields"] if isinstance(spec, dict) else spec
    fields = []
    for c in cols:
        kind = str(c["type"]).upper()
        dtype = _SIMPLE_TYPES.get(kind) or T._parse_datatype_string(c["type"])
        fields.append(T.StructField(c["name"], dtype, True))
    return T.StructType(fields)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit rows to ``schema``: columns in its order and types, missing columns as null,
    unknown columns dropped."""
    have = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def append_to_table(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Create ``table`` if it does not exist, then append the rows.

    ``table`` is a catalog name, or a folder path when it contains a ``/``."""
    if "/" in table:
        df.write.mode("append").format(fmt).save(table)
    else:
        df.write.mode("append").format(fmt).saveAsTable(table)


def read_target(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by :func:`append_to_table`."""
    if "/" in table:
        return spark.read.format(fmt).load(table)
    return spark.table(table)
