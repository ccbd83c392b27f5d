"""Writers: the partitioned blocklist table, tab-separated reports and JSON Lines.

Writers emit part files in parallel (one per task) instead of a single file through one
task; ``sort_by`` keeps the part files in a stated order when the order matters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyline.functions.text import tsv_escape
from supplyline.operators.blocklist import search
from supplyline.operators.sync import with_block_month
from supplyline.schemas import BLOCKLIST, ENTRY_COLUMNS


def write_blocklist(entries: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write blocklist rows as Parquet partitioned by ``blocked_month``.

    Rows are range-partitioned on (month, time), so tasks stay balanced even when one
    month holds most rows, and each task writes files for only one or two months.

    Writing a new location and switching readers to it is how a re-sync replaces the table:
    Parquet has no in-place delete, and overwriting a table that is being read is unsafe.
    """
    (
        with_block_month(entries.select(*ENTRY_COLUMNS))
        .repartitionByRange("blocked_month", "blocked_at")
        .write.mode(mode)
        .partitionBy("blocked_month")
        .parquet(path)
    )


def read_blocklist(spark, path: str, since: _dt.date | str | None = None, until: _dt.date | str | None = None) -> DataFrame:
    """Read a table written by :func:`write_blocklist` (partition column dropped).

    ``since`` and ``until`` bound the UTC date of ``blocked_at``, both inclusive. Only the months
    between them are read; with either of them, undated entries are left out.
    """
    schema = T.StructType(BLOCKLIST.fields + [T.StructField("blocked_month", T.StringType())])
    entries = spark.read.schema(schema).parquet(path)
    if since is not None:
        entries = entries.where(F.col("blocked_month") >= str(since)[:7])
    if until is not None:
        entries = entries.where(F.col("blocked_month") <= str(until)[:7])
    return search(entries, since=since, until=until).select(*ENTRY_COLUMNS)


def tsv_lines(df: DataFrame, columns: list[str]) -> Column:
    """One tab-separated line of ``columns`` (strings), each cell backslash-escaped."""
    return F.concat_ws("\t", *[tsv_escape(F.col(c).cast("string")) for c in columns])


def write_tsv(df: DataFrame, columns: list[str], path: str, sort_by: list[Column] | None = None,
              header: bool = True) -> None:
    """Write tab-separated text part files; with ``header`` a first header part is added."""
    out = df
    if sort_by:
        out = out.orderBy(*sort_by)
    lines = out.select(tsv_lines(out, columns).alias("value"))
    if header:
        head = df.sparkSession.createDataFrame([("\t".join(columns),)], "value string")
        lines = head.union(lines)
    lines.write.mode("errorifexists").text(path)


def write_json_lines(df: DataFrame, json_col: str, path: str, sort_by: list[Column] | None = None) -> None:
    """Write one JSON text per line, part files in ``sort_by`` order when given."""
    out = df.orderBy(*sort_by) if sort_by else df
    out.select(F.col(json_col).alias("value")).write.mode("errorifexists").text(path)
