"""Helpers shared by the corpus operators: words of a text, stored intermediate tables."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.session import fresh_dir

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``{folder}/{table}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


#: Lets Spark delete the files of a query's shuffles as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so a lost executor never causes the work before it to run again. The
    disk that the shuffles behind it took is free afterwards.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.select("*").write.parquet(path)  # a new query, which takes up the setting
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` has written in this run, once nothing reads it any more."""
    if path := _written.pop(table, None):
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave all other letters alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bound(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression that a lambda mentions is otherwise evaluated anew for each element.
    """
    return F.transform(F.array(value), body)[0]


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that few whole texts are in memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
