"""Syncs are repeatable, and the writers round-trip."""

import glob
import os

from pyspark.sql import functions as F
from supplyline.sinks import read_blocklist, write_blocklist, write_tsv
from supplyline.sources.tables import read_table
from tests.helpers import rows_of


def test_blocklist_round_trip(spark, sf001, tmp_dir):
    stored = read_table(spark, sf001, "blocklist_cache")
    path = os.path.join(tmp_dir, "blocklist")
    write_blocklist(stored, path)
    assert rows_of(read_blocklist(spark, path)) == rows_of(stored)
    assert glob.glob(os.path.join(path, "blocked_month=2026-01", "*.parquet"))


def test_tsv_report_escapes(spark, tmp_dir):
    # Made-up report cells holding tabs, line breaks and backslashes.
    df = spark.createDataFrame([(1, "a\tb", "c\nd\\e"), (2, "x", "y\rz")], "n long, p string, q string")
    path = os.path.join(tmp_dir, "report")
    write_tsv(df, ["p", "q"], path, [F.col("n")])
    lines = [r[0] for r in spark.read.text(path).collect()]
    assert sorted(lines) == sorted(["p\tq", "a\\tb\tc\\nd\\\\e", "x\ty\\rz"])
