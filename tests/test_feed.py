"""Feed pages: validation, scanning, raw export and the refusal of error pages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from supplyline.schemas import FEED_PAGES
from supplyline.sources import feed

T0 = dt.datetime(2026, 3, 1)


def pages(spark, rows):
    data = [(eco, no, body, T0 + dt.timedelta(seconds=s)) for eco, no, body, s in rows]
    return spark.createDataFrame(data, FEED_PAGES)


# Made-up feed bodies: error objects, HTML, truncated JSON and unusual items.
VALID = ['{"items":[]}', '{"items":null}', '{"items":[{}]}', '{"items":[],"nextPageToken":"t"}']
INVALID = ['{"code":16,"message":"unauthenticated"}', '[1]', '<html>oops</html>', '{"items":[{"a":1}',
           '{"items":"oops"}', '{"x":1}', '']


def test_validity(spark):
    rows = [("npm", i, b, 0) for i, b in enumerate(VALID + INVALID)]
    report = {r["page_no"]: r for r in feed.page_report(pages(spark, rows)).collect()}
    for i in range(len(VALID)):
        assert report[i]["valid"] is True, VALID[i]
    for i in range(len(VALID), len(VALID) + len(INVALID)):
        r = report[i]
        assert (r["valid"], r["n_items"], r["has_next"]) == (False, None, None), INVALID[i - len(VALID)]
    assert report[0]["n_items"] == 0 and report[1]["n_items"] == 0 and report[2]["n_items"] == 1
    assert report[3]["has_next"] is True and report[0]["has_next"] is False


def test_latest_fetch_wins_and_retries(spark):
    rows = [
        ("npm", 0, '{"code":16}', 0), ("npm", 0, '{"items":[{"packageName":"a"}]}', 5),  # repaired
        ("npm", 1, '{"items":[{"packageName":"b"}]}', 0), ("npm", 1, '{"items":[', 5),  # broken later
        ("npm", 2, '{"items":[{"packageName":"c"}]}', 0), ("npm", 2, '{"items":[{"packageName":"c"}]}', 0),
    ]
    df = pages(spark, rows)
    report = {r["page_no"]: r for r in feed.page_report(df).collect()}
    assert (report[0]["valid"], report[0]["retried"], report[0]["attempts"]) == (True, True, 2)
    assert (report[1]["valid"], report[1]["retried"]) == (False, False)
    assert (report[2]["valid"], report[2]["attempts"], report[2]["retried"]) == (True, 2, False)
    scanned = feed.scan_feed(df).collect()
    assert sorted((r["page_no"], r["package_name"]) for r in scanned) == [(0, "a"), (2, "c")]
    health = {r["ecosystem"]: r["complete"] for r in feed.ecosystem_completeness(feed.validated_pages(df)).collect()}
    assert health == {"npm": False}


def test_item_fields(spark):
    item = {"packageName": "p", "version": "", "scope": "MALWARE_SCOPE_PACKAGE", "source": "osv",
            "blockedAt": "2026-01-01T23:59:59.123456789-02:00", "reason": ["MAL-2026-1", None], "extra": {"k": [1]}}
    body = json.dumps({"items": [item, {}, {"packageName": "q", "blockedAt": "nope", "reason": None}]})
    rows = feed.scan_feed(pages(spark, [("PyPI", 7, body, 0)])).orderBy("pos").collect()
    first, empty, third = rows
    assert (first["ecosystem"], first["page_no"], first["pos"]) == ("PyPI", 7, 0)
    assert first["version"] == "" and first["scope"] == "MALWARE_SCOPE_PACKAGE"
    assert first["blocked_at"] == dt.datetime(2026, 1, 2, 1, 59, 59, 123456)
    assert first["reasons"] == ["MAL-2026-1", None]
    assert all(empty[c] is None for c in ("package_name", "version", "scope", "source", "blocked_at", "reasons"))
    assert third["blocked_at"] is None and third["reasons"] is None and third["pos"] == 2


def test_repeated_item_on_two_pages_gives_two_rows(spark):
    body = '{"items":[{"packageName":"a","version":"1"}]}'
    df = pages(spark, [("npm", 0, body, 0), ("npm", 1, body, 1)])
    assert feed.scan_feed(df).count() == 2


def test_export_keeps_unknown_fields(spark):
    body = '{"items":[{"packageName":"a","zzz":{"n":[1,2]},"reason":["x"]},{}]}'
    out = feed.feed_items(feed.validated_pages(pages(spark, [("npm", 0, body, 0)]))).orderBy("pos").collect()
    assert json.loads(out[0]["item_json"]) == {"packageName": "a", "zzz": {"n": [1, 2]}, "reason": ["x"]}
    assert out[1]["item_json"] == "{}"


def test_strict_scan_refuses_error_pages(spark):
    df = pages(spark, [("npm", 0, '{"items":[{}]}', 0), ("npm", 1, '{"code":16}', 0)])
    with pytest.raises(Exception, match="invalid feed page"):
        feed.scan_feed(df, on_invalid="raise").count()
    assert feed.scan_feed(df).count() == 1


def test_quarantine_lists_invalid_pages(spark):
    df = pages(spark, [("Maven", 3, "<html>", 0), ("Maven", 4, '{"items":[]}', 0)])
    q = feed.quarantine(feed.validated_pages(df)).collect()
    assert [(r["ecosystem"], r["page_no"], r["body"]) for r in q] == [("Maven", 3, "<html>")]


def test_scan_reads_only_needed_columns(spark, odd):
    from supplyline.sources.tables import read_table
    plan = feed.scan_feed(read_table(spark, odd, "feed_pages")).select("page_no")._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "ReadSchema" in text and "fetched_at" in text
    assert F is not None


def test_next_token_must_be_a_string(spark):
    rows = [("npm", 0, '{"items":[],"nextPageToken":""}', 0), ("npm", 1, '{"items":[],"nextPageToken":7}', 0),
            ("npm", 2, '{"items":[],"nextPageToken":"abc"}', 0), ("npm", 3, '{"items":[],"nextPageToken":null}', 0)]
    report = {r["page_no"]: r["has_next"] for r in feed.page_report(pages(spark, rows)).collect()}
    assert report == {0: False, 1: False, 2: True, 3: False}
