"""ISO 8601 block times: Spark parsing agrees with Python's datetime on generated texts."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supplyline.functions import parse_iso8601

instants = st.datetimes(min_value=dt.datetime(1971, 1, 2), max_value=dt.datetime(2099, 12, 30))
offsets = st.one_of(st.none(), st.just(0), st.integers(min_value=-14 * 60, max_value=14 * 60))
digits = st.integers(min_value=0, max_value=9)


def render(t: dt.datetime, offset, fraction_digits: int, nanos: int) -> tuple[str, dt.datetime]:
    """Text with a fraction of ``fraction_digits`` digits, and the UTC instant it denotes."""
    text = t.strftime("%Y-%m-%dT%H:%M:%S")
    micros = 0
    if fraction_digits:
        full = f"{t.microsecond:06d}{nanos:03d}"
        frac = (full + "0" * 9)[:fraction_digits]
        text += "." + frac
        micros = int((frac + "000000")[:6])
    if offset is None:
        zone, minutes = "", 0
    elif offset == 0:
        zone, minutes = "Z", 0
    else:
        sign = "+" if offset > 0 else "-"
        zone, minutes = f"{sign}{abs(offset) // 60:02d}:{abs(offset) % 60:02d}", offset
    expected = t.replace(microsecond=micros) - dt.timedelta(minutes=minutes)
    return text + zone, expected


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(instants, offsets, st.integers(0, 9), st.integers(0, 999)), min_size=1, max_size=40))
def test_parse_matches_python(spark, cases):
    rendered = [render(t, off, d, n) for t, off, d, n in cases]
    df = spark.createDataFrame([(text,) for text, _ in rendered], "s string")
    got = [r[0] for r in df.select(parse_iso8601(F.col("s"))).collect()]
    assert got == [expected for _, expected in rendered]
