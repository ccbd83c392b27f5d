"""Exploding arrays that are expensive to compute (parsed documents, split texts)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_present(df: DataFrame, keep: list, array: Column, alias: str, position: str | None = None) -> DataFrame:
    """``keep`` columns of ``df`` once per non-null element of ``array``.

    With ``explode``, Catalyst infers a ``size(array) > 0`` filter below the generator, and a
    filter on a parsed column is pushed below the projection that parses it; either way an
    expensive array expression runs twice.  ``explode_outer`` followed by a filter on the
    generated columns keeps it to a single evaluation.  With ``position`` the element's
    0-based index is added under that name and null elements are kept.
    """
    if position:
        out = df.select(*keep, F.posexplode_outer(array).alias(position, alias))
        return out.filter(F.col(position).isNotNull())
    out = df.select(*keep, F.explode_outer(array).alias(alias))
    return out.filter(F.col(alias).isNotNull())


def explode_map_present(df: DataFrame, keep: list, mapping: Column, key: str, value: str) -> DataFrame:
    """``keep`` columns once per entry of ``mapping`` (see :func:`explode_present`)."""
    out = df.select(*keep, F.explode_outer(mapping).alias(key, value))
    return out.filter(F.col(key).isNotNull())
