"""Blocklist reason facets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A MAL advisory id: exactly MAL-, four digits, '-', one or more digits (case-sensitive);
#: ``\z`` so that a trailing line break does not match.
MAL_ID_PATTERN = r"^MAL-[0-9]{4}-[0-9]+\z"
#: The facet bucket that all MAL advisory ids share.
MAL_ID_BUCKET = "MAL-ID*"


def is_mal_id(reason: Column) -> Column:
    """True when the reason is exactly a MAL advisory id."""
    return reason.rlike(MAL_ID_PATTERN)


def reason_bucket(reason: Column) -> Column:
    """Fold MAL advisory ids into one bucket; other reasons are their own bucket."""
    return F.when(is_mal_id(reason), F.lit(MAL_ID_BUCKET)).otherwise(reason)
