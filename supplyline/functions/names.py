"""Package naming rules: ecosystems, PyPI name normalization and Maven coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NPM, MAVEN, PYPI = "npm", "Maven", "PyPI"


def normalize_pypi_name(name: Column) -> Column:
    """PyPI's name rule: lower case, every run of '-', '_' or '.' turned into one '-'."""
    return F.lower(F.regexp_replace(name, r"[-_.]+", "-"))


def package_key(ecosystem: Column, name: Column) -> Column:
    """The name under which two package names are the same package.

    PyPI names compare in normalized form; npm and Maven names compare exactly.
    """
    return F.when(ecosystem == F.lit(PYPI), normalize_pypi_name(name)).otherwise(name)


def canonical_ecosystem(typed: Column) -> Column:
    """Map an ecosystem typed by a user to its canonical spelling, or null if unknown.

    Matching is case-insensitive and does not trim: ``npm`` gives npm, ``maven`` and
    ``java`` give Maven, ``pypi`` and ``python`` give PyPI; a null ecosystem means npm.
    """
    low = F.lower(typed)
    return (
        F.when(typed.isNull(), F.lit(NPM))
        .when(low == "npm", F.lit(NPM))
        .when(low.isin("maven", "java"), F.lit(MAVEN))
        .when(low.isin("pypi", "python"), F.lit(PYPI))
    )


def normalize_ecosystem(typed: Column) -> Column:
    """Like :func:`canonical_ecosystem`, but an unknown ecosystem fails the job."""
    canonical = canonical_ecosystem(typed)
    failure = F.raise_error(F.concat(F.lit("unknown ecosystem: "), F.coalesce(typed, F.lit(""))))
    return F.when(canonical.isNotNull(), canonical).otherwise(failure)


def maven_group_id(name: Column) -> Column:
    """Text before the first ':' of ``groupId:artifactId``; null without a ':'."""
    return F.when(F.instr(name, ":") > 0, F.substring_index(name, ":", 1))


def maven_artifact_id(name: Column) -> Column:
    """Text between the first and second ':' (or to the end); null without a ':'."""
    after_first = F.substr(name, F.instr(name, ":") + 1)
    return F.when(F.instr(name, ":") > 0, F.substring_index(after_first, ":", 1))
