"""Version text rules: pre-releases per ecosystem, exact npm versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pre-release patterns per ecosystem, matched anywhere in the version text.
NPM_PRERELEASE = r"^v?[0-9]+\.[0-9]+\.[0-9]+-"
PYPI_PRERELEASE = r"(?i)^[^+]*[0-9][._-]?(a|b|c|rc|alpha|beta|pre|preview|dev)[._-]?[0-9]*([._+-]|$)"
MAVEN_PRERELEASE = r"(?i)[0-9._-]((alpha|beta|milestone|rc|cr|snapshot|preview|ea)[._-]?[0-9]*|[abm][0-9]+)([._-]|$)"

#: An exact npm version: digits.digits.digits, optional '-' pre-release and '+' build parts.
NPM_EXACT_VERSION = r"^[0-9]+\.[0-9]+\.[0-9]+(-[0-9A-Za-z.-]+)?(\+[0-9A-Za-z.-]+)?\z"


def is_prerelease(ecosystem: Column, version: Column) -> Column:
    """True when ``version`` is a pre-release under its ecosystem's convention."""
    return (
        F.when(ecosystem == "npm", version.rlike(NPM_PRERELEASE))
        .when(ecosystem == "PyPI", version.rlike(PYPI_PRERELEASE))
        .when(ecosystem == "Maven", version.rlike(MAVEN_PRERELEASE))
        .otherwise(F.lit(False))
    )


def is_exact_npm_version(spec: Column) -> Column:
    """True when an npm dependency spec pins one exact version rather than a range or tag."""
    return spec.rlike(NPM_EXACT_VERSION)
