"""Column expressions shared by the operators.  All are built-in Spark expressions."""

from supplyline.functions.names import (
    canonical_ecosystem, maven_artifact_id, maven_group_id, normalize_ecosystem, normalize_pypi_name, package_key,
)
from supplyline.functions.reasons import MAL_ID_BUCKET, reason_bucket, is_mal_id
from supplyline.functions.timefmt import parse_iso8601, utc_day, days_ago
from supplyline.functions.versions import is_prerelease, is_exact_npm_version
