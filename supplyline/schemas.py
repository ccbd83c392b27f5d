"""Fixed schemas of the input tables.  Inputs are always read with these, never inferred."""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()
REASONS = T.ArrayType(S, True)

FEED_PAGES = T.StructType([
    T.StructField("ecosystem", S), T.StructField("page_no", L),
    T.StructField("body", S), T.StructField("fetched_at", TS),
])

BLOCKLIST = T.StructType([
    T.StructField("ecosystem", S), T.StructField("package_name", S),
    T.StructField("version", S), T.StructField("scope", S), T.StructField("source", S),
    T.StructField("blocked_at", TS), T.StructField("reasons", REASONS),
])

PUBLIC_VERSIONS = T.StructType([
    T.StructField("ecosystem", S), T.StructField("package_name", S),
    T.StructField("version", S), T.StructField("published_at", TS),
])

CURATED_VERSIONS = T.StructType([
    T.StructField("ecosystem", S), T.StructField("package_name", S), T.StructField("version", S),
])

BUILT_VERSIONS = CURATED_VERSIONS

REGISTRY_DOCS = T.StructType([
    T.StructField("doc_id", L), T.StructField("registry", S), T.StructField("kind", S),
    T.StructField("ecosystem", S), T.StructField("package_name", S),
    T.StructField("fetched_at", TS), T.StructField("body", S),
])

MANIFESTS = T.StructType([
    T.StructField("manifest_id", L), T.StructField("path", S), T.StructField("body", S),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", L), T.StructField("ecosystem", S),
    T.StructField("package_name", S), T.StructField("requested_at", TS),
])

DEPENDENCIES = T.StructType([
    T.StructField("manifest_id", L), T.StructField("format", S), T.StructField("ecosystem", S),
    T.StructField("package_name", S), T.StructField("spec", S), T.StructField("version", S),
])

#: The seven columns that identify a stored blocklist entry.
ENTRY_COLUMNS = ["ecosystem", "package_name", "version", "scope", "source", "blocked_at", "reasons"]

TABLES = {
    "feed_pages": FEED_PAGES,
    "blocklist_cache": BLOCKLIST,
    "public_versions": PUBLIC_VERSIONS,
    "curated_versions": CURATED_VERSIONS,
    "built_versions": BUILT_VERSIONS,
    "registry_docs": REGISTRY_DOCS,
    "manifests": MANIFESTS,
    "lookup_requests": LOOKUP_REQUESTS,
}
