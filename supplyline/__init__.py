"""supplyline: set-at-a-time analytics for software supply-chain metadata on Spark.

The library compares the versions that public and curated package registries carry,
measures how well a curated registry covers whole corpora of manifests and lockfiles,
and keeps a malware blocklist synced, searchable and summarised.  Every operator takes
and returns Spark DataFrames, so the work runs distributed and is planned by Catalyst.
"""

__version__ = "0.1.0"
