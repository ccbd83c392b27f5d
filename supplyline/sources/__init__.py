"""Readers of landed inputs: tables, feed pages, registry documents and manifests."""
