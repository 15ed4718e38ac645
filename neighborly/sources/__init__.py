"""Sources and sinks: input tables, text exports, catalogues, stored tables."""

from neighborly.sources.tables import publish, publish_and_read, read_stored, read_table

__all__ = ["publish", "publish_and_read", "read_stored", "read_table"]
