"""Raw extracts from the route-sales system."""

from routebook.sources.extracts import SourceSchemaError, Sources

__all__ = ["SourceSchemaError", "Sources"]
