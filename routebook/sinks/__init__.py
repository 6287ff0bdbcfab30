"""Output tables and their write modes: overwrite, append, date slice overwrite and merge."""

from routebook.sinks.catalog import Schema
from routebook.sinks.table import OutsideSliceError, Table
from routebook.sinks.warehouse import Warehouse

__all__ = ["OutsideSliceError", "Schema", "Table", "Warehouse"]
