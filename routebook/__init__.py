"""Spark pipelines for route-sales master data, daily facts, archives and change audits."""

from routebook.dates import DayRange, RunDates
from routebook.sinks import Schema, Warehouse
from routebook.sources import Sources

__all__ = ["DayRange", "RunDates", "Schema", "Sources", "Warehouse"]
