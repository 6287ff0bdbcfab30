"""Load the reference SQL that defines each job's expected output.

Each package keeps its statements in its ``sql`` folder, written in DuckDB SQL against views named
after the extracts. They favor clarity over scalability, and the tests compare the Spark jobs
against them. No job reads them at runtime, so they are excluded from the built package.
"""

from __future__ import annotations

from importlib.resources import files

PACKAGES = ("masters", "facts", "archive", "audit", "quality", "analytics", "streaming")


def load_statements(package: str) -> dict[str, str]:
    """Load a package's SQL statements, keyed by query name."""
    folder = files("routebook") / package / "sql"
    paths = sorted(folder.iterdir(), key=lambda path: path.name)
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def load_all_statements() -> dict[str, str]:
    return {
        name: sql
        for package in PACKAGES
        for name, sql in load_statements(package).items()
    }
