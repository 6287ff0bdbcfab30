"""Entry points for the daily jobs."""

from routebook.plans.facts_run import run_facts
from routebook.plans.masters_run import run_masters
from routebook.plans.tables_run import run_tables

__all__ = ["run_facts", "run_masters", "run_tables"]
