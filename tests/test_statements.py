"""Compare every job that has an exact result with its reference SQL statement.

Jobs run on realistic ("sample") and edge-case ("tangled") data. The edge-case extracts also run
with large-input settings, so the query plans for large data are tested on every edge case too.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from routebook.session import using_settings
from routebook.statements import PACKAGES, load_all_statements, load_statements
from tests.support import LARGE_INPUT_SETTINGS, bag, query_duckdb

STATEMENTS = load_all_statements()
QUERIES = {
    name: getattr(import_module(f"routebook.{package}.queries"), name)
    for package in PACKAGES
    for name in load_statements(package)
}
FIXTURE_BY_SCENARIO = {
    "sample": "sample_dir",
    "tangled": "tangled_dir",
    "huge": "tangled_dir",
}


@pytest.fixture(scope="module", params=FIXTURE_BY_SCENARIO)
def trials(request, spark):
    """Yield the data directory and a future for each selected job.

    Several jobs run concurrently because a single job leaves cores idle.
    """
    data_dir = request.getfixturevalue(FIXTURE_BY_SCENARIO[request.param])
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    names = [case["name"] for case in cases if case["trials"] == request.param]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with using_settings(spark, LARGE_INPUT_SETTINGS if request.param == "huge" else {}):
        pool = ThreadPoolExecutor(6)
        yield data_dir, {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


def normalized_schema(table):
    """Return column names and types, treating all timezone-aware timestamps as one type."""
    return [
        (f.name, "instant" if getattr(f.type, "tz", None) else f.type)
        for f in table.schema
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(trials, name):
    data_dir, futures = trials
    expected = query_duckdb(data_dir, STATEMENTS[name])
    actual = futures[name].result()
    assert normalized_schema(actual) == normalized_schema(expected)
    assert bag(actual) == bag(expected)
    assert actual.num_rows > 0
