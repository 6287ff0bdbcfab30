import random
from datetime import timedelta

import pytest

from routebook.operators.documents import prefilter_by_headers, lines_lookup
from routebook.operators.expectations import RuleCount
from routebook.operators.grouping import greatest_per_key, least_per_key
from routebook.operators.lookups import (
    enrich,
    having,
    lacking,
    optional,
    optional_many,
    required,
)
from routebook.operators.periods import with_effective_term
from routebook.operators.sizing import BROADCAST_MEMORY_LIMIT, SMALL_FILES_LIMIT
from routebook.operators.trees import transitive_closure, with_cycle_flags
from routebook.quality.publishing import publish, publish_valid_rows
from routebook.session import using_settings
from tests.support import at, create_df, collect_sorted


@pytest.fixture(params=["10m", "0"], ids=["small", "large"])
def either_size(request, spark):
    threshold_keys = (SMALL_FILES_LIMIT.setting, "spark.sql.autoBroadcastJoinThreshold")
    with using_settings(spark, dict.fromkeys(threshold_keys, request.param)):
        yield


@pytest.fixture
def shops(spark):
    return create_df(
        spark, "instance string, id int", ("N", 1), ("N", 2), ("N", None), ("R", 1)
    )


@pytest.fixture
def labels(spark):
    rows = [("N", 1, "a"), ("N", 1, "b"), ("N", None, "c"), ("R", 2, "d")]
    return create_df(spark, "instance string, shop int, label string", *rows)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("lookup", [required, optional, optional_many])
def test_lookups_join_within_instance_and_never_match_null_keys(shops, labels, lookup):
    matched = [("N", 1, "a"), ("N", 1, "b")]
    with_unmatched = [("N", None, None), *matched, ("N", 2, None), ("R", 1, None)]
    result_df = enrich(shops, lookup(labels, {"id": "shop"}, name="label"))
    expected = matched if lookup is required else with_unmatched
    assert collect_sorted(result_df, "instance", "id", "name") == expected


@pytest.mark.usefixtures("either_size")
def test_semi_and_anti_joins_are_complementary(shops, labels):
    matched_df = enrich(shops, having(labels, {"id": "shop"}))
    unmatched_df = enrich(shops, lacking(labels, {"id": "shop"}))
    assert collect_sorted(matched_df, "instance", "id") == [("N", 1)]
    assert collect_sorted(unmatched_df, "instance", "id") == [
        ("N", None),
        ("N", 2),
        ("R", 1),
    ]


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("limit, ranges", [(2**20, 64), (0, 64), (0, 0)])
def test_lines_lookup_result_is_independent_of_broadcast_limit(
    spark, monkeypatch, limit, ranges
):
    monkeypatch.setattr("routebook.operators.documents.MAX_RANGES", ranges)
    max_id = 2**63 - 1
    base_schema = "instance string, header_id bigint, active boolean"
    header_rows = [
        ("N", -max_id, True),
        ("N", 1, True),
        ("N", 1, True),
        ("N", 2, None),
        ("N", max_id, False),
    ]
    headers = create_df(
        spark,
        f"{base_schema}, doc_type string",
        *((*row, "LOAD") for row in header_rows),
    )
    lines = create_df(
        spark,
        f"{base_schema}, qty int",
        ("N", -max_id, True, 4),
        ("N", 1, True, 5),
        ("N", 1, False, 6),
        ("N", 2, None, 7),
        ("R", max_id, False, 8),
        ("N", None, True, 9),
    )
    with using_settings(spark, {BROADCAST_MEMORY_LIMIT.setting: str(limit)}):
        lines = prefilter_by_headers(lines, headers)
    result_df = enrich(
        headers, lines_lookup(lines, "qty", keep_empty=True, same_state=True)
    )
    assert collect_sorted(result_df, "header_id", "qty") == [
        (-max_id, 4),
        (1, 5),
        (1, 5),
        (2, None),
        (max_id, None),
    ]


def test_deduplication_ranks_nulls_lowest_and_groups_null_keys(spark):
    df = create_df(
        spark,
        "k string, t int, id int",
        ("a", None, 9),
        ("a", 1, 1),
        ("a", 1, 2),
        (None, None, 3),
    )
    assert collect_sorted(greatest_per_key(df, ["k"], ["t", "id"]), "id") == [
        (2,),
        (3,),
    ]
    assert collect_sorted(least_per_key(df, ["k"], ["t", "id"]), "id") == [(3,), (9,)]


def test_transitive_closure_matches_naive_traversal_on_long_chains_and_cycles(spark):
    rng = random.Random(3)
    parents = {node: node + 1 for node in range(40)} | {
        40: 23,
        41: 41,
        42: None,
        43: 999,
    }
    parents |= {node: rng.randrange(41, 80) for node in range(44, 80)}

    def get_ancestor_path(node):
        visited = []
        while node in parents and node not in visited:
            visited.append(node)
            node = parents[node]
        return visited

    nodes = create_df(
        spark,
        "tree string, instance string, node_id bigint, parent_id bigint",
        *(("t", "N", node, parent) for node, parent in parents.items()),
        ("t", "R", 999, 0),
        ("u", "N", 999, 0),
    )
    result_df = with_cycle_flags(transitive_closure(nodes), nodes).filter(
        "node_id <> 999"
    )
    assert collect_sorted(
        result_df, "node_id", "ancestor_id", "distance", "ancestor_in_cycle"
    ) == sorted(
        (node, ancestor, distance, ancestor in get_ancestor_path(parents[ancestor]))
        for node in parents
        for distance, ancestor in enumerate(get_ancestor_path(node))
    )


@pytest.mark.parametrize(
    ("origin", "step", "term_count"),
    [
        ("2024-03-30", timedelta(hours=8), 50),
        ("2024-03-30 15:00", timedelta(minutes=47), 600),
        ("1969-12-31 23:59:59.999997", timedelta(microseconds=1), 600),
    ],
    ids=["few a day", "a crowded day", "a crowded millisecond"],
)
def test_effective_term_matches_brute_force_search(spark, origin, step, term_count):
    rng = random.Random(5)
    times = [at(origin) + step * i for i in range(16)]
    terms = [
        (
            "N",
            rng.randrange(6),
            term_id,
            start,
            rng.choice([None, start, *times]),
            term_id,
        )
        for term_id, start in enumerate(rng.choices([None, *times], k=50))
    ]
    query_rows = [("N", product, time) for product in range(7) for time in times]

    def find_effective_term(product, time):
        candidates = [
            (start, term_id)
            for _, key, term_id, start, end, _ in terms
            if key == product and start and start <= time <= (end or time)
        ]
        return max(candidates)[1] if candidates else None

    result_df = with_effective_term(
        create_df(
            spark,
            "instance string, product int, time timestamp_ntz",
            *query_rows,
            *query_rows,
        ),
        create_df(
            spark,
            """instance string, product int, term_id int, effective_from timestamp_ntz,
            effective_to timestamp_ntz, term_value int""",
            *terms,
        ),
        "product",
        at="time",
    )
    expected = [
        (product, time, find_effective_term(product, time))
        for _, product, time in query_rows
    ]
    assert collect_sorted(result_df, "product", "time", "term_value") == expected


RULES = {"positive": "id > 0", "small": "id < 2"}


def test_warning_rules_count_failures_without_dropping_rows(shops, warehouse, caplog):
    counts = publish(warehouse, "shops", shops, RULES)
    assert counts == [
        RuleCount("shops", "positive", 3, 1),
        RuleCount("shops", "small", 2, 2),
    ]
    assert warehouse.read("shops").count() == 4
    assert "shops: 2 rows fail small" in caplog.text


def test_drop_rules_publish_only_valid_rows_and_record_failed_rules(shops, warehouse):
    counts = publish_valid_rows(warehouse, "shops", shops, RULES)
    assert [count.failed for count in counts] == [1, 2]
    assert collect_sorted(warehouse.read("shops")) == [("N", 1), ("R", 1)]
    dropped_df = warehouse.read("shops_verdicts").filter("NOT kept")
    assert collect_sorted(dropped_df, "id", "failed_rules") == [
        (None, "positive,small"),
        (2, "small"),
    ]
