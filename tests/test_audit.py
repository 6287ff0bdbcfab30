from collections import Counter
from datetime import date

from routebook import DayRange
from routebook.audit import queries
from routebook.audit.catalogs import build_assignment_catalog, master_catalogs
from routebook.audit.feed import AUDIT_TABLE, append_product_edits, merge_edits
from routebook.statements import load_statements
from tests.support import at, bag, collect_sorted, query_duckdb_multiset

EDIT_COLUMNS = "instance module code modified_date description creator_code editor_code ingested_on".split()
EDIT_QUERY_NAMES = [
    f"audit_{part}_edits" for part in ("product", "master", "list", "term", "mapping")
]
CORE_EDITS_SQL = " UNION ALL BY NAME ".join(
    f"({load_statements('audit')[name]})" for name in EDIT_QUERY_NAMES
)

WEDNESDAY = DayRange(date(2024, 7, 16), date(2024, 7, 17))
THURSDAY = DayRange(date(2024, 7, 17), date(2024, 7, 18))


def test_upsert_updates_labels_and_preserves_first_ingestion_time(extracts, warehouse):
    # These users are fictional.
    users = [
        {"user_id": 1, "user_code": "U1", "first_name": "Ana", "last_name": "Ruiz"},
        {"user_id": 2, "user_code": "U2", "first_name": "Luis"},
    ]
    retailer = {
        "retailer_id": 1,
        "active": True,
        "created_by": 1,
        "modified_date": at("2024-07-17"),
    }

    def run_merge(window, **overrides):
        retailers = [
            {**retailer, "retailer_code": "R", **overrides},
            {**retailer, "retailer_id": 2},
        ]
        src = extracts(retailers=retailers, app_users=users)
        merge_edits(src, warehouse, window, master_catalogs(src))
        (audit_row,) = warehouse.read(AUDIT_TABLE).collect()
        return audit_row

    inserted = run_merge(WEDNESDAY, retailer_name="Old", modified_by="import")
    updated = run_merge(THURSDAY, retailer_name="New", modified_by=" 02 ")
    assert (inserted.creator_name, inserted.editor_code) == ("Ana Ruiz", None)
    assert (updated.description, updated.editor_code, updated.editor_name) == (
        "New",
        "U2",
        None,
    )
    assert (updated.ingested_on, updated.ingested_at) == (
        WEDNESDAY.last,
        inserted.ingested_at,
    )
    assert collect_sorted(warehouse.read(f"{AUDIT_TABLE}_set_aside"), "source_id") == [
        (2,),
        (2,),
    ]


def test_product_edits_are_appended_once_per_run(extracts, warehouse):
    activity = {"log_type": "ACTIVITY", "user_id": 1, "module_name": "Products"}
    times = ["09:59:59.999999", "10:00:00", "10:00:59.999999", "10:01:00"]
    edited_product = {
        "product_id": 1,
        "modified_by": "1",
        "modified_date": at("2024-07-17 10:00:30"),
    }
    src = extracts(
        products=[edited_product],
        activity_log=[
            {**activity, "log_id": log_id, "log_date": at(f"2024-07-17 {time}")}
            for log_id, time in enumerate(times)
        ],
    )
    append_product_edits(
        extracts(products=[edited_product]), warehouse, WEDNESDAY, "before the log came"
    )
    for window, run_id in (
        (WEDNESDAY, "repair"),
        (THURSDAY, None),
        (WEDNESDAY, "repair"),
    ):
        append_product_edits(src, warehouse, window, run_id)
    assert collect_sorted(warehouse.read(AUDIT_TABLE), "log_id", "ingested_on") == [
        (log_id, window.last) for log_id in (1, 2) for window in (WEDNESDAY, THURSDAY)
    ]


def test_run_summary_matches_union_of_edit_queries(spark, tangled_dir):
    summary_sql = f"""
        SELECT instance, module, if(module = '01_Product', 'insert', 'upsert'), count(*),
            count(*) FILTER (ingested_on = '2024-07-17'), count(*) FILTER (editor_code IS NULL)
        FROM ({CORE_EDITS_SQL}) GROUP BY ALL"""
    assert bag(queries.catalog_audit_run(spark, tangled_dir)) == query_duckdb_multiset(
        tangled_dir, summary_sql
    )


def test_full_audit_has_thirty_catalogs_and_unique_merge_keys(spark, tangled_dir):
    actual = bag(queries.audit_all_catalogs(spark, tangled_dir).select(*EDIT_COLUMNS))
    assert len({row[1] for row in actual}) == 30
    key_counts = Counter(row[:4] for row in actual.elements() if row[1] != "01_Product")
    assert set(key_counts.values()) == {1}
    all_edits_sql = f"{CORE_EDITS_SQL} UNION ALL BY NAME ({load_statements('audit')['audit_link_edits']})"
    expected_sql = f"SELECT {', '.join(EDIT_COLUMNS)} FROM ({all_edits_sql}) WHERE module <> 'Assignment'"
    assert actual == query_duckdb_multiset(tangled_dir, expected_sql)


def test_mapping_edit_records_its_own_editor_and_target(extracts, warehouse):
    edit = {
        "modified_by": "2",
        "modified_date": at("2024-07-17 09:00"),
        "active": False,
    }
    src = extracts(
        mappings=[
            {
                "mapping_id": 1,
                "map_type": "APPLY",
                "group_id": 1,
                "channel_id": 1,
                **edit,
            },
            {"mapping_id": 2, "map_type": "LEAD_TIME", "sales_center_id": 1, **edit},
            {"mapping_id": 3, "map_type": "CENTER_PLANT", "lov_id": 1, **edit},
            {"mapping_id": 4, "map_type": "PACK", **edit},
        ],
        term_groups=[{"group_id": 1, "group_code": "G"}],
        list_values=[{"lov_id": 1, "lov_code": "E"}],
        sales_centers=[{"sales_center_id": 1, "center_code": "C"}],
        app_users=[{"user_id": 2, "user_code": "U2"}],
    )
    merge_edits(src, warehouse, THURSDAY, [build_assignment_catalog(src)])
    assert collect_sorted(
        warehouse.read(AUDIT_TABLE), "description", "editor_code"
    ) == [
        ("APPLY G E", "U2"),
        ("CENTER_PLANT E", "U2"),
        ("LEAD_TIME C", "U2"),
    ]
