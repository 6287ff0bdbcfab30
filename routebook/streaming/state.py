"""Tables maintained from the change feed: latest entry state and the flattened channel hierarchy.

Spark's state store holds the latest change for every entry, including deletes, so a late-arriving
older change cannot overwrite or restore an entry. Each micro-batch contains the updated entries,
and only those that differ from their stored row trigger a write. New rows are appended; a bucket
is rewritten only if one of its existing rows is updated or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from routebook.codes import CHANNEL_LEVELS, NATIONAL
from routebook.operators.grouping import pack_struct
from routebook.operators.lookups import enrich, having, optional_many
from routebook.operators.trees import select_path_labels, flatten_hierarchy
from routebook.scratch import materialize_with_metrics
from routebook.sinks import Table
from routebook.sinks.parts import partition_name_filter, collect_partition_names
from routebook.streaming.feed import StreamTarget

STATE_TABLE = "channel_state"
HIERARCHY_TABLE = "live_customer_hierarchy"

_NODE_KEY = ["instance", "node_id"]
_VALUE_COLUMNS = ("lov_type", "lov_code", "lov_name", "parent_node_id", "active")


def start_state(changes: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Start a query that maintains the latest row per entry, excluding deleted and deactivated ones."""
    entries_table = _get_bucketed_table(target, STATE_TABLE, "node_id")
    present_condition = (
        "NOT (change_type = 'delete' OR (change_type = 'update' AND active IS FALSE))"
    )
    latest = _get_latest_entries(changes, present_condition)
    return target.each_batch(
        STATE_TABLE, latest, lambda batch: _ChangeSet(entries_table, batch).store()
    )


def start_hierarchy(
    changes: DataFrame, target: StreamTarget, instance: str = NATIONAL
) -> StreamingQuery:
    """Start a query that maintains the hierarchy paths from national account to format channel.

    Only national accounts that contain a changed entry, before or after the change, are rebuilt.
    """
    entries_table = _get_bucketed_table(target, f"{HIERARCHY_TABLE}_entries", "node_id")
    paths_table = _get_bucketed_table(target, HIERARCHY_TABLE, "national_code")

    def process_batch(batch: DataFrame) -> None:
        change_set = _ChangeSet(entries_table, batch)
        if change_set.count or not paths_table.exists():
            _rebuild_paths(paths_table, entries_table.read(), change_set)
        # Write the entries last so that a retry after a failure in between detects the same changes.
        change_set.store()

    instance_changes = changes.filter(col("instance") == instance)
    return target.each_batch(
        HIERARCHY_TABLE,
        _get_latest_entries(instance_changes, "active AND change_type <> 'delete'"),
        process_batch,
    )


def _get_bucketed_table(target: StreamTarget, name: str, bucket_key: str) -> Table:
    return target.warehouse.table(
        name, f"pmod(hash(instance, {bucket_key}), {target.buckets})"
    )


def _get_latest_entries(changes: DataFrame, present_condition: str) -> DataFrame:
    """Return a stream of each entry's latest values, with ``present_condition`` as a ``present`` flag."""
    change = pack_struct(["event_ms", "change_id", "change_type", *_VALUE_COLUMNS])
    latest = (
        changes.filter("event_ms IS NOT NULL")
        .groupBy(_NODE_KEY)
        .agg(F.max(change).alias("change"))
    )
    return latest.select(*_NODE_KEY, "change.*").selectExpr(
        *_NODE_KEY, *_VALUE_COLUMNS, f"({present_condition}) IS TRUE AS present"
    )


class _ChangeSet:
    """Diff of a micro-batch against a table: the ``changed`` entries and their ``count``."""

    def __init__(self, table: Table, batch: DataFrame) -> None:
        table.create(batch.drop("present").schema)
        batch, metrics = materialize_with_metrics(
            batch, buckets=collect_partition_names(table.partition)
        )
        stored = table.read(partition_name_filter(metrics["buckets"])).select(
            *_NODE_KEY, pack_struct(_VALUE_COLUMNS).alias("stored")
        )
        is_unchanged = when(col("present"), pack_struct(_VALUE_COLUMNS)).eqNullSafe(
            col("stored")
        )
        self.changed, metrics = materialize_with_metrics(
            batch.join(stored, _NODE_KEY, "left").filter(~is_unchanged),
            count=count("*"),
            outdated=collect_partition_names(
                table.partition, where="stored IS NOT NULL"
            ),
        )
        self.count = metrics["count"]
        self._table = table
        self._outdated = partition_name_filter(metrics["outdated"])

    def applied_to(self, entries: DataFrame) -> DataFrame:
        upserts = self.changed.filter("present").select(*_NODE_KEY, *_VALUE_COLUMNS)
        return entries.join(self.changed, _NODE_KEY, "anti").unionByName(upserts)

    def store(self) -> None:
        if self.count:
            merged = self.applied_to(self._table.read(self._outdated))
            self._table.replace_parts(merged, self._outdated, append_others=True)


def _split_by_channel_level(entries: DataFrame) -> dict[str, DataFrame]:
    entries = entries.withColumnsRenamed(
        {"node_id": "lov_id", "parent_node_id": "lov_parent_id"}
    )
    return {
        level: entries.filter(col("lov_type") == lov_type)
        for level, lov_type in CHANNEL_LEVELS.items()
    }


def _find_affected_accounts(changed: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the codes of national accounts that changed or are ancestors of a changed entry."""
    national_accounts, *lower_levels = _split_by_channel_level(entries).values()
    affected_ids = changed_ids = changed.selectExpr("instance", "node_id AS lov_id")
    for level in reversed(lower_levels):
        children = enrich(level, having(affected_ids, "lov_id"))
        affected_ids = changed_ids.union(children.select("instance", "lov_parent_id"))
    affected_accounts = enrich(
        national_accounts.filter("lov_code IS NOT NULL"), having(affected_ids, "lov_id")
    )
    return affected_accounts.selectExpr(
        "instance", "lov_code AS national_code"
    ).distinct()


def _rebuild_paths(
    paths_table: Table, old_entries: DataFrame, change_set: _ChangeSet
) -> None:
    old_and_new_entries = old_entries.unionByName(
        change_set.changed.filter("present").select(old_entries.columns)
    )
    affected_accounts, metrics = materialize_with_metrics(
        _find_affected_accounts(change_set.changed, old_and_new_entries),
        buckets=collect_partition_names(paths_table.partition),
    )
    levels = _split_by_channel_level(change_set.applied_to(old_entries))
    levels["national"] = enrich(
        levels["national"], having(affected_accounts, {"lov_code": "national_code"})
    )
    rebuilt_paths = select_path_labels(flatten_hierarchy(levels, optional_many), levels)
    paths_table.create(rebuilt_paths.schema)
    if metrics["buckets"]:
        bucket_filter = partition_name_filter(metrics["buckets"])
        unaffected_paths = paths_table.read(bucket_filter).join(
            affected_accounts, affected_accounts.columns, "anti"
        )
        paths_table.replace_parts(
            rebuilt_paths.unionByName(unaffected_paths), bucket_filter
        )
