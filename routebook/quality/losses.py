"""Detect silent data loss caused by late-arriving documents and broken foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from routebook.dates import RUN_TIME
from routebook.operators.grouping import count_occurrences, union_all
from routebook.operators.lookups import enrich, optional
from routebook.sources import Sources

# Maps each primary key column to its master extract.
MASTER_TABLE_BY_ID_COLUMN = {
    "sales_center_id": "sales_centers",
    "route_id": "routes",
    "user_id": "app_users",
    "retailer_id": "retailers",
    "product_id": "products",
    "lov_id": "list_values",
}

# Foreign key columns in each extract that reference those masters.
FOREIGN_KEYS = {
    "routes": ("sales_center_id",),
    "app_users": ("sales_center_id", "route_id"),
    "product_terms": ("product_id",),
    "mappings": ("sales_center_id", "route_id", "retailer_id", "product_id", "lov_id"),
    "doc_headers": ("sales_center_id", "route_id", "user_id", "retailer_id"),
    "doc_lines": ("product_id", "lov_id"),
    "activity_log": ("user_id",),
}


def late_documents(src: Sources) -> DataFrame:
    """Return, per document type, the dates with documents that missed the next morning's run.

    Each daily slice is loaded once, so these dates are candidates for a backfill.
    """
    documents_df = src.doc_headers.filter("doc_date IS NOT NULL").selectExpr(
        "header_id",
        "instance",
        "doc_type",
        "to_date(doc_date) AS business_date",
        "loaded_at",
    )
    cutoff_expr = f"CAST(business_date + 1 AS timestamp_ntz) + interval '{RUN_TIME}' hour to second"
    return (
        documents_df.distinct()
        .groupBy("instance", "doc_type", "business_date")
        .agg(
            count("*").alias("documents"),
            expr(f"count_if(loaded_at >= {cutoff_expr}) AS late"),
            F.max("loaded_at").alias("last_arrival"),
        )
        .filter("late > 0")
    )


def link_health(src: Sources) -> DataFrame:
    """Count rows with null, dangling or inactive foreign keys per instance, extract and column.

    Inner joins drop these rows and left joins fill them with nulls. Each extract is scanned once
    and pre-aggregated by id, so only distinct ids are looked up.
    """

    def unpivot_foreign_keys(extract: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', {column}" for column in FOREIGN_KEYS[extract]
        )
        return src.table(extract).selectExpr(
            "instance",
            f"'{extract}' AS source_table",
            f"stack({len(FOREIGN_KEYS[extract])}, {stack_args}) AS (id_column, id)",
        )

    master_keys_df = union_all(
        src.table(extract).selectExpr(
            "instance",
            f"'{column}' AS id_column",
            f"{column} AS id",
            "active IS TRUE AS live",
        )
        for column, extract in MASTER_TABLE_BY_ID_COLUMN.items()
    )
    key_counts_df = enrich(
        count_occurrences(union_all(map(unpivot_foreign_keys, FOREIGN_KEYS))),
        optional(master_keys_df, ["id", "id_column"], "live"),
    )
    metric_conditions = {
        "row_count": "true",
        "without_id": "id IS NULL",
        "dangling": "id IS NOT NULL AND live IS NULL",
        "inactive": "NOT live",
    }
    return key_counts_df.groupBy("instance", "source_table", "id_column").agg(
        *(
            expr(f"sum(if({condition}, copies, 0)) AS {name}")
            for name, condition in metric_conditions.items()
        )
    )
