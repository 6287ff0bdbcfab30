"""Detect duplicate business keys among active rows.

Output tables expose codes, not ids, so rows that share a code are indistinguishable to consumers
and collide on the merge key. Duplicate tray sizes or open base prices fan out a product's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from routebook.masters.pricing import base_piece_prices
from routebook.masters.products import tray_pack_sizes
from routebook.operators.grouping import union_all
from routebook.operators.lookups import active
from routebook.operators.periods import filter_open_ended
from routebook.sources import Sources


def ambiguous_keys(src: Sources) -> DataFrame:
    """Return each key shared by multiple active rows, with the row count and min and max id."""
    # Check name -> (DataFrame, id column, key expression that should be unique).
    checks = {
        "center_code": (src.table("sales_centers"), "sales_center_id", "center_code"),
        "route_code": (src.routes, "route_id", "sales_center_id || '/' || route_code"),
        "user_code": (src.app_users, "user_id", "user_code"),
        "employee_code": (src.app_users, "user_id", "employee_code"),
        "retailer_code": (src.retailers, "retailer_id", "retailer_code"),
        "product_code": (src.products, "product_id", "product_code"),
        "list_code": (
            src.table("list_values"),
            "lov_id",
            "lov_type || '/' || lov_code",
        ),
        "tray_size": (tray_pack_sizes(src), "mapping_id", "product_id"),
        "open_base_price": (
            filter_open_ended(base_piece_prices(src)),
            "term_id",
            "product_id",
        ),
    }
    keys_df = union_all(
        active(df).selectExpr(
            "instance",
            f"'{name}' AS check_name",
            f"string({key_expr}) AS shared_key",
            f"{id_column} AS id",
        )
        for name, (df, id_column, key_expr) in checks.items()
    )
    return (
        keys_df.filter("shared_key IS NOT NULL")
        .groupBy("instance", "check_name", "shared_key")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter("row_count > 1")
    )
