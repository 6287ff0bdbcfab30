"""Stock facts for the centres: receipts, counts, transfers, snapshots and returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, try_mod, when

from routebook.facts.brands import BRAND_COLUMNS, with_brand
from routebook.facts.dataset import slice_fact
from routebook.facts.documents import Documents
from routebook.functions.quantities import (
    TOTAL_TYPE,
    in_packs,
    loose_pieces,
    truncate_toward_zero,
)
from routebook.masters.products import tray_pack_sizes
from routebook.operators.documents import lines_lookup
from routebook.operators.lookups import active, enrich, optional, required
from routebook.sources import Sources

ADMIN_USER_ID = 1

# Maps each goods receipt quantity to its source line column.
RECEIPT_QUANTITIES = {
    "expected": "qty",
    "received": "received_qty",
    "damaged": "damaged_qty",
    "excess": "excess_qty",
    "missing": "missing_qty",
}


def _centers_with_warehouse(src: Sources) -> DataFrame:
    return src.sales_centers.filter("warehouse_code IS NOT NULL")


@slice_fact(Documents("RECEIPT"))
def goods_receipt_trays(src: Sources, receipts: DataFrame) -> DataFrame:
    """Goods received, with each of five quantities in trays and in loose pieces.

    One row per line. Tray quantities may be fractional. A line is dropped if its product has no
    tray size, and repeated if it has several.
    """
    header_columns = ("instance", "business_date", "center_code", "reference_no")
    receipts = enrich(
        receipts, optional(src.sales_centers, "sales_center_id", "center_code")
    )
    quantity_columns = [
        convert(source_column, "pack_size").alias(f"{name}_{unit}")
        for name, source_column in RECEIPT_QUANTITIES.items()
        for unit, convert in (("trays", in_packs), ("pieces", loose_pieces))
    ]
    return enrich(
        receipts.select(*header_columns, "header_id"),
        lines_lookup(src.doc_lines, "product_id", *RECEIPT_QUANTITIES.values()),
        required(src.skus, "product_id", "product_code", "full_description"),
        required(
            active(tray_pack_sizes(src)).filter("pack_size > 0"),
            "product_id",
            "pack_size",
        ),
        with_brand(src, active_only=False),
    ).select(
        *header_columns,
        "product_code",
        "full_description",
        *quantity_columns,
        *BRAND_COLUMNS,
    )


@slice_fact(Documents("RECEIPT", dated_by="acceptance_date"))
def accepted_goods_notes(src: Sources, notes: DataFrame) -> DataFrame:
    """Delivery notes from plants by acceptance date, with the user who created them.

    One row per line; a note without lines produces one row with no line data. A cancelled note is
    joined to its cancelled lines, so it can still be traced.
    """
    creator_join_keys = {"created_by": "user_id", "active": "active"}
    notes = enrich(
        notes,
        optional(src.sales_centers, ["sales_center_id", "active"], "center_code"),
        optional(
            src.app_users, creator_join_keys, "first_name", creator_code="user_code"
        ),
    ).selectExpr(
        "instance",
        "business_date",
        "acceptance_date",
        "to_date(doc_date) AS note_date",
        "center_code",
        "reference_no",
        "creator_code",
        f"if(created_by = {ADMIN_USER_ID}, 'Admin', first_name) AS creator_name",
        "if(active, 'Active', NULL) AS note_state",
        "if(status = 'S', 'ACCEPTED', NULL) AS acceptance",
        "header_id",
        "active",
    )
    header_columns = notes.drop("header_id", "active").columns
    quantity_columns = (
        "qty",
        "received_qty",
        "damaged_qty",
        "missing_qty",
        "excess_qty",
    )
    return (
        enrich(
            notes.distinct(),
            lines_lookup(
                src.doc_lines,
                "product_id",
                *quantity_columns,
                keep_empty=True,
                same_state=True,
            ),
            optional(src.products, ["product_id", "active"], "product_code"),
        )
        .select(*header_columns, "product_code", *quantity_columns)
        .distinct()
    )


def _stock_count_measures() -> list[Column]:
    """Build system stock, counted stock and variance columns using the warehouse report's rules."""
    counted_qty = col("qty")
    excess_qty = col("excess_qty")
    missing_qty = col("missing_qty")
    pack_size = col("pack_size")
    unit_price = col("unit_price")
    book_qty = counted_qty + missing_qty
    system_trays = try_divide(counted_qty - excess_qty, pack_size)
    physical_trays = F.round(
        try_divide(truncate_toward_zero(book_qty).cast("decimal(16,0)"), pack_size), 1
    )

    def truncate_or_zero(value: Column) -> Column:
        return when(pack_size > 0, truncate_toward_zero(value)).otherwise(0)

    return [
        truncate_or_zero(system_trays).alias("system_trays"),
        truncate_or_zero(try_mod(book_qty, pack_size)).alias("system_pieces"),
        (book_qty * unit_price).cast(TOTAL_TYPE).alias("system_value"),
        truncate_or_zero(physical_trays).alias("physical_trays"),
        truncate_or_zero(try_mod(counted_qty, pack_size)).alias("physical_pieces"),
        (counted_qty * unit_price).cast(TOTAL_TYPE).alias("physical_value"),
        truncate_or_zero(physical_trays - system_trays).alias("variance_trays"),
        truncate_or_zero(try_mod(missing_qty, pack_size)).alias("variance_pieces"),
        col("line_value").alias("variance_value"),
    ]


@slice_fact(Documents("ADJUSTMENT"))
def stock_count_variance(src: Sources, stock_counts: DataFrame) -> DataFrame:
    """Stock counts: system stock, counted stock and their variance in trays, pieces and value.

    One row per counted line, for centres with a warehouse and products with a tray pack. A tray
    size of 0 sets the tray and piece columns to 0, but the value columns are still populated.
    """
    header_columns = (
        "instance",
        "business_date",
        "center_code",
        "warehouse_code",
        "reference_no",
    )
    stock_counts = enrich(
        stock_counts,
        required(
            _centers_with_warehouse(src),
            "sales_center_id",
            "center_code",
            "warehouse_code",
        ),
    )
    product_join_keys = ["instance", "product_id", "active"]
    reason_join_keys = {"reason_id": "lov_id", "active": "active"}
    return (
        enrich(
            stock_counts.select(*header_columns, "header_id").distinct(),
            lines_lookup(
                src.doc_lines,
                "product_id",
                "reason_id",
                "qty",
                "excess_qty",
                "missing_qty",
                "unit_price",
                "line_value",
                "active",
            ),
            required(src.products, product_join_keys, "product_code"),
            required(
                tray_pack_sizes(src).select(*product_join_keys, "pack_size").distinct(),
                product_join_keys,
                "pack_size",
            ),
            optional(src.entries("REASON"), reason_join_keys, reason_code="lov_code"),
        )
        .select(
            *header_columns, "product_code", "reason_code", *_stock_count_measures()
        )
        .distinct()
    )


@slice_fact(Documents("TRANSFER", dated_by="created_date"))
def stock_transfers(src: Sources, transfers: DataFrame) -> DataFrame:
    """Stock transfers within a warehouse; a negative ``source_id`` denotes the salable area.

    One row per line of a sent transfer, dated by the transfer's creation date.
    """
    locations = src.entries("STOCK_LOCATION").filter("lov_id > 0")
    header_columns = (
        "header_id",
        "business_date",
        "center_code",
        "reference_no",
        "source_name",
        "dest_name",
        "remarks",
    )
    transfers = enrich(
        transfers.filter("status = 'S'"),
        optional(src.sales_centers, ["sales_center_id", "active"], "center_code"),
        optional(
            locations,
            {"source_id": "lov_id", "active": "active"},
            source_place="lov_name",
        ),
        optional(
            locations, {"dest_id": "lov_id", "active": "active"}, dest_name="lov_name"
        ),
    ).withColumn(
        "source_name", expr("if(source_id < 0, 'Salable Location', source_place)")
    )
    measure_columns = ("qty", "received_qty", "unit_price", "line_value")
    return (
        enrich(
            transfers.select("instance", *header_columns, "active").distinct(),
            lines_lookup(
                src.doc_lines,
                "line_id",
                "product_id",
                *measure_columns,
                same_state=True,
            ),
            required(src.products, ["product_id", "active"], "product_code"),
        )
        .select(
            "instance", "line_id", *header_columns, "product_code", *measure_columns
        )
        .distinct()
    )


@slice_fact(
    Documents("CENTER_FREEZE", "VAN_FREEZE"),
    tables={
        "center_stock_snapshots": "CENTER_FREEZE",
        "van_stock_snapshots": "VAN_FREEZE",
    },
)
def stock_freeze_snapshots(
    src: Sources, snapshots: DataFrame, doc_type: str
) -> DataFrame:
    """Daily snapshots of stock on hand in centres and on vans, as recorded at each stock freeze.

    One row per snapshot line, with no aggregation. Centres and vans are written to separate tables.
    """
    header_columns = (
        "instance",
        "doc_type",
        "business_date",
        "doc_date",
        "center_code",
        "route_code",
    )
    snapshots = enrich(
        snapshots.filter(col("doc_type") == doc_type),
        optional(src.sales_centers, "sales_center_id", "center_code"),
        optional(src.routes, "route_id", "route_code"),
    )
    measure_columns = ("unit_price", "qty", "line_value")
    return enrich(
        snapshots.select(*header_columns, "header_id"),
        lines_lookup(src.doc_lines, "product_id", *measure_columns),
        optional(src.products, "product_id", "product_code"),
    ).select(*header_columns, "product_code", *measure_columns)


@slice_fact(Documents("RETURN"))
def center_returns(src: Sources, returns: DataFrame) -> DataFrame:
    """Goods returned by centres, with value and reason.

    One row per line; a return without lines produces one row with no line data. ``amount`` is the
    total of the whole return and repeats on each row.
    """
    header_columns = (
        "instance",
        "business_date",
        "doc_date",
        "center_code",
        "reference_no",
        "amount",
    )
    returns = enrich(
        active(returns), optional(src.sales_centers, "sales_center_id", "center_code")
    )
    line_columns = ("uom_id", "qty", "unit_price", "line_value")
    return enrich(
        returns.select(*header_columns, "header_id"),
        lines_lookup(
            src.doc_lines,
            "product_id",
            *line_columns,
            "note AS return_reason",
            keep_empty=True,
        ),
        optional(active(src.skus), "product_id", "product_code", "full_description"),
        with_brand(src, active_only=True),
    ).select(
        *header_columns,
        "product_code",
        "full_description",
        *line_columns,
        "return_reason",
        *BRAND_COLUMNS,
    )


@slice_fact(Documents("RETURN", dated_by="created_date"))
def purchase_returns(src: Sources, returns: DataFrame) -> DataFrame:
    """Return lines for accounting: with warehouse, in whole units and rounded to cents.

    Unlike ``center_returns``, this dates returns by their creation date, includes cancelled
    returns and deduplicates lines that were sent more than once.
    """
    center_columns = ("center_code", "warehouse_code", "warehouse_salable")
    header_columns = (
        "business_date",
        *center_columns,
        "user_code",
        "reference_no",
        "doc_date",
    )
    returns = enrich(
        returns,
        required(_centers_with_warehouse(src), "sales_center_id", *center_columns),
        optional(src.app_users, "user_id", "user_code"),
    )
    uom_join_keys = {"uom_id": "lov_id", "line_active": "active"}
    return (
        enrich(
            returns.select(
                "instance", *header_columns, "active", "header_id"
            ).distinct(),
            lines_lookup(
                src.doc_lines,
                "line_id",
                "product_id",
                "uom_id",
                "bigint(qty) AS qty",
                "CAST(unit_price AS decimal(18,2)) AS unit_price",
                "CAST(line_value AS decimal(18,2)) AS line_value",
                "note AS return_reason",
                "active AS line_active",
            ),
            optional(src.products, "product_id", "product_code"),
            optional(src.entries("PRODUCT_UOM"), uom_join_keys, uom="lov_code"),
        )
        .select(
            "instance",
            "line_id",
            *header_columns,
            "product_code",
            "qty",
            "uom",
            "unit_price",
            "line_value",
            "return_reason",
            "active",
        )
        .distinct()
    )
