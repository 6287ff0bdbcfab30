"""Master datasets for SKUs and their pack sizes, hierarchy, assortments and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from routebook.codes import (
    ANCESTOR_LEVELS,
    FORMAT_CHANNEL,
    INVENTORY_SPLIT,
    NATIONAL,
    ORDER_MENU,
    PIECE,
    SEGMENT_TAGS,
    TRAY,
)
from routebook.masters.dataset import master
from routebook.masters.pricing import base_piece_prices
from routebook.masters.promotions import select_distinct_per_group
from routebook.operators.expectations import not_null
from routebook.operators.grouping import aggregate_by_key
from routebook.operators.lookups import (
    Lookup,
    active,
    enrich,
    optional,
    optional_many,
    required,
)
from routebook.operators.periods import filter_open_ended
from routebook.sources import Sources

# Product segment for returnable containers, which are never packed in trays themselves.
CONTAINER_SEGMENT = "Envase"

SALABLE_FLAG = """CASE WHEN sale_attribute IS NULL THEN 'Salable'
    WHEN sale_attribute = 1 THEN 'No Salable' ELSE 'No Returnable' END"""

_PRODUCT_DETAIL_COLUMNS = (
    *(f"{label}_name" for label in reversed(ANCESTOR_LEVELS)),
    "short_description",
    "sequence_no",
)


def tray_pack_sizes(src: Sources) -> DataFrame:
    """Return the number of pieces per tray for each product."""
    return src.links("PACK").filter(f"lov_id = {TRAY}")


def _ancestor_lookup(src: Sources) -> Lookup:
    """Build a lookup of the codes and names of each SKU's ancestors.

    A path stops at the first parent that is inactive or on the wrong level. The small upper
    levels are joined first, top-down, so the SKUs are joined only once.
    """
    parent_lookups: list[Lookup] = []
    ancestor_cols: list[str] = []
    for label, level in reversed(ANCESTOR_LEVELS.items()):
        nodes = (
            active(src.products)
            .filter(f"product_level = {level}")
            .selectExpr(
                "instance",
                "product_id",
                "parent_product_id",
                f"product_code AS {label}_code",
                f"full_description AS {label}_name",
            )
        )
        ancestor_cols = [*ancestor_cols, f"{label}_code", f"{label}_name"]
        parent_lookups = [
            optional(
                enrich(nodes, *parent_lookups),
                {"parent_product_id": "product_id"},
                *ancestor_cols,
            )
        ]
    return parent_lookups[0]


@master(
    not_null("product_code"), details=_PRODUCT_DETAIL_COLUMNS, order=["product_code"]
)
def product_master(src: Sources) -> DataFrame:
    """Return all SKUs with their five ancestors, pack sizes, tray and current base price.

    ``pack1_size`` is the tray size. ``pack2_size`` is the smallest pack size, or 0 if that equals
    the tray size.
    """
    packs = active(src.links("PACK")).filter(f"lov_id <> {PIECE}")
    min_pack_sizes = aggregate_by_key(
        packs, ["instance", "product_id"], smallest_pack=F.min("pack_size")
    )
    prices = filter_open_ended(active(base_piece_prices(src)))
    skus = enrich(
        src.skus,
        optional(min_pack_sizes, "product_id", "smallest_pack"),
        optional_many(active(tray_pack_sizes(src)), "product_id", "pack_size"),
        optional_many(prices, "product_id", piece_price="term_value"),
        optional(
            src.products, {"tray_product_id": "product_id"}, tray_code="product_code"
        ),
        _ancestor_lookup(src),
    )
    return skus.selectExpr(
        "instance",
        "product_id",
        "product_code",
        "full_description",
        "bar_code",
        *(f"{label}_code" for label in reversed(ANCESTOR_LEVELS)),
        "'PIECE' AS base_uom",
        f"if(segment_name = '{CONTAINER_SEGMENT}', 0, coalesce(pack_size, 0)) AS pack1_size",
        "if(smallest_pack = pack_size, 0, smallest_pack) AS pack2_size",
        "piece_price",
        "tray_code",
        "active",
        *_PRODUCT_DETAIL_COLUMNS,
    )


def _join_flags_with_sequence(flags: DataFrame, sequence: DataFrame) -> DataFrame:
    return enrich(flags, required(sequence, "product_id", "sequence_no")).select(
        "instance",
        "product_id",
        "product_code",
        "full_description",
        "salable_flag",
        "sequence_no",
        "modified_date",
    )


@master(
    not_null("product_code"),
    tables={"product_salable_flags": "salable_flag", "product_sequence": "sequence_no"},
    combine=_join_flags_with_sequence,
)
def product_salable_sequence(src: Sources, attribute_col: str) -> DataFrame:
    """Return the salable/returnable flag or the display sequence of each active SKU.

    The two attributes have different consumers and are published as two tables, each with one row
    per SKU.
    """
    return (
        active(src.skus)
        .withColumn("salable_flag", expr(SALABLE_FLAG))
        .select(
            "instance",
            "product_id",
            "product_code",
            "full_description",
            attribute_col,
            "modified_date",
        )
    )


@master(not_null("center_code"))
def product_distribution(src: Sources) -> DataFrame:
    """Return the products distributed by each active center.

    One row per link, including inactive links. ``active`` and ``modified_date`` come from the
    product.
    """
    return enrich(
        src.links("CENTER_PRODUCT").select("instance", "sales_center_id", "product_id"),
        required(active(src.sales_centers), "sales_center_id", "center_code"),
        required(src.products, "product_id", "product_code", "active", "modified_date"),
    ).select("instance", "center_code", "product_code", "active", "modified_date")


@master(not_null("route_type"))
def route_type_products(src: Sources) -> DataFrame:
    """Return each route type's product assortment with sequence number and last modified time.

    A product may have been added to an assortment more than once. These links are deduplicated,
    keeping the latest ``modified_date``.
    """
    product_cols = ("product_code", "full_description", "product_level")
    links = enrich(
        active(src.links("ROUTE_TYPE_PRODUCT")),
        required(active(src.entries("ROUTE_TYPE")), "lov_id", route_type="lov_code"),
        optional(src.products, "product_id", *product_cols),
    )
    return links.groupBy("instance", "route_type", *product_cols, "sequence_no").agg(
        F.max("modified_date").alias("last_modified")
    )


def tagged_terms(src: Sources, tag_types: DataFrame, *tag_codes: str) -> DataFrame:
    """Return active group memberships whose type in ``tag_types`` matches one of ``tag_codes``."""
    matching_types = tag_types.filter(col("lov_code").isin(*tag_codes))
    return enrich(
        active(src.terms("TAGGING")),
        required(matching_types, {"kind_id": "lov_id"}, tagging_type="lov_code"),
    )


@master(not_null("group_code"))
def segment_sku_tagging(src: Sources) -> DataFrame:
    """Return must-sell and focus products for each location and retailer segment.

    A group has separate links for locations and segments and applies to their cross product.
    An unrestricted dimension is null.
    """
    links = src.links("APPLY")
    terms = enrich(
        tagged_terms(src, src.list_values, *SEGMENT_TAGS),
        optional(src.products, "product_id", "product_code", "full_description"),
        optional_many(
            links.filter("location_id IS NOT NULL"), "group_id", "location_id"
        ),
        optional_many(links.filter("lov_id IS NOT NULL"), "group_id", "lov_id"),
        optional(
            src.entries("LOCATION"), {"location_id": "lov_id"}, location_code="lov_code"
        ),
        optional(
            active(src.entries("RETAILER_SEGMENT_TYPE")),
            "lov_id",
            segment_code="lov_code",
        ),
    )
    return terms.select(
        "instance",
        "group_code",
        "group_name",
        "tagging_type",
        "product_code",
        "full_description",
        "effective_from",
        "effective_to",
        "location_code",
        "segment_code",
    )


@master(
    not_null("group_code"),
    tables={"inventory_split_groups": INVENTORY_SPLIT, "order_menu_groups": ORDER_MENU},
)
def product_group_channels(src: Sources, tag_code: str) -> DataFrame:
    """Return inventory split or order menu product groups with their format channels.

    Inventory splits require a channel. Order menus do not, but exist only in the national instance.
    """
    format_channels = active(src.entries(FORMAT_CHANNEL))
    channel_links = enrich(
        active(src.links("APPLY")),
        optional(format_channels, {"channel_id": "lov_id"}, format_code="lov_code"),
    )
    terms = enrich(
        tagged_terms(src, active(src.list_values), tag_code),
        optional(active(src.products), "product_id", "product_code"),
        optional(
            select_distinct_per_group(channel_links, "format_code"),
            "group_id",
            "format_code",
        ),
    )
    publish_filter = (
        col("instance") == NATIONAL
        if tag_code == ORDER_MENU
        else isnotnull("format_code")
    )
    return (
        terms.filter(publish_filter)
        .select(
            "instance",
            "tagging_type",
            "group_code",
            "group_name",
            "product_code",
            "format_code",
            "effective_from",
            "effective_to",
        )
        .distinct()
    )
