"""Master datasets for price lists and tax groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, min_by

from routebook.codes import (
    BASE_PRICE_LIST_CODE,
    BASE_PRICE_LIST_ID,
    FORMAT_CHANNEL,
    PIECE,
)
from routebook.masters.dataset import master
from routebook.masters.lists import location_ancestors
from routebook.masters.promotions import select_distinct_per_group
from routebook.operators.expectations import not_null
from routebook.operators.grouping import least_per_key, aggregate_by_key
from routebook.operators.lookups import active, enrich, having, optional, required
from routebook.operators.periods import filter_open_ended
from routebook.sources import Sources


def base_piece_prices(src: Sources) -> DataFrame:
    """Return all piece prices in the base price list, including historical ones."""
    return src.terms("PRICE").filter(
        f"uom_id = {PIECE} AND group_id = {BASE_PRICE_LIST_ID}"
    )


def current_list_prices(src: Sources) -> DataFrame:
    """Return open-ended piece prices for active products, excluding the base price list."""
    terms = filter_open_ended(active(src.terms("PRICE"))).filter(
        f"uom_id = {PIECE} AND term_value IS NOT NULL AND group_code <> '{BASE_PRICE_LIST_CODE}'"
    )
    return enrich(
        terms,
        required(
            active(src.products), "product_id", "product_code", "full_description"
        ),
    )


@master(not_null("group_code"))
def current_price_master(src: Sources) -> DataFrame:
    """Return the current piece price per product and price list, excluding the base list.

    A price is current if it has no end date. If two prices are open-ended, both are returned
    rather than silently deduplicated.
    """
    return current_list_prices(src).selectExpr(
        "instance",
        "term_id",
        "group_code",
        "product_code",
        "full_description",
        "effective_from",
        "term_value AS piece_price",
    )


@master(not_null("mapping_id"))
def price_group_mapping(src: Sources) -> DataFrame:
    """Map price lists to format channels and locations, where 'ALL' means every location.

    One row per active link to an active channel. A list's code and name come from its price
    records, so inconsistent records produce one row per distinct code and name.
    """
    price_lists = select_distinct_per_group(
        src.terms("PRICE"), "group_code", "group_name"
    )
    channels = active(src.entries(FORMAT_CHANNEL))
    links = enrich(
        active(src.links("APPLY")),
        required(channels, {"channel_id": "lov_id"}, "lov_code", "lov_name"),
        required(price_lists, "group_id", "group_code", "group_name"),
        optional(
            src.entries("LOCATION"), {"location_id": "lov_id"}, location_code="lov_code"
        ),
    )
    return links.selectExpr(
        "instance",
        "mapping_id",
        "group_code",
        "group_name",
        "coalesce(location_code, 'ALL') AS location_code",
        "lov_code AS format_code",
        "lov_name AS format_name",
        "0 AS row_id",
        "modified_date",
    )


@master(not_null("retailer_code"), order=["retailer_code"])
def retailer_price_list(src: Sources) -> DataFrame:
    """Resolve each retailer's price list from its format channel and nearest mapped location.

    The lookup walks up the hierarchy from the retailer's own location and falls back to 'ALL'.
    Ties are broken by the latest link (highest ``mapping_id``). The lookup runs once per channel
    and location rather than once per retailer.
    """
    prices = src.terms("PRICE")
    header_cols = ("group_code", "group_name")
    links = enrich(
        active(src.links("APPLY")),
        having(prices, "group_id"),
        required(active(src.entries(FORMAT_CHANNEL)), {"channel_id": "lov_id"}),
        optional(src.entries("LOCATION"), {"location_id": "lov_id"}, "lov_code"),
    ).selectExpr(
        "instance",
        "channel_id AS format_channel_id",
        "location_id AS ancestor_id",
        "struct(mapping_id, group_id, coalesce(lov_code, 'ALL') AS location_code) AS link",
    )
    channel_keys = ["instance", "format_channel_id"]
    location_keys = [*channel_keys, "location_id"]
    ancestor_keys = [*channel_keys, "ancestor_id"]
    latest_links = aggregate_by_key(links, ancestor_keys, link=F.max("link"))
    candidates = enrich(
        src.retailers.select(*location_keys).distinct(),
        required(location_ancestors(src), "location_id", "ancestor_id", "distance"),
        required(latest_links, ancestor_keys, "link"),
    )
    retailers = enrich(
        src.retailers,
        optional(
            aggregate_by_key(
                candidates, location_keys, near=min_by("link", "distance")
            ),
            location_keys,
            "near",
        ),
        optional(
            latest_links.filter("ancestor_id IS NULL"), channel_keys, everywhere="link"
        ),
    ).withColumn("link", coalesce("near", "everywhere"))
    terms = prices.select("instance", "group_id", "term_id", *header_cols)
    return enrich(
        retailers.select("instance", "retailer_id", "retailer_code", "link.*"),
        optional(
            least_per_key(terms, ["instance", "group_id"], ["term_id"]),
            "group_id",
            *header_cols,
        ),
    ).select(
        "instance",
        "retailer_id",
        "retailer_code",
        "mapping_id",
        "group_id",
        *header_cols,
        "location_code",
    )


def taxed_products(src: Sources) -> DataFrame:
    """Return active tax terms with their product code and level."""
    products = src.products.filter(isnotnull("product_level"))
    return enrich(
        active(src.terms("TAX")),
        required(products, "product_id", "product_code", "product_level"),
    )


@master(not_null("group_name"))
def tax_group_master(src: Sources) -> DataFrame:
    """Map tax groups to products by location and effective period.

    Past and future periods are included so that historical invoices can be checked. Groups with
    no linked location have a null ``location_name``.
    """
    location_links = enrich(
        src.links("APPLY"),
        optional(
            src.entries("LOCATION"), {"location_id": "lov_id"}, location_name="lov_name"
        ),
    )
    terms = enrich(
        taxed_products(src),
        optional(
            select_distinct_per_group(location_links, "location_name"),
            "group_id",
            "location_name",
        ),
    )
    return terms.select(
        "instance",
        "group_name",
        "product_code",
        "product_level",
        "location_name",
        "effective_from",
        "effective_to",
    ).distinct()
