"""Master datasets for promotion schemes, discounts and their scope.

A promotion has one term per product and one APPLY link per retailer, channel or location, and
large promotions have many of both. To limit join fan-out, datasets that do not list products
deduplicate terms by their header columns and links by their targets before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from routebook.codes import FORMAT_CHANNEL
from routebook.dates import RunDates
from routebook.masters.dataset import master
from routebook.operators.expectations import not_null
from routebook.operators.lookups import (
    active,
    enrich,
    having,
    optional,
    optional_many,
    required,
)
from routebook.operators.periods import filter_unexpired
from routebook.sources import Sources

# Bill-level discounts that started in this inclusive year range are no longer honored.
RETIRED_BILL_YEARS = (2016, 2021)

_GROUP_CODE_RULES = not_null("group_code")
_PERIOD_COLUMNS = ("effective_from", "effective_to")


def select_distinct_per_group(df: DataFrame, *exprs: str) -> DataFrame:
    """Select the distinct values of the SQL expressions ``exprs`` within each group."""
    return df.selectExpr("instance", "group_id", *exprs).distinct()


def linked_list_entries(src: Sources, link_col: str, lov_type: str) -> DataFrame:
    """Return the code list entries linked to each group, joining on entry ID and ``active``."""
    join_keys = {link_col: "lov_id", "active": "active"}
    linked_entries = enrich(
        src.links("APPLY"),
        required(src.entries(lov_type), join_keys, "lov_code", "lov_name"),
    )
    return select_distinct_per_group(linked_entries, "active", "lov_code", "lov_name")


def _schemes(src: Sources, run_dates: RunDates) -> DataFrame:
    return filter_unexpired(src.terms("SCHEME"), run_dates.today)


def _discounts(src: Sources, run_dates: RunDates) -> DataFrame:
    discount_types = active(src.entries("DISCOUNT_TYPE"))
    return enrich(
        active(filter_unexpired(src.terms("DISCOUNT"), run_dates.today)),
        optional(discount_types, {"kind_id": "lov_id"}, discount_type="lov_code"),
    )


def _scheme_targets(schemes: DataFrame, targets: DataFrame, prefix: str) -> DataFrame:
    headers = select_distinct_per_group(
        schemes,
        "active",
        "group_code",
        "group_name",
        "to_date(effective_to) AS ends_on",
    )
    return (
        enrich(
            headers, required(targets, ["group_id", "active"], "lov_code", "lov_name")
        )
        .selectExpr(
            "instance",
            "group_code",
            "group_name",
            f"lov_code AS {prefix}_code",
            f"lov_name AS {prefix}_name",
            "ends_on",
        )
        .distinct()
    )


@master(_GROUP_CODE_RULES, dated=True)
def scheme_master(src: Sources, run_dates: RunDates) -> DataFrame:
    """Return unexpired schemes with their SKUs and buy/get slabs, both null for inactive terms.

    One row per product and slab. Schemes are published up to and including their end date, even
    if they have not started yet.
    """
    terms = enrich(
        _schemes(src, run_dates),
        optional(active(src.skus), "product_id", "product_code"),
        optional(src.list_values, {"kind_id": "lov_id"}, scheme_type="lov_code"),
    )
    slab_exprs = [
        f"if(active, {c}, NULL) AS {c}" for c in ("product_code", "buy_qty", "get_qty")
    ]
    return terms.selectExpr(
        "instance",
        "group_id",
        "group_code",
        "group_name",
        "scheme_type",
        *_PERIOD_COLUMNS,
        *slab_exprs,
        "active",
    ).distinct()


@master(_GROUP_CODE_RULES, dated=True)
def scheme_retailers(src: Sources, run_dates: RunDates) -> DataFrame:
    """Return the retailers included in or excluded from each unexpired scheme.

    ``store_mapping`` is the string 'True' for included retailers and 'False' otherwise. Links with
    no matching retailer have a null ``retailer_code``.
    """
    links = enrich(
        select_distinct_per_group(
            active(src.links("APPLY")), "retailer_id", "is_included"
        ),
        required(
            select_distinct_per_group(
                active(_schemes(src, run_dates)), "group_code", *_PERIOD_COLUMNS
            ),
            "group_id",
            "group_code",
            *_PERIOD_COLUMNS,
        ),
        optional(src.retailers, "retailer_id", "retailer_code"),
    )
    return links.selectExpr(
        "instance",
        "group_code",
        "retailer_code",
        "if(is_included, 'True', 'False') AS store_mapping",
        *_PERIOD_COLUMNS,
    ).distinct()


@master(_GROUP_CODE_RULES, dated=True)
def scheme_channels(src: Sources, run_dates: RunDates) -> DataFrame:
    """Return the format channels that each unexpired scheme applies to.

    One row per scheme, channel and end date. The term, link and channel must have the same
    ``active`` flag, so a scheme deactivated together with its channel is still included.
    """
    channels = linked_list_entries(src, "channel_id", FORMAT_CHANNEL)
    return _scheme_targets(_schemes(src, run_dates), channels, "format")


@master(_GROUP_CODE_RULES, dated=True)
def scheme_locations(src: Sources, run_dates: RunDates) -> DataFrame:
    """Return the locations of unexpired schemes that also apply to a format channel.

    One row per scheme, location and end date. The channel may belong to any unexpired scheme with
    the same code.
    """
    schemes = enrich(
        _schemes(src, run_dates),
        having(scheme_channels.rows(src, run_dates), "group_code"),
    )
    return _scheme_targets(
        schemes, linked_list_entries(src, "location_id", "LOCATION"), "location"
    )


@master(_GROUP_CODE_RULES, dated=True)
def discount_master(src: Sources, run_dates: RunDates) -> DataFrame:
    """Return unexpired discounts with their product, product level, percentage and type.

    A discount may reference a SKU or any level above it, as indicated by ``product_level``. The
    product columns are null if the product is inactive.
    """
    terms = enrich(
        _discounts(src, run_dates),
        optional(active(src.products), "product_id", "product_code", "product_level"),
    )
    return terms.selectExpr(
        "instance",
        "group_code",
        "group_name",
        "product_code",
        "product_level",
        *_PERIOD_COLUMNS,
        "term_value AS discount",
        "discount_type",
    ).distinct()


@master(_GROUP_CODE_RULES, dated=True)
def discount_retailers(src: Sources, run_dates: RunDates) -> DataFrame:
    """Return unexpired discounts with their linked retailers, keeping discounts that have none.

    One row per discount, period and retailer. Inclusions and exclusions are not distinguished.
    """
    retailer_cols = ("retailer_code", "retailer_name")
    retailer_links = select_distinct_per_group(
        active(src.links("APPLY")), "retailer_id"
    )
    discounts = enrich(
        select_distinct_per_group(
            _discounts(src, run_dates),
            "group_code",
            "group_name",
            *_PERIOD_COLUMNS,
            "discount_type",
        ),
        optional_many(retailer_links, "group_id", "retailer_id"),
        optional(active(src.retailers), "retailer_id", *retailer_cols),
    )
    return discounts.select(
        "instance",
        "group_code",
        "group_name",
        *_PERIOD_COLUMNS,
        *retailer_cols,
        "discount_type",
    ).distinct()


@master(_GROUP_CODE_RULES, dated=True)
def discount_channel_locations(src: Sources, run_dates: RunDates) -> DataFrame:
    """Return every combination of location and format channel for each unexpired discount.

    Discounts without an active location are excluded. The format columns are null for discounts
    without a channel.
    """
    locations = active(linked_list_entries(src, "location_id", "LOCATION"))
    channels = linked_list_entries(src, "channel_id", FORMAT_CHANNEL)
    header_cols = ("group_code", "group_name", "discount_type")
    discounts = enrich(
        select_distinct_per_group(
            _discounts(src, run_dates), *header_cols, "effective_to"
        ),
        required(
            locations, "group_id", location_code="lov_code", location_name="lov_name"
        ),
        optional(channels, "group_id", format_code="lov_code", format_name="lov_name"),
    )
    return discounts.select(
        "instance",
        *header_cols,
        "format_code",
        "format_name",
        "location_code",
        "location_name",
        "effective_to",
    ).distinct()


def bill_discount_links(src: Sources) -> DataFrame:
    """Return active links from bill-level SKU discounts to active retailers, with ``group_code``."""
    bill_type = active(src.list_values).filter("lov_code = 'BILL'")
    terms = enrich(
        active(src.terms("DISCOUNT")).filter(
            ~year("effective_from").between(*RETIRED_BILL_YEARS)
        ),
        required(bill_type, {"kind_id": "lov_id"}),
        required(active(src.skus), "product_id"),
    )
    return enrich(
        active(src.links("APPLY")),
        required(
            select_distinct_per_group(terms, "group_code"), "group_id", "group_code"
        ),
        required(active(src.retailers), "retailer_id"),
    )


@master(_GROUP_CODE_RULES)
def bill_discount_scope(src: Sources) -> DataFrame:
    """Expand bill-level discounts to their child channels and child locations.

    These discounts are defined one level above where they apply, so each link is expanded one
    level down both hierarchies. ``modified_date`` comes from the link.
    """
    scopes = bill_discount_links(src).select(
        "instance", "group_code", "channel_id", "location_id", "modified_date"
    )
    children = active(src.list_values)
    expanded_scopes = enrich(
        scopes.distinct(),
        required(children, {"channel_id": "lov_parent_id"}, format_code="lov_code"),
        required(children, {"location_id": "lov_parent_id"}, location_code="lov_code"),
    )
    return expanded_scopes.select(
        "instance", "group_code", "format_code", "location_code", "modified_date"
    ).distinct()
