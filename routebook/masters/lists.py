"""Master datasets for code lists and the channel and location hierarchies stored in them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from routebook.codes import CHANNEL_LEVELS, COUNTRY, REGIONS
from routebook.functions.clock import format_datetime_12h
from routebook.masters.dataset import master
from routebook.operators.expectations import not_null
from routebook.operators.lookups import active, required
from routebook.operators.sizing import broadcast_if_small
from routebook.operators.trees import (
    transitive_closure,
    select_path_labels,
    flatten_hierarchy,
)
from routebook.sources import Sources


def _channel_levels(src: Sources) -> dict[str, DataFrame]:
    return {
        level: active(src.list_rows(lov_type))
        for level, lov_type in CHANNEL_LEVELS.items()
    }


def complete_channel_paths(src: Sources) -> DataFrame:
    """Return one row per format channel with a fully active path to its national account."""
    return broadcast_if_small(flatten_hierarchy(_channel_levels(src), required))


def location_levels(src: Sources, region_codes: Sequence[str]) -> dict[str, DataFrame]:
    """Return the candidate entries for each level of the location hierarchy."""
    locations = src.list_rows("LOCATION")
    return {
        "country": active(locations).filter(col("lov_code") == COUNTRY),
        "region": locations.filter(col("lov_code").isin(*region_codes)),
        "area": locations,
        "district": locations,
        "zip": locations,
    }


def location_ancestors(src: Sources) -> DataFrame:
    """Map each ``location_id`` to itself and its ancestors (``ancestor_id``, ``distance``)."""
    nodes = src.list_rows("LOCATION").selectExpr(
        "lov_type AS tree",
        "instance",
        "lov_id AS node_id",
        "lov_parent_id AS parent_id",
    )
    return transitive_closure(nodes).withColumnRenamed("node_id", "location_id")


@master(not_null("national_code"), order=[f"{level}_code" for level in CHANNEL_LEVELS])
def customer_hierarchy(src: Sources) -> DataFrame:
    """Flatten the channel hierarchy into paths from national account to format channel.

    Each path is one row, because reports group retailers by any of the four levels. Only active
    entries are used. Incomplete branches are kept with nulls for the missing lower levels, while
    orphaned entries with no national account are excluded.
    """
    levels = _channel_levels(src)
    return select_path_labels(flatten_hierarchy(levels), levels)


@master(
    not_null("country_code"),
    order=["region_code", "area_code", "district_code", "zip_code"],
)
def location_hierarchy(src: Sources) -> DataFrame:
    """Flatten the location hierarchy into paths from country through sales region to zip code.

    All locations share one list, so an entry's level is its depth below the country. Inactive
    locations are included. Incomplete branches have nulls for the missing lower levels.
    """
    levels = location_levels(src, REGIONS)
    return select_path_labels(
        flatten_hierarchy(levels).filter("region_id IS NOT NULL"), levels
    )


@master(
    not_null("lov_code"),
    tables={
        "plants": "PLANT",
        "product_tax_keys": "CLAVE_PROD_TYPE",
        "postal_codes": "POSTAL_CODE",
    },
)
def code_list_masters(src: Sources, lov_type: str) -> DataFrame:
    """Return one code list: active plants, active product tax keys or all postal codes.

    Inactive postal codes are kept because old addresses still reference them. Each list has its
    own table. ``created_text``, the creation time in 12-hour format, is populated only for plants.
    """
    entries = src.list_rows(lov_type).filter("active OR lov_type = 'POSTAL_CODE'")
    created_text = (
        format_datetime_12h("created_date")
        if lov_type == "PLANT"
        else expr("string(NULL)")
    )
    return entries.select(
        "instance",
        "lov_id",
        "lov_type",
        "lov_code",
        "lov_name",
        "active",
        created_text.alias("created_text"),
    )
