"""Retailer master datasets: addresses, contacts, channel and trading terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode_outer, expr

from routebook.codes import CHANNEL_LEVELS, DELIVERY_ADDRESS, INVOICE_ADDRESS
from routebook.masters.dataset import master
from routebook.masters.lists import complete_channel_paths
from routebook.operators.expectations import ACTIVE_ONLY_RULES, not_null
from routebook.operators.grouping import pack_struct
from routebook.operators.lookups import Lookup, active, enrich, optional, required
from routebook.sources import Sources

_CHANNEL_CODE_COLUMNS = tuple(f"{level}_code" for level in CHANNEL_LEVELS)
_CHANNEL_NAME_COLUMNS = tuple(f"{level}_name" for level in CHANNEL_LEVELS)
_DETAIL_COLUMNS = ("modified_date", *_CHANNEL_NAME_COLUMNS, "tax_regime_name")


def _active_addresses_sql(address_type: int) -> str:
    return f"filter(addresses, a -> a.active AND a.address_type = {address_type})"


def _contact_names_sql(primary: bool) -> str:
    return f"filter(contacts, c -> c.active AND c.is_primary = {primary}).first_name"


def _explode_distinct(**array_exprs: str) -> Lookup:
    """Explode arrays into one row per combination of distinct elements; empty arrays yield null."""

    def explode_arrays(df: DataFrame) -> DataFrame:
        df = df.withColumns(
            {name: array_distinct(expr(e)) for name, e in array_exprs.items()}
        )
        for name in array_exprs:
            df = df.withColumn(name, explode_outer(name))
        return df

    return explode_arrays


def _address_columns(prefix: str) -> list[str]:
    return [
        f"{prefix}.{field} AS {prefix}_{field}"
        for field in ("street", "city", "pin_code")
    ]


def _channel_path_lookup(src: Sources) -> Lookup:
    paths = complete_channel_paths(src)
    return optional(
        paths,
        {"format_channel_id": "format_id"},
        *_CHANNEL_CODE_COLUMNS,
        *_CHANNEL_NAME_COLUMNS,
    )


@master(
    {
        **not_null("retailer_code", "retailer_name"),
        "has_delivery_address": "del_street IS NOT NULL OR del_city IS NOT NULL",
    },
    details=_DETAIL_COLUMNS,
    order=["retailer_code"],
)
def retailer_master(src: Sources) -> DataFrame:
    """Return every retailer with addresses, contacts, channel path, location and tax regime.

    Usually one row per retailer, active or inactive. A retailer with several active addresses or
    contacts of one type has a row for each combination. The channel columns are populated only if
    the whole path up to the national account is active. Rows that differ only in their detail
    columns are deduplicated, keeping the most recently modified.
    """
    tax_regimes = active(src.entries("TAX_SYSTEM_TYPE"))
    tax_regime_key = {"tax_regime_id": "lov_id"}
    retailers = enrich(
        src.retailers,
        _channel_path_lookup(src),
        optional(
            src.entries("LOCATION"), {"location_id": "lov_id"}, location_code="lov_code"
        ),
        optional(
            tax_regimes,
            tax_regime_key,
            tax_regime="lov_code",
            tax_regime_name="lov_name",
        ),
        _explode_distinct(
            **{
                "del": _active_addresses_sql(DELIVERY_ADDRESS),
                "inv": _active_addresses_sql(INVOICE_ADDRESS),
            },
            primary_contact=_contact_names_sql(primary=True),
            secondary_contact=_contact_names_sql(primary=False),
        ),
    )
    df = retailers.withColumn("details", pack_struct(_DETAIL_COLUMNS)).selectExpr(
        "instance",
        "retailer_code",
        "retailer_name",
        *_CHANNEL_CODE_COLUMNS,
        "location_code",
        *_address_columns("del"),
        *_address_columns("inv"),
        "primary_contact",
        "secondary_contact",
        "tax_number",
        "tax_regime",
        "CAST(0 AS decimal(10,4)) AS invoice_limit",
        "active",
        "created_date",
        "details",
    )
    base_columns = df.drop("details").columns
    # This is a sort-based aggregation. Putting retailer_code first speeds up the sort and matches
    # the sort order of the output files.
    group_keys = [
        "retailer_code",
        *(name for name in base_columns if name != "retailer_code"),
    ]
    return (
        df.groupBy(group_keys)
        .agg(F.max("details").alias("details"))
        .select(*base_columns, "details.*")
    )


@master(
    not_null("retailer_code", "center_code") | ACTIVE_ONLY_RULES, details=["active"]
)
def retailer_attributes(src: Sources) -> DataFrame:
    """Return credit period, segment, channel and invoice data per retailer and supplying centre.

    One row per active retailer, active centre and invoice address. A null credit period defaults
    to 0.
    """
    retailer_columns = ("retailer_code", "retailer_name")
    center_columns = ("center_code", "legal_entity_code")
    center_retailers = enrich(
        active(src.links("CENTER_RETAILER")),
        required(active(src.sales_centers), "sales_center_id", *center_columns),
        required(
            active(src.retailers),
            "retailer_id",
            *retailer_columns,
            "format_channel_id",
            "tax_number",
            "addresses",
        ),
        optional(
            src.entries("RETAILER_SEGMENT_TYPE"), "lov_id", segment_code="lov_code"
        ),
        _channel_path_lookup(src),
        _explode_distinct(inv=_active_addresses_sql(INVOICE_ADDRESS)),
    )
    return center_retailers.selectExpr(
        "instance",
        "retailer_id",
        *retailer_columns,
        *center_columns,
        "coalesce(period_days, 0) AS credit_period",
        "segment_code",
        "national_code",
        "format_code",
        "tax_number",
        *_address_columns("inv"),
        "active",
    ).distinct()
