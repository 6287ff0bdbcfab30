"""Route master datasets: routes, vans, visit plans and pre-sale to delivery route mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from routebook.codes import DELIVERY_SELLER, PRESALE_SELLER
from routebook.functions.visit_plans import plan_flags
from routebook.masters.dataset import master
from routebook.operators.expectations import ACTIVE_ONLY_RULES, not_null
from routebook.operators.lookups import (
    Lookup,
    active,
    enrich,
    having,
    optional,
    optional_many,
    required,
)
from routebook.scratch import materialized
from routebook.sources import Sources

# The legal entities whose delivery routes can serve a pre-sale route.
FIRST_ENTITY = 1
SECOND_ENTITY = 2


def operating_routes(src: Sources) -> DataFrame:
    """Return active routes of active centres that have a code, with the centre's code and name."""
    centers = active(src.sales_centers).filter("center_code IS NOT NULL")
    return enrich(
        active(src.routes),
        required(centers, "sales_center_id", "center_code", "center_name"),
    )


def _sellers(src: Sources, *seller_types: int) -> DataFrame:
    return active(src.app_users).filter(col("user_type_id").isin(*seller_types))


@master(not_null("route_id"))
def route_master(src: Sources) -> DataFrame:
    """Return staffed active routes with centre, route type, selling type and supervisor position.

    Selling type and supervisor come from the users assigned to the route, so a route with several
    sellers has one row per distinct (selling type, supervisor) pair.
    """
    assignments = active(src.app_users).select(
        "instance", "route_id", "user_type_id", "parent_position_id"
    )
    positions = src.app_users.select(
        "instance", "position_id", "position_name"
    ).distinct()
    route_columns = (
        "center_code",
        "center_name",
        "route_code",
        "route_name",
        "cost_center",
    )
    return (
        enrich(
            assignments.distinct(),
            optional_many(
                positions,
                {"parent_position_id": "position_id"},
                supervisor_position="position_name",
            ),
            required(
                operating_routes(src), "route_id", *route_columns, "route_type_id"
            ),
            optional(
                src.entries("SELLER_TYPE"),
                {"user_type_id": "lov_id"},
                selling_type="lov_code",
            ),
            optional(
                src.entries("ROUTE_TYPE"),
                {"route_type_id": "lov_id"},
                route_type="lov_name",
            ),
        )
        .select(
            "instance",
            "route_id",
            *route_columns,
            "selling_type",
            "supervisor_position",
            "route_type",
        )
        .distinct()
    )


@master(not_null("center_code"))
def route_type_lead_time(src: Sources) -> DataFrame:
    """Return the lead time in days of each route type in use at each centre.

    A route type is in use if an active route has it. There is one row per distinct lead time,
    which is null if none is configured.
    """
    used_route_types = operating_routes(src).selectExpr(
        "instance", "sales_center_id", "center_code", "route_type_id AS lov_id"
    )
    lead_times = src.links("LEAD_TIME").select(
        "instance", "sales_center_id", "lov_id", "period_days"
    )
    route_types = active(src.entries("ROUTE_TYPE"))
    df = enrich(
        used_route_types.distinct(),
        required(route_types, "lov_id", "modified_date", route_type="lov_name"),
        optional(
            lead_times.distinct(),
            ["sales_center_id", "lov_id"],
            lead_time="period_days",
        ),
    )
    return df.groupBy("instance", "center_code", "route_type", "lead_time").agg(
        F.max("modified_date").alias("last_modified")
    )


@master()
def van_master(src: Sources) -> DataFrame:
    """Return all vans with their centre; consumers expect ``van_type`` to be ten spaces.

    Vans are stored on the route record, so there is one row per route that has a van.
    """
    return enrich(
        src.routes.filter("van_code IS NOT NULL"),
        required(src.sales_centers, "sales_center_id", "center_code"),
    ).selectExpr(
        "instance",
        "center_code",
        "van_code",
        "van_plate",
        "space(10) AS van_type",
        "active",
        "created_date",
    )


def active_visit_plans(src: Sources) -> DataFrame:
    """Return active route-retailer links whose centre, route and retailer are also active."""
    return enrich(
        active(src.links("ROUTE_RETAILER")),
        required(active(src.sales_centers), "sales_center_id", "center_code"),
        required(
            active(src.retailers), "retailer_id", "retailer_code", "retailer_name"
        ),
        required(active(src.routes), "route_id", "route_code"),
    )


@master(
    {
        "valid_primary_id": "mapping_id IS NOT NULL",
        **not_null("retailer_code", "center_code"),
        **ACTIVE_ONLY_RULES,
    },
    details=["active"],
    order=["center_code", "route_code", "sequence_no"],
)
def route_visit_plan(src: Sources) -> DataFrame:
    """Return the visit schedule per seller and retailer as weekday and week-of-month flags.

    One row per route stop and active seller on that route. The flags save consumers from parsing
    free text; an unparseable plan sets no flags.
    """
    plans = enrich(
        active_visit_plans(src), required(active(src.app_users), "route_id", "user_id")
    )
    return plans.select(
        "instance",
        "mapping_id",
        "user_id",
        "center_code",
        "route_code",
        "retailer_code",
        "retailer_name",
        "sequence_no",
        *plan_flags("visit_plan"),
        "active",
    )


@master(not_null("center_code"), order=["center_code", "presale_route_code"])
def presale_delivery_route_pairs(src: Sources) -> DataFrame:
    """Return pairs of pre-sale and delivery routes that share a retailer in the same centre.

    No source table records which route delivers a pre-sale route's orders, so this is inferred
    from shared retailers. Pairs are deduplicated, and only the first legal entity is covered.
    """
    centers = src.sales_centers.filter(f"legal_entity = {FIRST_ENTITY}")
    stops = enrich(
        active(src.links("ROUTE_RETAILER")),
        required(centers, "sales_center_id", "center_code"),
    )
    join_keys = ["retailer_id", "instance", "center_code"]

    def get_retailer_routes(prefix: str, seller_type: int) -> DataFrame:
        staffed_stops = enrich(
            stops,
            having(_sellers(src, seller_type), "route_id"),
            optional(active(src.routes), "route_id", "route_code", "route_name"),
        )
        return staffed_stops.selectExpr(
            *join_keys,
            f"route_code AS {prefix}_route_code",
            f"route_name AS {prefix}_route_name",
        ).distinct()

    presale = get_retailer_routes("presale", PRESALE_SELLER)
    delivery = get_retailer_routes("delivery", DELIVERY_SELLER).filter(
        "delivery_route_code IS NOT NULL"
    )
    return presale.join(delivery, join_keys).drop("retailer_id").distinct()


@master(not_null("retailer_code", "center_code"))
def presale_route_comparison(src: Sources) -> DataFrame:
    """Return each retailer's pre-sale routes with the delivery routes of both legal entities.

    One row per combination of sellers, so routes with several sellers repeat. The seller-retailer
    assignments are materialized so that Spark does not recompute them for each of their five uses.
    """
    base_columns = (
        "instance",
        "retailer_code",
        "center_code",
        "route_code",
        "legal_entity",
    )
    stops = enrich(
        active(src.links("ROUTE_RETAILER")),
        required(
            _sellers(src, PRESALE_SELLER, DELIVERY_SELLER), "route_id", "user_type_id"
        ),
        optional(active(src.routes), "route_id", "route_code"),
        optional(src.retailers, "retailer_id", "retailer_code"),
        optional(src.sales_centers, "sales_center_id", "center_code", "legal_entity"),
    )
    assignments = materialized(stops.select(*base_columns, "user_type_id"))
    deliveries = assignments.filter(f"user_type_id = {DELIVERY_SELLER}")

    def build_delivery_lookup(prefix: str, entity: int) -> Lookup:
        aliases = {f"{prefix}_{name}": name for name in ("center_code", "route_code")}
        entity_deliveries = deliveries.filter(f"legal_entity = {entity}")
        return optional_many(entity_deliveries, "retailer_code", **aliases)

    return enrich(
        assignments.filter(f"user_type_id = {PRESALE_SELLER}"),
        build_delivery_lookup("first", FIRST_ENTITY),
        build_delivery_lookup("second", SECOND_ENTITY),
    ).select(
        *base_columns,
        "first_center_code",
        "first_route_code",
        "second_center_code",
        "second_route_code",
    )
