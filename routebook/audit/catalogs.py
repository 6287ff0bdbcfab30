"""Definitions of the catalogs whose edits are merged into the audit table.

Each catalog specifies a DataFrame with audit columns and the expressions that label an edit.
Product edits are joined to the activity log and appended separately; see ``feed``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.audit.assignments import TARGET_COLUMNS, get_assignments
from routebook.codes import (
    CHANNEL_LEVELS,
    FORMAT_CHANNEL,
    INVENTORY_SPLIT,
    ORDER_MENU,
    SEGMENT_TAGS,
)
from routebook.masters import (
    centers,
    lists,
    people,
    pricing,
    products,
    promotions,
    routes,
)
from routebook.operators.grouping import aggregate_by_key
from routebook.operators.lookups import (
    Lookup,
    active,
    enrich,
    having,
    optional,
    required,
)
from routebook.operators.periods import filter_unexpired
from routebook.operators.trees import flatten_hierarchy
from routebook.sources import Sources

# Sales regions whose zip codes are audited.
AUDITED_REGIONS = ("SRT", "CTR", "MTR", "NRT", "ZNF")

# Postal codes created since the initial import are audited on every run.
POSTAL_CODES_SINCE = date(2023, 12, 2)


@dataclass(frozen=True)
class Catalog:
    """An audited dataset. All fields after ``rows`` are SQL expressions evaluated on ``rows``.

    Rows with the same code and edit time are deduplicated, keeping the smallest ``source_id``.
    A run selects rows where ``changed_at`` is within its window or ``always`` is true.
    """

    module: str
    rows: DataFrame
    source_id: str
    code: str
    description: str
    changed_at: str = "modified_date"
    always: str = "false"


def _entries(module: str, df: DataFrame, always: str = "false") -> Catalog:
    return Catalog(module, df, "lov_id", "lov_code", "lov_name", always=always)


def _build_group_catalog(
    module: str, terms: DataFrame, description: str = "group_name"
) -> Catalog:
    return Catalog(module, terms, "term_id", "group_code", description)


def _active_center_lookup(src: Sources) -> Lookup:
    return required(active(src.sales_centers), "sales_center_id", "center_code")


def _staffed_route_lookup(src: Sources) -> Lookup:
    return having(active(src.app_users), "route_id")


def master_catalogs(src: Sources) -> list[Catalog]:
    """Build catalogs for retailers, routes, sellers, SKU sequences and SKU salable flags."""
    retailers = active(src.retailers)
    skus = active(src.skus)
    staffed_routes = enrich(
        active(src.routes), _active_center_lookup(src), _staffed_route_lookup(src)
    )
    sellers = enrich(people.employees(src), _active_center_lookup(src))
    flagged_skus = skus.filter("sale_attribute IS NOT NULL")
    return [
        Catalog(
            "M10_RetailerMaster",
            retailers,
            "retailer_id",
            "retailer_code",
            "retailer_name",
        ),
        Catalog(
            "M07_RouteMaster", staffed_routes, "route_id", "center_code", "route_code"
        ),
        Catalog("M08_SellerMaster", sellers, "user_id", "center_code", "employee_code"),
        Catalog(
            "C20_ProductSequence",
            skus,
            "product_id",
            "product_code",
            "string(sequence_no)",
        ),
        Catalog(
            "ProductSetSalableFlag",
            flagged_skus,
            "product_id",
            "product_code",
            products.SALABLE_FLAG,
        ),
    ]


def list_catalogs(src: Sources) -> list[Catalog]:
    """Build catalogs for plants, national accounts, zip locations and postal codes."""
    location_paths = flatten_hierarchy(
        lists.location_levels(src, AUDITED_REGIONS), required
    )
    zip_locations = enrich(
        src.list_rows("LOCATION"), required(location_paths, {"lov_id": "zip_id"})
    )
    created_since_import = f"created_date >= timestamp_ntz '{POSTAL_CODES_SINCE}'"
    return [
        _entries("M29_PlantMaster", active(src.list_rows("PLANT"))),
        _entries(
            "CustomerHierarchy", active(src.list_rows(CHANNEL_LEVELS["national"]))
        ),
        _entries("M01_LocationMaster", zip_locations.filter("active IS NOT NULL")),
        _entries(
            "M40_PoliticalGeography",
            src.list_rows("POSTAL_CODE"),
            always=created_since_import,
        ),
    ]


def term_catalogs(src: Sources) -> list[Catalog]:
    """Build catalogs for prices, taxes, discounts and schemes, including expired ones."""
    prices = pricing.current_list_prices(src)
    taxes = pricing.taxed_products(src)
    return [
        _build_group_catalog("M13_PriceMaster", prices, description="product_code"),
        Catalog("M15_TaxGroup", taxes, "term_id", "product_code", "group_name"),
        _build_group_catalog("C21_DiscountMaster", active(src.terms("DISCOUNT"))),
        _build_group_catalog("C24_SchemeManagementMaster", src.terms("SCHEME")),
    ]


def mapping_catalogs(src: Sources) -> list[Catalog]:
    """Build catalogs for visit plans and product distribution (audited on product creation)."""
    visit_plans = enrich(routes.active_visit_plans(src), _staffed_route_lookup(src))
    center_products = enrich(
        src.links("CENTER_PRODUCT"),
        _active_center_lookup(src),
        required(src.products, "product_id", "product_code", launched="created_date"),
    )
    return [
        Catalog(
            "M12_RoutePlan",
            visit_plans,
            "mapping_id",
            "string(mapping_id)",
            "route_code",
        ),
        Catalog(
            "M09_ProductDistribution",
            center_products,
            "mapping_id",
            "center_code",
            "product_code",
            changed_at="launched",
        ),
    ]


def _min_target_per_group(df: DataFrame, column: str) -> DataFrame:
    """Return each group's minimum code as ``target``, so joins produce one row per edit."""
    return aggregate_by_key(
        df, ["instance", "group_id", "active"], target=F.min(column)
    )


def build_promotion_catalogs(src: Sources, today: date) -> list[Catalog]:
    """Build catalogs for the retailer and channel mappings of discounts and schemes."""
    links = active(src.links("APPLY"))
    join_keys = ["group_id", "active"]

    def get_min_retailer_codes(retailers: DataFrame) -> DataFrame:
        retailer_links = enrich(
            links, optional(retailers, "retailer_id", "retailer_code")
        )
        return _min_target_per_group(retailer_links, "retailer_code")

    channels = promotions.linked_list_entries(src, "channel_id", FORMAT_CHANNEL)
    min_child_codes = aggregate_by_key(
        active(src.list_values), ["instance", "lov_parent_id"], target=F.min("lov_code")
    )
    discounts = active(src.terms("DISCOUNT"))
    schemes = src.terms("SCHEME")
    discount_retailers = enrich(
        discounts,
        optional(get_min_retailer_codes(active(src.retailers)), join_keys, "target"),
    )
    scheme_retailers = enrich(
        filter_unexpired(schemes, today),
        required(get_min_retailer_codes(src.retailers), join_keys, "target"),
    )
    scheme_channels = enrich(
        schemes,
        required(_min_target_per_group(channels, "lov_code"), join_keys, "target"),
    )
    bill_links = enrich(
        promotions.bill_discount_links(src),
        required(min_child_codes, {"channel_id": "lov_parent_id"}, "target"),
        required(min_child_codes, {"location_id": "lov_parent_id"}),
    )
    return [
        _build_group_catalog(
            "C22_DiscountMappingRetailer", discount_retailers, "target"
        ),
        Catalog(
            "C23_DiscountMappingFormat_Channel",
            bill_links,
            "mapping_id",
            "group_code",
            "target",
        ),
        _build_group_catalog(
            "C25_SchemeManagementMappingRetailer", scheme_retailers, "target"
        ),
        _build_group_catalog(
            "C26_SchemeManagementMappingFormatChannel", scheme_channels, "target"
        ),
    ]


def build_group_catalogs(src: Sources) -> list[Catalog]:
    """Build catalogs for price lists mapped to a channel and the three product group types."""
    channels = promotions.linked_list_entries(src, "channel_id", FORMAT_CHANNEL)
    mapped_prices = enrich(src.terms("PRICE"), having(active(channels), "group_id"))
    channel_join_keys = {
        "group_id": "group_id",
        "active": "active",
        "group_code": "lov_code",
    }
    # A group is a menu if it is tagged as one or its code matches a channel it is mapped to.
    menus = enrich(
        src.terms("TAGGING"), having(channels, channel_join_keys)
    ).unionByName(
        products.tagged_terms(src, active(src.list_values), ORDER_MENU).drop(
            "tagging_type"
        )
    )
    inventory_splits = products.tagged_terms(
        src, active(src.list_values), INVENTORY_SPLIT
    )
    segment_terms = products.tagged_terms(src, src.list_values, *SEGMENT_TAGS)
    return [
        _build_group_catalog("M14_PriceMapping", mapped_prices),
        _build_group_catalog("C16_ProductGroup", menus),
        _build_group_catalog("C17_ProductGroup-InvSplit", inventory_splits),
        _build_group_catalog("SegmentSKUTaggingDump", segment_terms),
    ]


def build_center_catalogs(src: Sources) -> list[Catalog]:
    """Build catalogs for sales center managers, users, plants, retailer terms and route types."""
    managed_centers = enrich(src.app_users, _active_center_lookup(src))
    managed_centers = managed_centers.select(
        "instance", "parent_position_id", "center_code"
    ).distinct()
    managers = enrich(
        centers.division_managers(src),
        required(managed_centers, {"position_id": "parent_position_id"}, "center_code"),
    )
    centers_with_plants = enrich(
        active(src.table("sales_centers")),
        having(centers.plant_links(src), "sales_center_id"),
    )
    center_retailers = enrich(
        active(src.links("CENTER_RETAILER")),
        _active_center_lookup(src),
        required(
            active(src.retailers), "retailer_id", "retailer_code", "retailer_name"
        ),
    )
    route_types = active(src.entries("ROUTE_TYPE"))
    route_type_products = enrich(
        active(src.links("ROUTE_TYPE_PRODUCT")),
        required(route_types, "lov_id", "lov_code"),
        optional(src.products, "product_id", "product_code"),
    )
    routes_with_type = enrich(
        routes.operating_routes(src),
        required(route_types, {"route_type_id": "lov_id"}, "lov_name"),
    )
    users = people.users_with_job_position(src)
    return [
        Catalog("M03_SalesCenter", managers, "user_id", "center_code", "position_name"),
        Catalog("M04_DistributorUser", users, "user_id", "user_code", "first_name"),
        Catalog(
            "M30_PlantMapping",
            centers_with_plants,
            "sales_center_id",
            "center_code",
            "center_name",
        ),
        Catalog(
            "M11_RetailerAttribute",
            center_retailers,
            "mapping_id",
            "retailer_code",
            "retailer_name",
        ),
        Catalog(
            "M06_RouteType",
            route_type_products,
            "mapping_id",
            "lov_code",
            "product_code",
        ),
        Catalog(
            "M28_RouteTypeLeadTime",
            routes_with_type,
            "route_id",
            "center_code",
            "lov_name",
        ),
    ]


def build_assignment_catalog(src: Sources) -> Catalog:
    """Build a catalog of assignments using their own audit columns, labeled by type and targets."""
    description_expr = f"concat_ws(' ', map_type, {', '.join(TARGET_COLUMNS)})"
    return Catalog(
        "Assignment",
        get_assignments(src),
        "mapping_id",
        "string(mapping_id)",
        description_expr,
    )


def group_address_catalogs(src: Sources) -> list[Catalog]:
    """Build catalogs for group headers and addresses, whose edits update no term or retailer."""
    addresses = enrich(
        src.table("retailer_addresses"),
        optional(src.retailers, "retailer_id", "retailer_code"),
    )
    header_expr = "concat_ws(' ', term_type, group_code, group_name)"
    address_expr = (
        "concat_ws(' ', retailer_code, string(address_type), street, city, pin_code)"
    )
    return [
        Catalog(
            "GroupHeading",
            src.table("term_groups"),
            "group_id",
            "string(group_id)",
            header_expr,
        ),
        Catalog(
            "RetailerAddress",
            addresses,
            "address_id",
            "string(address_id)",
            address_expr,
        ),
    ]


def build_core_catalogs(src: Sources) -> list[Catalog]:
    """Build the master data catalogs, excluding those that only link masters to each other."""
    builders = (master_catalogs, list_catalogs, term_catalogs, mapping_catalogs)
    return [catalog for builder in builders for catalog in builder(src)]


def build_link_catalogs(src: Sources, today: date) -> list[Catalog]:
    """Build catalogs for promotion mappings, group mappings and sales center configuration."""
    return [
        *build_promotion_catalogs(src, today),
        *build_group_catalogs(src),
        *build_center_catalogs(src),
    ]


def build_all_catalogs(src: Sources, today: date) -> list[Catalog]:
    return [*build_core_catalogs(src), *build_link_catalogs(src, today)]
