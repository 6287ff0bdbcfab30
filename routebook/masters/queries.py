"""Trial runs of the master datasets: each query publishes one dataset and reads it back.

Each dataset is documented where it is built; see ``routebook.trial`` for the trial setup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebook.masters import (
    centers,
    lists,
    people,
    pricing,
    products,
    promotions,
    retailers,
    routes,
    vouchers,
)
from routebook.masters.dataset import Master
from routebook.trial import TRIAL_RUN, open_trial


def _publish_and_read(
    dataset: Master, spark: SparkSession, source_dir: str
) -> DataFrame:
    src, warehouse = open_trial(spark, source_dir)
    dataset.publish(src, warehouse, TRIAL_RUN)
    return dataset.read(warehouse)


def scheme_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unexpired schemes with their SKUs and buy/get slabs; inactive terms have neither."""
    return _publish_and_read(promotions.scheme_master, spark, source_dir)


def scheme_retailers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the retailers included in or excluded from each unexpired scheme."""
    return _publish_and_read(promotions.scheme_retailers, spark, source_dir)


def scheme_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the format channels that each unexpired scheme applies to."""
    return _publish_and_read(promotions.scheme_channels, spark, source_dir)


def scheme_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the locations of unexpired schemes that also apply to a format channel."""
    return _publish_and_read(promotions.scheme_locations, spark, source_dir)


def discount_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unexpired discounts with product, product level, percentage rate and discount type."""
    return _publish_and_read(promotions.discount_master, spark, source_dir)


def discount_retailers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the retailers mapped to each unexpired discount, keeping discounts that have none."""
    return _publish_and_read(promotions.discount_retailers, spark, source_dir)


def discount_channel_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every combination of location and format channel for each unexpired discount."""
    return _publish_and_read(promotions.discount_channel_locations, spark, source_dir)


def bill_discount_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return bill-level discounts expanded to each child channel and child location."""
    return _publish_and_read(promotions.bill_discount_scope, spark, source_dir)


def product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every SKU with its five ancestors, pack sizes, tray and current base price."""
    return _publish_and_read(products.product_master, spark, source_dir)


def product_salable_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the salable and returnable flags and the display sequence of each active SKU."""
    return _publish_and_read(products.product_salable_sequence, spark, source_dir)


def product_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the products carried by each active centre."""
    return _publish_and_read(products.product_distribution, spark, source_dir)


def route_type_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product range of each route type, with its sequence and last modification."""
    return _publish_and_read(products.route_type_products, spark, source_dir)


def segment_sku_tagging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return must-sell and focus products for each combination of location and retailer segment."""
    return _publish_and_read(products.segment_sku_tagging, spark, source_dir)


def product_group_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return inventory-split and order-menu product groups with their format channels."""
    return _publish_and_read(products.product_group_channels, spark, source_dir)


def current_price_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current piece price of each product in every price list except the base list."""
    return _publish_and_read(pricing.current_price_master, spark, source_dir)


def price_group_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the price list for each format channel and location; 'ALL' means every location."""
    return _publish_and_read(pricing.price_group_mapping, spark, source_dir)


def tax_group_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the tax group of each product by location and effective period."""
    return _publish_and_read(pricing.tax_group_master, spark, source_dir)


def code_list_masters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active plants and product tax keys, and all postal codes (old addresses use them)."""
    return _publish_and_read(lists.code_list_masters, spark, source_dir)


def customer_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the channel hierarchy as paths from national account to format channel."""
    return _publish_and_read(lists.customer_hierarchy, spark, source_dir)


def location_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the location hierarchy as paths from country through sales region to zip code."""
    return _publish_and_read(lists.location_hierarchy, spark, source_dir)


def route_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staffed active routes with centre, route type, selling type and supervisor position."""
    return _publish_and_read(routes.route_master, spark, source_dir)


def route_type_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lead time in days of each route type in use at each centre."""
    return _publish_and_read(routes.route_type_lead_time, spark, source_dir)


def presale_delivery_route_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of pre-sale and delivery routes that share a retailer in the same centre."""
    return _publish_and_read(routes.presale_delivery_route_pairs, spark, source_dir)


def seller_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active employees of active centres with route, seller type and job position."""
    return _publish_and_read(people.seller_master, spark, source_dir)


def seller_supervisor_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each supervisor's sellers and their routes, based on the position hierarchy."""
    return _publish_and_read(people.seller_supervisor_map, spark, source_dir)


def user_access_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all accounts with their role; the last modified date is a proxy for the close date."""
    return _publish_and_read(people.user_access_report, spark, source_dir)


def plant_center_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the plants that supply each active centre and the company that owns each plant."""
    return _publish_and_read(centers.plant_center_map, spark, source_dir)


def sales_center_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active centres with their divisional manager's position, legal entity and district."""
    return _publish_and_read(centers.sales_center_master, spark, source_dir)


def sales_center_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the active addresses of active centres."""
    return _publish_and_read(centers.sales_center_addresses, spark, source_dir)


def presale_route_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each retailer's pre-sale routes with the delivery routes of both legal entities."""
    return _publish_and_read(routes.presale_route_comparison, spark, source_dir)


def van_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all vans with their centre; consumers expect ``van_type`` to be ten spaces."""
    return _publish_and_read(routes.van_master, spark, source_dir)


def employee_vouchers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return issued vouchers with the person charged, type, concept and creator."""
    return _publish_and_read(vouchers.employee_vouchers, spark, source_dir)


def expense_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return issued expense lines with type, subtype, user and creator."""
    return _publish_and_read(vouchers.expense_lines, spark, source_dir)


def tray_vouchers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return tray vouchers charged to sellers; consumers expect one identical row per line."""
    return _publish_and_read(vouchers.tray_vouchers, spark, source_dir)


def center_user_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active users with centre, role and job position."""
    return _publish_and_read(people.center_user_master, spark, source_dir)


def supervisor_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active supervisors with their centre."""
    return _publish_and_read(people.supervisor_master, spark, source_dir)


def retailer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every retailer with addresses, contacts, channel path, location and tax regime."""
    return _publish_and_read(retailers.retailer_master, spark, source_dir)


def retailer_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return credit period, segment, channel and invoice data per retailer and supplying centre."""
    return _publish_and_read(retailers.retailer_attributes, spark, source_dir)


def route_visit_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the visit schedule per seller and retailer as weekday and week-of-month flags."""
    return _publish_and_read(routes.route_visit_plan, spark, source_dir)


def retailer_price_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each retailer's price list, resolved by format channel and nearest mapped location."""
    return _publish_and_read(pricing.retailer_price_list, spark, source_dir)
