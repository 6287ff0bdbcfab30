"""Registry of master datasets by layer. The daily run publishes the layers sequentially."""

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

LAYERS = {
    1: (
        promotions.scheme_master,
        promotions.scheme_retailers,
        promotions.scheme_channels,
        promotions.scheme_locations,
        promotions.discount_master,
        promotions.discount_retailers,
        promotions.discount_channel_locations,
        promotions.bill_discount_scope,
        products.product_master,
        products.product_salable_sequence,
        products.product_distribution,
        products.route_type_products,
        products.segment_sku_tagging,
        products.product_group_channels,
        pricing.current_price_master,
        pricing.price_group_mapping,
        pricing.tax_group_master,
        lists.code_list_masters,
        lists.customer_hierarchy,
        lists.location_hierarchy,
        routes.route_master,
        routes.route_type_lead_time,
        routes.presale_delivery_route_pairs,
        people.seller_master,
        people.seller_supervisor_map,
        people.user_access_report,
        centers.plant_center_map,
        centers.sales_center_master,
        centers.sales_center_addresses,
    ),
    2: (
        routes.presale_route_comparison,
        routes.van_master,
        vouchers.employee_vouchers,
        vouchers.expense_lines,
        vouchers.tray_vouchers,
        people.center_user_master,
        people.supervisor_master,
    ),
    3: (
        retailers.retailer_master,
        retailers.retailer_attributes,
        routes.route_visit_plan,
    ),
}

DAILY_MASTERS = {
    dataset.name: dataset for layer in LAYERS.values() for dataset in layer
}

# Daily datasets plus those published on demand.
MASTERS = DAILY_MASTERS | {
    pricing.retailer_price_list.name: pricing.retailer_price_list
}
