"""Registry of all facts, ordered so the daily run starts the longest-running loads first."""

from routebook.facts import sales, settlements, stock, vans, visits, workforce

FACTS = {
    fact.name: fact
    for fact in (
        settlements.trip_settlement_upsert,
        settlements.trip_payment_upsert,
        sales.presale_order_upsert,
        sales.retailer_credit_snapshot,
        sales.chain_store_orders,
        sales.delivery_shortages,
        sales.product_buying,
        vans.van_stock_proposals,
        vans.van_unload_by_reason,
        vans.van_load_allocation,
        vans.van_load_status,
        vans.pending_van_loads,
        vans.van_rejections,
        stock.stock_freeze_snapshots,
        stock.goods_receipt_trays,
        stock.accepted_goods_notes,
        stock.stock_count_variance,
        stock.stock_transfers,
        stock.center_returns,
        stock.purchase_returns,
        visits.visit_details,
        visits.survey_answers,
        visits.service_payments,
        visits.visits_without_day_close,
        workforce.route_targets,
        workforce.payroll_two_day_refresh,
        workforce.recent_logins,
        workforce.mobile_app_versions,
    )
}

# Derived tables, rebuilt after their upstream facts are loaded.
COPIES = (settlements.trip_settlement_month,)
