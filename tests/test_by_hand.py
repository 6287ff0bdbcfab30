"""Test each job family on a few synthetic rows against manually computed results."""

from datetime import date
from decimal import Decimal

from routebook import RunDates
from routebook.analytics import selling
from routebook.facts import sales, settlements, stock, vans, visits, workforce
from routebook.masters import lists, pricing, products, promotions, retailers, routes
from tests.support import at, collect_sorted

RUN = RunDates.on(date(2024, 7, 18))
NOON = at("2024-07-17 12:00")
CENTER = {
    "sales_center_id": 1,
    "center_code": "021",
    "warehouse_code": "W",
    "active": True,
}
ROUTE = {"route_id": 1, "sales_center_id": 1, "route_code": "R", "active": True}


def make_header(header_id, doc_type, **overrides):
    timestamps = dict.fromkeys(("doc_date", "created_date", "loaded_at"), NOON)
    foreign_keys = dict.fromkeys(
        ("sales_center_id", "route_id", "retailer_id", "user_id"), 1
    )
    return (
        {"header_id": header_id, "doc_type": doc_type, "active": True}
        | timestamps
        | foreign_keys
        | overrides
    )


def line(line_id, header_id, **overrides):
    return {
        "line_id": line_id,
        "header_id": header_id,
        "product_id": 1,
        "active": True,
        **overrides,
    }


def entry(lov_id, lov_type, parent_id=None, **overrides):
    defaults = {"lov_code": f"c{lov_id}", "lov_name": f"n{lov_id}", "active": True}
    return {
        "lov_id": lov_id,
        "lov_type": lov_type,
        "lov_parent_id": parent_id,
        **defaults,
        **overrides,
    }


def link(mapping_id, map_type, **overrides):
    return {"mapping_id": mapping_id, "map_type": map_type, "active": True, **overrides}


def term(term_id, term_type, group_id, **overrides):
    group = {"group_id": group_id, "group_code": f"g{term_id}", "term_type": term_type}
    return {"term_id": term_id, "product_id": 1, "active": True} | group | overrides


def shop(retailer_id, **overrides):
    return {
        "retailer_id": retailer_id,
        "retailer_code": f"s{retailer_id}",
        "active": True,
    } | overrides


PRODUCT_HIERARCHY = [
    {
        "product_id": n,
        "product_level": level,
        "parent_product_id": n + 1,
        "active": True,
    }
    | {"product_code": f"p{n}", "full_description": f"d{n}"}
    for n, level in enumerate((5, 4, 3, 2, 1, 6), start=1)
]
CHANNELS = [
    entry(1, "NATIONAL_CHANNEL_TYPE"),
    entry(2, "ACCOUNT_CHANNEL_TYPE", 1),
    entry(3, "SUB_CHAIN_TYPE", 2),
    entry(4, "FORMAT_CHANNEL_TYPE", 3),
]
# Cyclic hierarchy (child -> parent): 12 -> 11 -> 10 -> 11.
LOCATIONS = [
    entry(10, "LOCATION", 11),
    entry(11, "LOCATION", 10),
    entry(12, "LOCATION", 11),
]
TRAY_OF_EIGHT = link(1, "PACK", product_id=1, lov_id=861, pack_size=8)


def test_receipt_quantities_convert_to_trays_and_pieces(extracts):
    src = extracts(
        doc_headers=[make_header(1, "RECEIPT")],
        doc_lines=[line(1, 1, qty=20, received_qty=-9)],
        products=PRODUCT_HIERARCHY,
        mappings=[TRAY_OF_EIGHT],
    )
    df = stock.goods_receipt_trays.rows(src, RUN)
    assert collect_sorted(df, "expected_trays", "expected_pieces") == [
        (Decimal("2.5"), 4)
    ]
    assert collect_sorted(df, "received_trays", "received_pieces") == [
        (Decimal("-1.125"), -1)
    ]
    assert collect_sorted(df, "damaged_trays", "damaged_pieces") == [(0, 0)]


def test_van_load_counts_duplicates_and_keeps_headers_without_lines(extracts):
    loads = [
        make_header(n, "LOAD", status="A", reference_no=f"L{n}") for n in (1, 1, 2)
    ]
    lines = [line(1, 1, uom_id=861, qty=3, line_value=10)]
    lines += [line(2, 1, uom_id=9, qty=5, line_value=1)]
    units = [entry(861, "PRODUCT_UOM", lov_name="TRAY")]
    df = vans.van_load_allocation.rows(
        extracts(
            doc_headers=loads,
            doc_lines=lines,
            list_values=units,
            products=PRODUCT_HIERARCHY,
        ),
        RUN,
    )
    assert collect_sorted(
        df, "reference_no", "product_code", "tray", "piece", "load_value"
    ) == [
        ("L1", "p1", 6, 0, 22),
        ("L2", None, 0, 0, 0),
    ]


def test_unload_uses_trip_date_as_business_date(extracts):
    trips = [make_header(1, "TRIP"), make_header(2, "TRIP", doc_date=at("2024-07-16"))]
    unloads = [
        make_header(3, "UNLOAD", parent_id=1, doc_date=None),
        make_header(4, "UNLOAD", parent_id=2),
    ]
    lines = [
        line(1, 3, reason_id=0, qty=2),
        line(2, 3, reason_id=1035, qty=5),
        line(3, 4, qty=7),
    ]
    src = extracts(doc_headers=trips + unloads, doc_lines=lines)
    df = vans.van_unload_by_reason.rows(src, RUN)
    assert collect_sorted(df, "business_date", "fresh_qty", "cold_qty") == [
        (RUN.business_day, 2, 5)
    ]


def test_trip_uses_latest_settlement_loaded_before_cutoff(extracts):
    cutoff = at("2024-07-18 07:00")
    headers = [
        make_header(1, "TRIP", reference_no="T"),
        make_header(2, "STOCK_SETTLEMENT", parent_id=1, amount=2),
        make_header(3, "STOCK_SETTLEMENT", parent_id=1, amount=3),
        make_header(4, "STOCK_SETTLEMENT", parent_id=1, amount=4, loaded_at=cutoff),
        make_header(5, "CASH_SETTLEMENT", parent_id=2, amount=50),
    ]
    src = extracts(doc_headers=headers, sales_centers=[CENTER])
    df = settlements.trip_settlement_month.rows(src, RUN)
    assert collect_sorted(df, "trip_no", "stock_variance", "cash_received") == [
        ("T", 3, None)
    ]


def test_day_close_requires_trip_ending_on_same_date(extracts):
    headers = [
        make_header(1, "VISIT", end_time=NOON),
        make_header(2, "TRIP", end_time=at("2024-07-18 00:00")),
        make_header(
            3, "VISIT", doc_date=at("2024-07-16"), end_time=at("2024-07-16 09:00")
        ),
        make_header(4, "TRIP", end_time=at("2024-07-16 23:59")),
    ]
    src = extracts(doc_headers=headers, sales_centers=[CENTER], routes=[ROUTE])
    assert collect_sorted(
        visits.visits_without_day_close.rows(src, RUN), "visit_date"
    ) == [(NOON.date(),)]


def test_payroll_marks_substitutes(extracts):
    users = [{"user_id": n, "employee_code": f"e{n}"} for n in (1, 2)]
    headers = [make_header(n, "PAYROLL", backup_user_id=n, amount=n) for n in (1, 2, 3)]
    df = workforce.payroll_two_day_refresh.rows(
        extracts(doc_headers=headers, app_users=users), RUN
    )
    assert collect_sorted(df, "amount", "status") == [
        (1, "NORMAL"),
        (2, "SUPLENCIA"),
        (3, "SUPLENCIA"),
    ]


def test_facts_look_up_brand_in_published_master(extracts, warehouse):
    prices = [term(n, "PRICE", 1, uom_id=860, term_value=n) for n in (1, 2)]
    inactive_product = {
        **PRODUCT_HIERARCHY[0],
        "product_id": 9,
        "product_code": "p9",
        "active": False,
    }
    master_src = extracts(
        products=[*PRODUCT_HIERARCHY, inactive_product], product_terms=prices
    )
    products.product_master.publish(master_src, warehouse, RUN)
    src = extracts(
        doc_headers=[
            make_header(1, "ORDER", reference_no="O", delivery_date=NOON),
            make_header(2, "RETURN"),
            make_header(3, "RECEIPT"),
        ],
        doc_lines=[
            line(1, 1, line_value=7),
            line(2, 2, line_value=3),
            line(3, 2),
            line(4, 2, product_id=9),
            line(5, 3, product_id=9, received_qty=4),
        ],
        app_users=[{"user_id": 1, "user_type_id": 911, "active": True}],
        products=[PRODUCT_HIERARCHY[0], inactive_product],
        mappings=[{**TRAY_OF_EIGHT, "product_id": 9}],
    ).with_masters(warehouse.read)
    for fact in (
        sales.presale_order_upsert,
        stock.center_returns,
        stock.goods_receipt_trays,
    ):
        fact.load(src, warehouse, RUN)
    totals_df = selling.compute_brand_totals(warehouse)
    assert collect_sorted(
        totals_df.drop("instance", "business_date", "center_code")
    ) == [
        ("center_returns", None, None, None, None, 1, 0, None),
        ("center_returns", "p6", "d6", "p5", "d5", 2, 3, None),
        ("goods_receipt_trays", "p6", "d6", "p5", "d5", 1, None, Decimal("0.5")),
        ("presale_order_upsert", "p6", "d6", "p5", "d5", 1, 7, None),
    ]


def test_product_hierarchy_stops_at_first_inactive_ancestor(extracts):
    hierarchy = [
        {**node, "active": node["product_id"] != 4} for node in PRODUCT_HIERARCHY
    ]
    packs = [TRAY_OF_EIGHT, link(2, "PACK", product_id=1, lov_id=862, pack_size=3)]
    df = products.product_master.rows(extracts(products=hierarchy, mappings=packs), RUN)
    assert collect_sorted(
        df, "line_name", "segment_code", "category_code", "brand_code"
    ) == [("d2", "p3", None, None)]
    assert collect_sorted(df, "pack1_size", "pack2_size") == [(8, 3)]


def test_customer_hierarchy_keeps_partial_branches_and_drops_orphans(extracts):
    entries = [
        *CHANNELS,
        entry(5, "ACCOUNT_CHANNEL_TYPE", 1),
        entry(6, "SUB_CHAIN_TYPE", 99),
    ]
    df = lists.customer_hierarchy.rows(extracts(list_values=entries), RUN)
    assert collect_sorted(df, "account_code", "format_code") == [
        ("c2", "c4"),
        ("c5", None),
    ]


def test_retailer_master_deduplicates_retailers(extracts):
    duplicates = [
        shop(
            n, retailer_code="s", format_channel_id=4, modified_date=at(f"2024-07-0{n}")
        )
        for n in (1, 2)
    ]
    df = retailers.retailer_master.rows(
        extracts(retailers=duplicates, list_values=CHANNELS), RUN
    )
    assert collect_sorted(df, "national_name", "modified_date") == [
        ("n1", at("2024-07-02"))
    ]


def test_visit_plan_parsing_is_case_sensitive(extracts):
    route_stop = {
        "sales_center_id": 1,
        "route_id": 1,
        "retailer_id": 1,
        "visit_plan": "wk1,WK2;MON,tue",
    }
    src = extracts(
        mappings=[link(1, "ROUTE_RETAILER", **route_stop)],
        sales_centers=[CENTER],
        routes=[ROUTE],
        retailers=[shop(1)],
        app_users=[{"user_id": 1, "route_id": 1, "active": True}],
    )
    (row,) = collect_sorted(routes.route_visit_plan.rows(src, RUN).drop("active"))
    assert row[-11:] == (1, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0)


def test_scheme_end_date_is_inclusive(extracts):
    end_dates = [at("2024-07-17 23:59"), at("2024-07-18"), None]
    terms = [
        term(n, "SCHEME", n, effective_to=end_date)
        for n, end_date in enumerate(end_dates)
    ]
    df = promotions.scheme_master.rows(
        extracts(product_terms=terms, products=PRODUCT_HIERARCHY), RUN
    )
    assert collect_sorted(df, "group_code") == [("g1",)]


def test_price_list_prefers_most_specific_location_with_global_fallback(extracts):
    retailer_rows = [
        shop(n, format_channel_id=4, location_id=n) for n in (10, 12, 99)
    ] + [shop(1)]
    mappings = [
        link(n, "APPLY", group_id=group_id, channel_id=4, location_id=location_id)
        for n, group_id, location_id in [
            (1, 1, 11),
            (2, 2, 11),
            (3, 1, 10),
            (9, 1, None),
            (8, 7, 12),
        ]
    ]
    terms = [
        term(1, "PRICE", 1),
        term(3, "PRICE", 2),
        term(2, "PRICE", 2),
        term(4, "TAX", 7),
    ]
    src = extracts(
        retailers=retailer_rows,
        mappings=mappings,
        product_terms=terms,
        list_values=CHANNELS + LOCATIONS,
    )
    df = pricing.retailer_price_list.rows(src, RUN)
    assert collect_sorted(
        df, "retailer_id", "mapping_id", "group_code", "location_code"
    ) == [
        (1, None, None, None),
        (10, 3, "g1", "c10"),
        (12, 2, "g2", "c11"),
        (99, 9, "g1", "ALL"),
    ]


def test_free_goods_use_highest_qualifying_tier(extracts):
    period = {
        "effective_from": at("2024-07-17 23:00"),
        "effective_to": at("2024-07-17 01:00"),
    }
    tiers = [
        term(n, "SCHEME", 1, buy_qty=10 * n, get_qty=n, **period) for n in (1, 2, 6)
    ]
    orders = [make_header(n, "ORDER", retailer_id=n) for n in (1, 1, 2)]
    lines = [line(n, n, qty=4, conversion_qty=12) for n in (1, 1, 2)] + [
        line(3, 1, qty=5)
    ]
    src = extracts(
        doc_headers=orders,
        doc_lines=lines,
        product_terms=tiers,
        list_values=LOCATIONS,
        retailers=[shop(n, location_id=12) for n in (1, 2)],
        mappings=[
            link(1, "APPLY", group_id=1, location_id=10),
            link(2, "APPLY", group_id=1, retailer_id=2),
        ],
    )
    df = selling.compute_free_goods(src)
    assert collect_sorted(df, "header_id", "term_id", "pieces", "free_pieces") == [
        (1, 2, 48, 4)
    ]


def test_daily_route_summary_counts_amended_order_once(extracts):
    headers = [
        *[make_header(1, "VISIT", start_time=NOON, end_time=at("2024-07-17 12:10:30"))]
        * 2,
        make_header(
            2, "VISIT", retailer_id=2, start_time=NOON, end_time=at("2024-07-17 11:00")
        ),
        *(make_header(n, "ORDER", reference_no="O") for n in (3, 4)),
        make_header(
            5,
            "INVOICE",
            retailer_id=3,
            amount=-5,
            start_time=NOON,
            end_time=at("2024-07-18"),
        ),
        make_header(6, "DELIVERY"),
    ]
    lines = [line(1, 3, line_value=100), *[line(2, 4, line_value=70)] * 2]
    lines += [line(3, 6, qty=3, ordered_qty=4), line(4, 6, qty=9)]
    assert collect_sorted(
        selling.summarize_route_days(extracts(doc_headers=headers, doc_lines=lines))
    ) == [("National", 1, NOON.date(), 2, 1, 10.5, 70, -5, 0.75)]
