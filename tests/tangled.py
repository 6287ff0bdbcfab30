"""Generate small synthetic extracts with a high rate of real-world edge cases.

IDs and codes come from small ranges, so keys repeat and collide across instances. Any column may
be null, foreign keys may reference a missing row or a row of the wrong type, rows may be
duplicated, and timestamps fall exactly on the boundaries that the jobs check.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from routebook.codes import CHANNEL_LEVELS

NATIONAL, ACCOUNT, SUB_CHAIN, FORMAT = CHANNEL_LEVELS.values()
TODAY = datetime(2024, 7, 18)
HOUR_MS = 3_600_000

LIST_CODES = {
    "TRANSACTION_TYPE": ["SR", "SR", "sr"],
    "DISCOUNT_TYPE": ["BILL", "BILL", "ITEM"],
    "PRODUCT_TAGGING": ["INVSPLIT", "MENU_STK_O", "MUST_SELL", "FOCUS", "focus"],
    "PLANT": ["ZORVINA VELTRANO", "de QUIMBRAL", "ZORVINA", "veltrano"],
    "PAYMENT_TYPE": ["Efectivo", "Efectivo", "Crédito AR", "Crédito AR", "Cheques"],
}
PLAIN_LISTS = """SCHEME_TYPE ROLE JOB_POSITION ROUTE_TYPE VOUCHER_TYPE VOUCHER_CONCEPT EXPENSE_TYPE
    EXPENSE_SUB_TYPE TARGET_PARAMETERS STOCK_LOCATION TAX_SYSTEM_TYPE RETAILER_SEGMENT_TYPE
    CLAVE_PROD_TYPE POSTAL_CODE QUESTION""".split()
FIXED_ENTRIES = {
    "PRODUCT_UOM": {860: "Piece", 861: "TRAY", 862: "bag", 863: "Tray "},
    "SELLER_TYPE": {909: "Delivery", 911: "Presale"},
    "REASON": {1002: "Unsalable", 1003: "Damaged", 1035: "Cold"},
    "STOCK_LOCATION": {0: "None", -1: "Floor"},
}
TERM_KINDS = {
    "PRICE": "ROLE",
    "TAX": "ROLE",
    "DISCOUNT": "DISCOUNT_TYPE",
    "SCHEME": "SCHEME_TYPE",
    "TAGGING": "PRODUCT_TAGGING",
}
LINK_LISTS = {
    "ROUTE_RETAILER": "ROLE",
    "CENTER_RETAILER": "RETAILER_SEGMENT_TYPE",
    "CENTER_PRODUCT": "ROLE",
    "CENTER_PLANT": "PLANT",
    "LEAD_TIME": "ROUTE_TYPE",
    "ROUTE_TYPE_PRODUCT": "ROUTE_TYPE",
    "PACK": "PRODUCT_UOM",
    "APPLY": "RETAILER_SEGMENT_TYPE",
}
DOC_TYPES = """TRIP STOCK_SETTLEMENT CASH_SETTLEMENT VISIT ORDER ORDER DELIVERY INVOICE DUE
    SERVICE_PAYMENT SURVEY PROPOSAL PROPOSAL LOAD LOAD UNLOAD PAYROLL TARGET VAN_FREEZE
    CENTER_FREEZE RECEIPT ADJUSTMENT RETURN TRANSFER VOUCHER EXPENSE TRAY_VOUCHER""".split()
HEADER_LISTS = {"PAYROLL": "JOB_POSITION", "TARGET": "TARGET_PARAMETERS"}
LINE_LISTS = {"SURVEY": "QUESTION", "EXPENSE": "EXPENSE_TYPE"}
VISIT_PLANS = [
    "wk1,wk3;MON,WED",
    "wk3wk2wk4TUEWEDTHU",
    "wk3;wed",
    "MONTHLY wk3",
    "WK3;THU",
    "",
]
SYNC_HEADERS = [
    '{"VersionCode": "7"}',
    '{"VersionCode": 8}',
    '{"VersionCode": null}',
    '{"versioncode": "7"}',
    '{"Device": {"VersionCode": "7"}}',
    '{"VersionCode": "7", "Dev',
]


def generate_messy_rows(seed):
    """Return synthetic rows keyed by extract name."""
    rng, rows = random.Random(seed), {}
    for instance in ("National", "Regional"):
        _InstanceGenerator(rng, instance, rows).fill()
    for table in rows.values():
        rng.shuffle(table)
    for instance in ("National", "Regional"):
        _InstanceGenerator(rng, instance, rows).groups_and_addresses()
    return rows


class _InstanceGenerator:
    def __init__(self, rng, name, rows):
        self.chance = rng
        self.name = name
        self.rows = rows
        self.ids, self.last_id = {}, {}

    def fill(self):
        self.lists()
        self.organisation()
        self.products()
        self.terms_and_links()
        self.documents()
        self.logs_and_changes()

    def any_of(self, *values):
        return None if self.chance.random() < 0.06 else self.chance.choice(values)

    def link(self, kind):
        if self.chance.random() < 0.06:
            return self.chance.randrange(1, 200)
        return self.any_of(*self.ids[kind])

    def flag(self):
        return self.any_of(*[True] * 7, False)

    def text(self):
        return self.any_of(
            *"ABCDEFGH", "a", "A ", "", "Ñu\n", "V000123R007x", "é" * 15, "x" * 51
        )

    def number(self):
        random_value = Decimal(self.chance.randrange(-200_000, 900_000)) / 10_000
        return self.any_of(
            random_value,
            random_value,
            *map(Decimal, ("0", "6", "25", "-7", "2.5", "-0.005")),
        )

    def count(self):
        return self.any_of(0, -2, 3, 8, 20)

    def moment(self):
        days_ago = self.any_of(
            0, 1, 1, 1, 2, 2, 3, 6, 7, 14, 28, 30, 31, 44, 109, 182, 183, 199, 229
        )
        seconds = self.chance.choice(
            (0, 0, 1e-6, 59.5, 9000, 25199, 25200, 43200, 86399.999999)
        )
        return (
            None
            if days_ago is None
            else TODAY - timedelta(days_ago) + timedelta(seconds=seconds)
        )

    def each(self, factory, columns):
        return {column: factory() for column in columns.split()}

    def elements(self, factory):
        items = [
            {**factory(), "active": self.flag()}
            for _ in range(self.chance.randrange(4))
        ]
        return self.any_of(items, items + items[:1])

    def address(self):
        kind = self.any_of(741, 742, 743)
        return {"address_type": kind, **self.each(self.text, "street city pin_code")}

    def add(self, table, id_column, kind, **values):
        if id_column not in values:
            values[id_column] = self.last_id[table] = self.last_id.get(table, 0) + 1
        self.ids.setdefault(kind, []).append(values[id_column])
        row = {
            "instance": self.name,
            "active": self.flag(),
            "created_by": self.any_of(1, 2, 3, 99),
            "modified_by": self.any_of(
                "1", "2", " 1 ", "002", "+1", "1\n", "", "n/a", "9" * 20
            ),
            **self.each(self.moment, "created_date modified_date"),
            **values,
        }
        should_duplicate = (
            table.startswith(("doc", "activity")) and self.chance.random() < 0.12
        )
        self.rows.setdefault(table, []).extend([row] * (2 if should_duplicate else 1))
        return row[id_column]

    def entry(self, lov_type, kind=None, **values):
        values = {**self.each(self.text, "lov_code lov_name"), **values}
        self.add("list_values", "lov_id", kind or lov_type, lov_type=lov_type, **values)

    def lists(self):
        for lov_type in PLAIN_LISTS * 3:
            self.entry(lov_type, lov_parent_id=self.any_of(*range(1, 46)))
        for lov_type, codes in LIST_CODES.items():
            for code in codes:
                self.entry(lov_type, lov_code=code, lov_name=code)
        for lov_type, names_by_id in FIXED_ENTRIES.items():
            for lov_id, name in names_by_id.items():
                self.entry(lov_type, lov_id=lov_id, lov_name=name)
        parent_kind = "ROLE"
        for lov_type in (NATIONAL, ACCOUNT, SUB_CHAIN, FORMAT):
            for _ in range(5):
                self.entry(lov_type, lov_parent_id=self.link(parent_kind))
            parent_kind = lov_type
        location_codes = (
            ["MX", "MX", "US"],
            ["SRT", "NRT", "ZND", "srt"],
            *[list("AABCDE")] * 4,
        )
        for depth, codes in enumerate(location_codes):
            for code in codes:
                self.entry(
                    "LOCATION",
                    depth + 1,
                    lov_code=code,
                    lov_parent_id=self.link(parent_kind),
                )
            parent_kind = depth + 1

    def organisation(self):
        for code in ("020", "020", "0123", self.any_of("102", None)):
            self.add(
                "sales_centers",
                "sales_center_id",
                "center",
                center_code=code,
                legal_entity=self.any_of(1, 1, 2),
                district_id=self.link(4),
                warehouse_salable=self.flag(),
                addresses=self.elements(self.address),
                **self.each(self.text, "center_name legal_entity_code warehouse_code"),
            )
        for _ in range(8):
            self.add(
                "routes",
                "route_id",
                "route",
                sales_center_id=self.link("center"),
                route_code=self.any_of(*"PQRST", "NULL"),
                cost_center=self.any_of("561", "561", "5"),
                route_type_id=self.link("ROUTE_TYPE"),
                **self.each(self.text, "route_name van_code van_plate"),
            )
        for _ in range(30):
            job_id = self.link("JOB_POSITION")
            self.add(
                "app_users",
                "user_id",
                "user",
                sales_center_id=self.link("center"),
                route_id=self.link("route"),
                user_type_id=self.link("SELLER_TYPE"),
                role_id=self.link("ROLE"),
                position_level=self.any_of(5, 7, 7, 8),
                job_position=self.any_of(
                    f"{job_id}", f"{job_id}", f"0{job_id}", f"{job_id} ", "boss"
                ),
                **self.each(
                    lambda: self.any_of(*range(8)), "position_id parent_position_id"
                ),
                **self.each(self.text, "user_code first_name middle_name last_name"),
                **self.each(self.text, "employee_code position_name"),
            )
        for _ in range(14):
            self.add(
                "retailers",
                "retailer_id",
                "retailer",
                format_channel_id=self.link(FORMAT),
                location_id=self.link(5),
                tax_regime_id=self.link("TAX_SYSTEM_TYPE"),
                addresses=self.elements(self.address),
                contacts=self.elements(
                    lambda: {
                        "first_name": self.text(),
                        "is_primary": self.any_of(True, False),
                    }
                ),
                **self.each(self.text, "retailer_code retailer_name tax_number"),
            )

    def products(self):
        self.ids["above"], parent_kind = [1, 5, 400], "above"
        for level, count in {6: 2, 1: 2, 2: 2, 3: 3, 4: 3, 5: 12}.items():
            for _ in range(count):
                self.add(
                    "products",
                    "product_id",
                    f"level {level}",
                    product_level=self.any_of(level),
                    parent_product_id=self.link(parent_kind),
                    tray_product_id=self.any_of(20, 400),
                    full_description=self.any_of("Envase", "envase", "Pan"),
                    **self.each(
                        lambda: self.any_of(None, 1, 2), "sequence_no sale_attribute"
                    ),
                    **self.each(self.text, "product_code short_description bar_code"),
                )
            parent_kind = f"level {level}"
        edited_at = TODAY - timedelta(hours=12)
        self.add(
            "products", "product_id", "edited", modified_by="1", modified_date=edited_at
        )
        self.add(
            "activity_log",
            "log_id",
            "log",
            log_type="ACTIVITY",
            user_id=1,
            log_date=edited_at,
            module_name="Products",
        )
        self.ids["product"] = self.ids["level 5"] + self.ids["level 4"][:1]

    def terms_and_links(self):
        for term_type, lov_type in [*TERM_KINDS.items(), ("PRICE", "ROLE")] * 45:
            self.add(
                "product_terms",
                "term_id",
                "term",
                term_type=term_type,
                group_id=self.chance.choice((1, 1, 1, 2, 3, 4, 5)),
                kind_id=self.link(lov_type),
                group_code=self.any_of("Default", *"ABC"),
                group_name=self.any_of("G", "H"),
                product_id=self.link("product"),
                uom_id=self.any_of(860, 860, 860, 861),
                effective_from=self.any_of(
                    self.moment(), self.moment(), datetime(2021, 12, 31)
                ),
                effective_to=self.any_of(None, self.moment(), TODAY),
                **self.each(self.number, "term_value buy_qty get_qty"),
            )
        for map_type, lov_type in list(LINK_LISTS.items()) * 60:
            self.add(
                "mappings",
                "mapping_id",
                "link",
                map_type=map_type,
                lov_id=self.link(lov_type),
                sales_center_id=self.link("center"),
                route_id=self.link("route"),
                retailer_id=self.link("retailer"),
                product_id=self.link("product"),
                group_id=self.any_of(1, 2, 3, 4, *range(6, 14)),
                location_id=self.link(3),
                channel_id=self.link(self.chance.choice((FORMAT, SUB_CHAIN))),
                visit_plan=self.any_of(*VISIT_PLANS),
                is_included=self.any_of(True, False),
                **self.each(self.count, "sequence_no period_days pack_size"),
            )

    def groups_and_addresses(self):
        for _ in range(9):
            labels = self.each(self.text, "group_code group_name")
            self.add("term_groups", "group_id", "group", term_type="PRICE", **labels)
            address = {"retailer_id": self.any_of(1, 2, 99), **self.address()}
            self.add("retailer_addresses", "address_id", "address", **address)

    def documents(self):
        self.ids["TRIP"] = [1]
        for doc_type in DOC_TYPES:
            parent_kind = (
                "STOCK_SETTLEMENT" if doc_type == "CASH_SETTLEMENT" else "TRIP"
            )
            for _ in range(50):
                header_id = self.add(
                    "doc_headers",
                    "header_id",
                    doc_type,
                    doc_type=doc_type,
                    parent_id=self.link(parent_kind),
                    sales_center_id=self.link("center"),
                    route_id=self.link("route"),
                    retailer_id=self.link("retailer"),
                    status=self.any_of(*"AASSII", "a", "AB"),
                    loaded_at=self.moment() or TODAY,
                    type_id=self.link(HEADER_LISTS.get(doc_type, "VOUCHER_TYPE")),
                    concept_id=self.link("VOUCHER_CONCEPT"),
                    **self.each(lambda: self.link("user"), "user_id backup_user_id"),
                    **self.each(
                        lambda: self.link("STOCK_LOCATION"), "source_id dest_id"
                    ),
                    **self.each(lambda: self.any_of(0.0, 19.4), "latitude longitude"),
                    **self.each(self.text, "reference_no remarks"),
                    **self.each(
                        self.moment, "doc_date start_time end_time delivery_date"
                    ),
                    **self.each(
                        self.moment, "submitted_date acceptance_date rejection_date"
                    ),
                    **self.each(
                        self.number, "amount paid_amount balance_amount credit_amount"
                    ),
                    **self.each(self.number, "commission tax"),
                )
                for _ in range(self.chance.randrange(4)):
                    self.line(doc_type, header_id)

    def line(self, doc_type, header_id):
        reason_type = "EXPENSE_SUB_TYPE" if doc_type == "EXPENSE" else "REASON"
        self.add(
            "doc_lines",
            "line_id",
            "line",
            header_id=self.any_of(header_id),
            product_id=self.link("product"),
            uom_id=self.link("PRODUCT_UOM"),
            lov_id=self.link(LINE_LISTS.get(doc_type, "PAYMENT_TYPE")),
            reason_id=self.any_of(0, self.link(reason_type), self.link(reason_type)),
            conversion_qty=self.any_of(0, 1, 12),
            line_status=self.any_of(*"IIi"),
            note=self.text(),
            **self.each(
                self.number, "qty ordered_qty received_qty damaged_qty excess_qty"
            ),
            **self.each(
                self.number, "missing_qty extra_qty unit_price line_value paid_value"
            ),
        )

    def logs_and_changes(self):
        for log_type in ("ACTIVITY", "SYNC") * 120:
            self.add(
                "activity_log",
                "log_id",
                "log",
                log_type=log_type,
                log_date=self.moment(),
                user_id=self.any_of(1, 2, self.link("user")),
                device_id=self.any_of(1, 2),
                request_type=self.any_of("UserMaster", "usermaster"),
                version_code=self.any_of("7", "8"),
                request_header=self.any_of(*SYNC_HEADERS),
                **self.each(self.text, "activity_code module_name ip_address"),
            )
        start_ms = 1_720_742_400_000
        for depth, lov_type in (
            list(enumerate((NATIONAL, ACCOUNT, SUB_CHAIN, FORMAT))) * 30
        ):
            event_ms = (
                start_ms
                + self.chance.randrange(8) * HOUR_MS
                + self.chance.choice((0, 0, 1))
            )
            self.add(
                "channel_changes",
                "change_id",
                "change",
                lov_type=self.any_of(lov_type),
                change_id=len(self.rows.get("channel_changes", ())),
                node_id=10 * depth + self.chance.randrange(6),
                event_ms=self.any_of(event_ms),
                parent_node_id=self.any_of(*range(10 * depth - 10, 10 * depth - 5)),
                change_type=self.chance.choice(
                    ("insert", "update", "update", "update", "delete")
                ),
                arrived_ms=event_ms + self.chance.choice((5, 5, 5, 8 * HOUR_MS)),
                **self.each(self.text, "lov_code lov_name"),
            )
