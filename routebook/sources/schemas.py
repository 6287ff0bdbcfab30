"""Expected schemas of the source extracts.

Every extract has an ``instance`` column that identifies the tenant. IDs are scoped to their
instance. Timestamps are local times without a time zone.
"""

_AUDIT_COLUMNS_DDL = """
    active boolean, created_by bigint, created_date timestamp_ntz,
    modified_by string, modified_date timestamp_ntz"""

_ADDRESSES_DDL = """
    addresses array<struct<
        address_type int, street string, city string, pin_code string, active boolean>>"""

SCHEMAS = {
    "list_values": f"""
        lov_id bigint, instance string, lov_type string, lov_code string, lov_name string,
        lov_parent_id bigint, {_AUDIT_COLUMNS_DDL}""",
    "sales_centers": f"""
        sales_center_id bigint, instance string, center_code string, center_name string,
        legal_entity int, legal_entity_code string, district_id bigint, warehouse_code string,
        warehouse_salable boolean, {_ADDRESSES_DDL}, {_AUDIT_COLUMNS_DDL}""",
    "routes": f"""
        route_id bigint, instance string, route_code string, route_name string,
        sales_center_id bigint, route_type_id bigint, cost_center string, van_code string,
        van_plate string, {_AUDIT_COLUMNS_DDL}""",
    "app_users": f"""
        user_id bigint, instance string, user_code string, first_name string,
        middle_name string, last_name string, employee_code string, user_type_id bigint,
        role_id bigint, job_position string, sales_center_id bigint, route_id bigint,
        position_id bigint, parent_position_id bigint, position_level int,
        position_name string, {_AUDIT_COLUMNS_DDL}""",
    "retailers": f"""
        retailer_id bigint, instance string, retailer_code string, retailer_name string,
        format_channel_id bigint, location_id bigint, tax_regime_id bigint, tax_number string,
        {_ADDRESSES_DDL},
        contacts array<struct<first_name string, is_primary boolean, active boolean>>,
        {_AUDIT_COLUMNS_DDL}""",
    "retailer_addresses": f"""
        address_id bigint, instance string, retailer_id bigint, address_type int, street string,
        city string, pin_code string, {_AUDIT_COLUMNS_DDL}""",
    "products": f"""
        product_id bigint, instance string, product_code string, full_description string,
        short_description string, bar_code string, product_level int,
        parent_product_id bigint, tray_product_id bigint, sequence_no int,
        sale_attribute int, {_AUDIT_COLUMNS_DDL}""",
    "product_terms": f"""
        term_id bigint, instance string, term_type string, group_id bigint, group_code string,
        group_name string, kind_id bigint, product_id bigint, uom_id bigint,
        term_value decimal(18,4), buy_qty decimal(18,4), get_qty decimal(18,4),
        effective_from timestamp_ntz, effective_to timestamp_ntz, {_AUDIT_COLUMNS_DDL}""",
    "term_groups": f"""
        group_id bigint, instance string, term_type string, group_code string, group_name string,
        kind_id bigint, {_AUDIT_COLUMNS_DDL}""",
    "mappings": f"""
        mapping_id bigint, instance string, map_type string, sales_center_id bigint,
        route_id bigint, retailer_id bigint, product_id bigint, group_id bigint, lov_id bigint,
        channel_id bigint, location_id bigint, visit_plan string, sequence_no int,
        period_days int, pack_size int, is_included boolean, {_AUDIT_COLUMNS_DDL}""",
    "doc_headers": """
        header_id bigint, instance string, doc_type string, reference_no string,
        parent_id bigint, sales_center_id bigint, route_id bigint, retailer_id bigint,
        user_id bigint, backup_user_id bigint, status string, doc_date timestamp_ntz,
        start_time timestamp_ntz, end_time timestamp_ntz, delivery_date timestamp_ntz,
        submitted_date timestamp_ntz, acceptance_date timestamp_ntz,
        rejection_date timestamp_ntz, type_id bigint, concept_id bigint, source_id bigint,
        dest_id bigint, amount decimal(18,4), paid_amount decimal(18,4),
        balance_amount decimal(18,4), credit_amount decimal(18,4), commission decimal(18,4),
        tax decimal(18,4), latitude double, longitude double, remarks string, active boolean,
        created_by bigint, created_date timestamp_ntz, modified_date timestamp_ntz,
        loaded_at timestamp_ntz""",
    "doc_lines": """
        line_id bigint, instance string, header_id bigint, product_id bigint, uom_id bigint,
        conversion_qty int, lov_id bigint, reason_id bigint, qty decimal(18,4),
        ordered_qty decimal(18,4), received_qty decimal(18,4), damaged_qty decimal(18,4),
        excess_qty decimal(18,4), missing_qty decimal(18,4), extra_qty decimal(18,4),
        unit_price decimal(18,4), line_value decimal(18,4), paid_value decimal(18,4),
        line_status string, note string, active boolean""",
    "activity_log": """
        log_id bigint, instance string, log_type string, user_id bigint,
        log_date timestamp_ntz, device_id bigint, activity_code string, module_name string,
        ip_address string, request_type string, version_code string, request_header string""",
    "channel_changes": """
        change_id bigint, instance string, node_id bigint, lov_type string, lov_code string,
        lov_name string, parent_node_id bigint, active boolean, change_type string,
        event_ms bigint, arrived_ms bigint""",
}

# The two daily jobs read every extract except these: the change feed is used by the streaming jobs,
# and term groups and retailer addresses by their respective audits.
_ON_DEMAND_EXTRACTS = ("channel_changes", "term_groups", "retailer_addresses")
DAILY_EXTRACTS = tuple(name for name in SCHEMAS if name not in _ON_DEMAND_EXTRACTS)
