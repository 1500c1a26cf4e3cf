"""The declared schemas of the source tables."""

SOURCE_SCHEMAS = {
    "fiscal_codes": "fiscal_code string, nature string",
    "zones": "zone_id bigint, sector string",
    "customers": "customer_id bigint, customer_flag string, name_latin1 binary",
    "addresses": "customer_id bigint, address_id bigint, zone_id bigint, billing_flag string",
    "sales_orders": (
        "order_id bigint, customer_id bigint, address_id bigint, issue_date date, settle_date date, "
        "status string, fin_flag string, recorded_at timestamp_ntz"
    ),
    "order_lines": "order_id bigint, fiscal_code string, unit_price decimal(14,4), quantity decimal(9,2)",
    "invoices": (
        "branch_id bigint, invoice_id bigint, customer_id bigint, issue_date date, "
        "status string, fin_flag string, recorded_at timestamp_ntz"
    ),
    "invoice_lines": (
        "branch_id bigint, invoice_id bigint, fiscal_code string, unit_price decimal(14,4), quantity decimal(9,2), "
        "freight decimal(18,2), book_value decimal(18,2), icms decimal(18,2), pis decimal(18,2), "
        "cofins decimal(18,2), line_flag string"
    ),
    "tracking_events": "order_ref string, note string, event_date date, event_code string, recorded_at timestamp_ntz",
    "order_routes": "order_ref string, step_no int",
    "sector_targets": "target_date date, sector string, target decimal(18,2)",
    "branch_targets": "target_date date, branch_id bigint, target decimal(18,2)",
}

# A source may omit these columns, as only some jobs need them.
OPTIONAL_COLUMNS = ("name_latin1", "recorded_at", "step_no")

# The line item table and join key for each document header table.
LINE_TABLES = {"sales_orders": "order_lines", "invoices": "invoice_lines"}
DOCUMENT_KEYS = {"sales_orders": ["order_id"], "invoices": ["branch_id", "invoice_id"]}
