"""SQL equivalents of the integrity checks."""

from salestally.plans.shared_sql import ADDRESS_JOIN_CONDITION, INVOICE_JOIN_CONDITION

_CHECKS = [
    (
        "line_without_order",
        "order_lines",
        "NOT EXISTS (FROM sales_orders o WHERE o.order_id = t.order_id)",
    ),
    (
        "line_unknown_code",
        "order_lines",
        "NOT EXISTS (FROM fiscal_codes o WHERE o.fiscal_code = t.fiscal_code)",
    ),
    (
        "order_without_lines",
        "sales_orders",
        "NOT EXISTS (FROM order_lines o WHERE o.order_id = t.order_id)",
    ),
    (
        "order_without_address",
        "sales_orders",
        f"NOT EXISTS (FROM addresses o WHERE {ADDRESS_JOIN_CONDITION})",
    ),
    ("order_settled_before_issue", "sales_orders", "settle_date < issue_date"),
    (
        "address_repeated",
        "addresses",
        f"(SELECT count(*) FROM addresses o WHERE {ADDRESS_JOIN_CONDITION}) > 1",
    ),
    (
        "address_unknown_zone",
        "addresses",
        "NOT EXISTS (FROM zones o WHERE o.zone_id = t.zone_id)",
    ),
    (
        "line_without_invoice",
        "invoice_lines",
        f"NOT EXISTS (FROM invoices o WHERE {INVOICE_JOIN_CONDITION})",
    ),
    (
        "invoice_without_lines",
        "invoices",
        f"NOT EXISTS (FROM invoice_lines o WHERE {INVOICE_JOIN_CONDITION})",
    ),
    (
        "event_without_order",
        "tracking_events",
        "NOT EXISTS (FROM sales_orders o WHERE CAST(o.order_id AS VARCHAR) = replace(t.order_ref, ',', ''))",
    ),
]

SOURCE_INTEGRITY_AUDIT = "\nUNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS checked_rows, count(*) FILTER ({failure_condition}) AS failed_rows FROM {table} t"
    for name, table, failure_condition in _CHECKS
)

INVOICE_NUMBER_GAPS = """
WITH gaps AS (
    SELECT branch_id, invoice_id + 1 AS first_missing,
           lead(invoice_id) OVER (PARTITION BY branch_id ORDER BY invoice_id) - 1 AS last_missing
    FROM invoices QUALIFY first_missing <= last_missing)
SELECT *, last_missing - first_missing + 1 AS missing_count,
       (SELECT count(*) FROM invoice_lines l
        WHERE l.branch_id = g.branch_id AND invoice_id BETWEEN first_missing AND last_missing) AS orphan_lines
FROM gaps g
"""
