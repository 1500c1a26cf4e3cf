"""Reference SQL for the audits."""

from salestally.plans.shared_sql import (
    AMOUNT,
    IS_SALE,
    SALES,
    ADDRESS_JOIN_CONDITION,
    INVOICE_JOIN_CONDITION,
    SECTOR_TARGETS_CTE,
    cents,
    month_of,
)

ORDER_LINE_EXCLUSIONS = f"""
WITH {SALES}
SELECT {month_of("issue_date")} AS month,
       CASE WHEN t.order_id IS NULL THEN 'no_order'
            WHEN (status <> 'C') IS NOT TRUE THEN 'status'
            WHEN (fin_flag IN ('S', 'L', 'N')) IS NOT TRUE THEN 'fin_flag'
            WHEN ({IS_SALE}) IS NOT TRUE THEN 'nature'
            WHEN NOT EXISTS (FROM addresses o WHERE {ADDRESS_JOIN_CONDITION} AND billing_flag = 'S') THEN 'address'
            WHEN NOT EXISTS (FROM billing o WHERE {ADDRESS_JOIN_CONDITION}) THEN 'zone'
            WHEN {AMOUNT} IS NULL THEN 'unpriced'
            ELSE 'counted' END AS reason,
       count(*) AS line_count, sum({AMOUNT}) AS amount
FROM order_lines l LEFT JOIN sales_orders t ON l.order_id = t.order_id LEFT JOIN fiscal_codes USING (fiscal_code)
GROUP BY 1, 2
"""

INVOICE_LINE_EXCLUSIONS = f"""
SELECT t.branch_id,
       CASE WHEN o.invoice_id IS NULL THEN 'no_invoice'
            WHEN t.branch_id = 1 THEN 'head_office'
            WHEN status IS DISTINCT FROM 'N' THEN 'status'
            WHEN issue_date IS NULL THEN 'undated'
            WHEN ({IS_SALE}) IS NOT TRUE THEN 'nature'
            WHEN (line_flag = 'N' OR (line_flag = 'S' AND fin_flag IS NOT NULL)) IS NOT TRUE THEN 'line_flag'
            ELSE 'counted' END AS reason,
       count(*) AS line_count, {cents("sum(book_value)")} AS book_value
FROM invoice_lines t LEFT JOIN invoices o ON {INVOICE_JOIN_CONDITION} LEFT JOIN fiscal_codes USING (fiscal_code)
GROUP BY 1, 2
"""

TARGET_COVERAGE_AUDIT = f"""
WITH {SALES}, {SECTOR_TARGETS_CTE},
selling AS (SELECT month, sector FROM issued UNION SELECT month, 'GERAL' FROM issued)
SELECT coalesce(s.month, t.month) AS month, coalesce(s.sector, t.sector) AS sector,
       CASE WHEN t.month IS NULL THEN 'no_target' WHEN target IS NULL THEN 'null_target'
            WHEN target = 0 THEN 'zero_target' WHEN s.month IS NULL THEN 'no_sales' END AS finding,
       coalesce(target_rows, 0) AS target_rows
FROM selling s FULL JOIN targets t ON s.month = t.month AND s.sector IS NOT DISTINCT FROM t.sector
WHERE finding IS NOT NULL
"""
