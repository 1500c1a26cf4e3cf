"""SQL queries that compute the exact results used to validate the estimates."""

from salestally.plans.shared_sql import IS_VALID_ORDER, SALES, cents, month_of

ACTIVE_CUSTOMERS = f"""
WITH {SALES},
active AS (
    SELECT DISTINCT {month_of("issue_date")} AS month, sector, customer_id
    FROM sales_orders JOIN billing USING (customer_id, address_id) WHERE {IS_VALID_ORDER} AND issue_date IS NOT NULL)
SELECT month, sector, count(*) AS month_customers,
       (SELECT count(DISTINCT customer_id) FROM active y WHERE y.sector IS NOT DISTINCT FROM m.sector
        AND year(y.month) = year(m.month) AND y.month <= m.month) AS ytd_customers
FROM active m GROUP BY month, sector
"""

SORTED_ORDER_VALUES = f"""
WITH {SALES}
SELECT month, sector, list(value ORDER BY value) AS order_values
FROM (SELECT month, sector, order_id, {cents("sum(amount)")} AS value FROM issued GROUP BY ALL) GROUP BY ALL
"""

CUSTOMER_LINES = """
SELECT branch_id, customer_id, count(*) AS lines,
       CAST(sum(count(*)) OVER (PARTITION BY branch_id) AS BIGINT) AS branch_lines
FROM invoice_lines JOIN invoices USING (branch_id, invoice_id) WHERE status = 'N' AND customer_id IS NOT NULL
GROUP BY branch_id, customer_id
"""
