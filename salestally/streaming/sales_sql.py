"""Reference SQL for the streaming sales tables after all input has been processed."""

from salestally.plans.shared_sql import (
    AMOUNT,
    IS_SALE,
    IS_VALID_ORDER,
    LINE_GROUPS_CTE,
    SALES,
    SECTOR_TARGETS_CTE,
    cents,
    ratio,
    strict_sum,
)

MONTHLY_SECTOR_ATTAINMENT = f"""
WITH {SALES}, {SECTOR_TARGETS_CTE},
months AS (
    SELECT month, sector, basis, {cents("sum(amount)")} AS sales FROM dated WHERE amount IS NOT NULL GROUP BY ALL)
SELECT m.*, target, {ratio("sales", "target")} AS attainment
FROM months m LEFT JOIN targets t ON m.month = t.month AND m.sector IS NOT DISTINCT FROM t.sector
"""

DAILY_BRANCH_REVENUE = f"""
WITH {LINE_GROUPS_CTE}
SELECT issue_date AS day, branch_id, CAST(sum(line_count) AS BIGINT) AS line_count,
       {cents(strict_sum("net"))} AS net_revenue
FROM line_groups WHERE issue_date IS NOT NULL GROUP BY issue_date, branch_id
"""

MATCHED_ORDER_TOTALS = f"""
SELECT order_id, customer_id, issue_date, count(*) AS line_count, sum({AMOUNT}) AS amount
FROM order_lines JOIN fiscal_codes USING (fiscal_code) JOIN sales_orders USING (order_id)
WHERE {IS_SALE} AND {IS_VALID_ORDER} GROUP BY ALL
"""
