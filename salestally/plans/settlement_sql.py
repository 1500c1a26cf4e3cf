"""SQL equivalents of the settlement jobs for the default year."""

from salestally.plans.shared_sql import (
    CALENDAR_CTE,
    IS_VALID_ORDER,
    IS_WORKING_DAY,
    SALES,
    month_of,
    ratio,
)

ORDER_BACKLOG_DAILY = f"""
WITH {SALES}, {CALENDAR_CTE}
SELECT day, sector, count(DISTINCT order_id) AS open_orders, sum(amount) AS open_sales,
       count(DISTINCT order_id) FILTER (day - issue_date > 30) AS overdue_orders,
       coalesce(sum(amount) FILTER (day - issue_date > 30), 0) AS overdue_sales
FROM sold JOIN calendar ON issue_date <= day AND coalesce(settle_date, DATE '9999-12-31') > day
WHERE amount IS NOT NULL GROUP BY day, sector
"""

ISSUE_TO_SETTLEMENT_MATRIX = f"""
WITH {SALES},
cells AS (
    SELECT sector, {month_of("issue_date")} AS issue_month, {month_of("settle_date")} AS settle_month,
           count(DISTINCT order_id) AS order_count, sum(amount) AS sales
    FROM sold WHERE amount IS NOT NULL GROUP BY ALL)
SELECT *, {ratio("sales", "sum(sales) OVER (PARTITION BY sector, issue_month)")} AS share FROM cells
"""

SETTLEMENT_WORKING_DAYS = f"""
WITH waits AS (
    SELECT {month_of("issue_date")} AS month, fin_flag,
           len([day FOR day IN [issue_date + CAST(n AS INT) FOR n IN range(1, settle_date - issue_date + 1)]
                IF {IS_WORKING_DAY}]) AS wait
    FROM sales_orders WHERE {IS_VALID_ORDER} AND year(issue_date) = 2024 AND settle_date >= issue_date)
SELECT month, fin_flag, count(*) AS order_count, avg(wait) AS mean_days,
       CAST(list(wait ORDER BY wait)[(count(*) + 1) // 2] AS INT) AS median_days,
       CAST(list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS INT) AS p90_days, CAST(max(wait) AS INT) AS max_days
FROM waits GROUP BY month, fin_flag
"""
