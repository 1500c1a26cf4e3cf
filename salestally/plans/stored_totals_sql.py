"""Reference SQL for the persisted aggregates after all batches have been applied."""

from salestally.plans.shared_sql import AMOUNT, SALES

ORDER_AMOUNTS = f"""
SELECT order_id, settle_date, sum({AMOUNT}) AS amount
FROM sales_orders LEFT JOIN order_lines USING (order_id) GROUP BY order_id, settle_date
"""

DAILY_SECTOR_SALES = f"""
WITH {SALES}
SELECT day, sector, sum(amount) AS sales, count(DISTINCT order_id) AS order_count FROM issued GROUP BY day, sector
"""
