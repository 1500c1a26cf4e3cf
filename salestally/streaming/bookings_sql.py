"""Reference SQL for the streaming bookings table after all input has been processed."""

from salestally.plans.shared_sql import AMOUNT, IS_SALE, SALES

DAILY_BOOKINGS = f"""
WITH {SALES},
cancelled AS (SELECT replace(order_ref, ',', '') AS id FROM tracking_events WHERE event_code = '9000'),
booked AS (
    SELECT issue_date AS day, sector, order_id, {AMOUNT} AS amount,
           EXISTS (FROM cancelled WHERE id = CAST(order_id AS VARCHAR)) AS is_cancelled
    FROM order_lines JOIN fiscal_codes USING (fiscal_code) JOIN sales_orders USING (order_id)
    JOIN billing USING (customer_id, address_id)
    WHERE {IS_SALE} AND fin_flag IN ('S', 'L', 'N') AND amount IS NOT NULL AND issue_date IS NOT NULL)
SELECT day, sector, count(DISTINCT order_id) AS booked_orders, sum(amount) AS booked_sales,
       count(DISTINCT order_id) FILTER (is_cancelled) AS cancelled_orders,
       coalesce(sum(amount) FILTER (is_cancelled), 0) AS cancelled_sales,
       coalesce(sum(amount) FILTER (NOT is_cancelled), 0) AS standing_sales
FROM booked GROUP BY day, sector
"""
