"""SQL equivalents of the customer jobs for the default dates."""

from salestally.plans.shared_sql import SALES, ratio

TOP_CUSTOMERS_BY_SECTOR = f"""
WITH {SALES},
totals AS (SELECT month, sector, customer_id, sum(amount) AS sales FROM issued GROUP BY ALL)
SELECT month, sector,
       CAST(row_number() OVER (PARTITION BY month, sector ORDER BY sales DESC, customer_id) AS INT) AS place,
       customer_id, sales, {ratio("sales", "sum(sales) OVER (PARTITION BY month, sector)")} AS share
FROM totals QUALIFY place <= 10
"""

CUSTOMER_ABC_CLASSES = f"""
WITH {SALES},
ranked AS (
    SELECT *, row_number() OVER largest_first AS place, sum(sales) OVER largest_first AS cumulative_sales
    FROM (SELECT customer_id, sum(amount) AS sales FROM issued WHERE year(day) = 2024 GROUP BY ALL HAVING sales > 0)
    WINDOW largest_first AS (ORDER BY sales DESC, customer_id))
SELECT *, CASE WHEN (cumulative_sales - sales) * 100 < 80 * sum(sales) OVER () THEN 'A'
               WHEN (cumulative_sales - sales) * 100 < 95 * sum(sales) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

CUSTOMER_GROWTH_BRIDGE = f"""
WITH {SALES},
compared AS (
    SELECT sector, customer_id, sum(amount) FILTER (year(day) = 2024) AS now,
           sum(amount) FILTER (year(day) = 2023) AS was
    FROM issued WHERE day BETWEEN '2024-05-01' AND '2024-05-22' OR day BETWEEN '2023-05-01' AND '2023-05-22'
    GROUP BY ALL)
SELECT sector,
       CASE WHEN was IS NULL THEN 'gained' WHEN now IS NULL THEN 'lost' WHEN now > was THEN 'grown'
            WHEN now < was THEN 'shrunk' ELSE 'flat' END AS movement,
       count(*) AS customer_count, coalesce(sum(now), 0) AS current_sales, coalesce(sum(was), 0) AS prior_sales,
       current_sales - prior_sales AS difference
FROM compared GROUP BY 1, 2
"""
