"""Reference SQL for the trend jobs, using the default year."""

from salestally.plans.shared_sql import SALES, cents, ratio

_SECTOR_DAYS_CTE = f"""{SALES},
days AS (SELECT day, sector, sum(amount) AS sales FROM issued GROUP BY ALL),
grid AS (
    SELECT sector, sold_in_year, DATE '2024-01-01' + CAST(unnest(range(366)) AS INT) AS day
    FROM (SELECT sector, bool_or(year(day) = 2024) AS sold_in_year FROM days GROUP BY sector))"""

ROLLING_SECTOR_SALES = f"""
WITH {_SECTOR_DAYS_CTE}
SELECT g.day, g.sector,
       coalesce(sum(sales) FILTER (g.day - d.day BETWEEN 0 AND 27), 0) AS sales_28d,
       coalesce(sum(sales) FILTER (g.day - d.day BETWEEN 364 AND 391), 0) AS prior_28d,
       {ratio("sales_28d - prior_28d", "prior_28d")} AS growth
FROM grid g JOIN days d ON g.sector IS NOT DISTINCT FROM d.sector
WHERE sold_in_year GROUP BY g.day, g.sector
"""

DAILY_SALES_ANOMALIES = f"""
WITH {_SECTOR_DAYS_CTE},
weeks AS (
    SELECT g.day, g.sector, back, CAST({cents("coalesce(sales, 0)")} AS DECIMAL(38,6)) AS sales
    FROM (SELECT *, CAST(unnest(range(9)) AS INT) AS back FROM grid) g
    LEFT JOIN days d ON d.day = g.day - 7 * back AND g.sector IS NOT DISTINCT FROM d.sector),
centred AS (SELECT *, median(sales) FILTER (back > 0) OVER (PARTITION BY day, sector) AS baseline FROM weeks),
judged AS (
    SELECT day, sector, {cents("max(sales) FILTER (back = 0)")} AS sales, baseline,
           median(abs(centred.sales - baseline)) FILTER (back > 0) AS spread
    FROM centred GROUP BY day, sector, baseline)
SELECT * FROM judged WHERE spread > 0 AND abs(sales - baseline) > 5 * spread
"""

SALES_ROLLUP_CUBE = f"""
WITH {SALES}
SELECT basis, CAST(grouping(month, sector, nature) AS INT) AS rollup_level, month, sector, nature,
       sum(amount) AS sales, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM dated WHERE amount IS NOT NULL GROUP BY basis, CUBE (month, sector, nature)
"""
