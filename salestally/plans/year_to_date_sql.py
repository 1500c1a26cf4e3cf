"""Reference SQL for the year-to-date results, using the default period."""

from salestally.plans.shared_sql import YTD_SALES, cents, ratio, strict_sum

YTD_SALES_SNAPSHOT = f"""
WITH {YTD_SALES}
SELECT day, sector, basis, sales FROM daily WHERE day BETWEEN '2023-01-01' AND '2023-10-31'
"""

YTD_REPORT = f"""
WITH period AS ({YTD_SALES_SNAPSHOT})
SELECT sector, basis, 'RESULTADO YTD' AS indicator, CAST({cents(strict_sum("sales"))} AS DOUBLE) AS value
FROM (SELECT sector, basis, sales FROM period UNION ALL SELECT 'GERAL', basis, sales FROM period)
GROUP BY sector, basis
"""

CUMULATIVE_TARGETS = f"""
SELECT sector, CAST({strict_sum("target")} AS DOUBLE) AS target
FROM sector_targets WHERE target_date BETWEEN '2023-01-01' AND '2023-10-01' GROUP BY sector
"""

YTD_ATTAINMENT = f"""
WITH {YTD_SALES},
year_sales AS (SELECT * FROM issued WHERE year(day) = 2023),
year_targets AS (SELECT * FROM sector_targets WHERE year(target_date) = 2023),
grid AS (
    SELECT make_date(2023, unnest(range(1, 13)), 1) AS month, sector
    FROM (SELECT sector FROM year_sales UNION SELECT sector FROM year_targets)),
figures AS (
    SELECT month, sector,
           (SELECT {cents("coalesce(sum(amount), 0)")} FROM year_sales s
            WHERE s.month <= g.month AND (s.sector IS NOT DISTINCT FROM g.sector OR g.sector = 'GERAL')) AS sales_ytd,
           (SELECT {cents(strict_sum("target"))} FROM year_targets t
            WHERE t.target_date <= g.month AND t.sector IS NOT DISTINCT FROM g.sector) AS target_ytd
    FROM grid g)
SELECT *, {ratio("sales_ytd", "target_ytd")} AS attainment FROM figures
"""
