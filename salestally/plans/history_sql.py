"""SQL equivalents of the history tables after the initial backfill."""

from salestally.plans.shared_sql import (
    BRANCH_TARGETS_CTE,
    LINE_GROUPS_CTE,
    SALES,
    SECTOR_TARGETS_CTE,
    cents,
    month_of,
    ratio,
    strict_sum,
)

SECTOR_SCORECARD_BACKFILL = f"""
WITH {SALES}, {SECTOR_TARGETS_CTE},
totals AS (
    SELECT month, sector, basis, {cents(strict_sum("sales"))} AS sales FROM daily GROUP BY ALL
    UNION ALL SELECT month, 'GERAL', basis, {cents(strict_sum("sales"))} FROM daily GROUP BY ALL)
SELECT s.month, s.sector, s.basis, s.sales, target, {ratio("s.sales", "target")} AS attainment,
       p.sales AS last_year, {ratio("s.sales - p.sales", "p.sales")} AS growth
FROM totals s
LEFT JOIN totals p
    ON p.month = s.month - INTERVAL 1 YEAR AND p.sector IS NOT DISTINCT FROM s.sector AND p.basis = s.basis
LEFT JOIN targets t ON t.month = s.month AND t.sector IS NOT DISTINCT FROM s.sector
WHERE year(s.month) = 2024
"""

BRANCH_SCORECARD_BACKFILL = f"""
WITH {LINE_GROUPS_CTE}, {BRANCH_TARGETS_CTE},
revenue AS (
    SELECT {month_of("issue_date")} AS month, branch_id, {cents(strict_sum("net"))} AS net_revenue
    FROM line_groups WHERE issue_date IS NOT NULL GROUP BY ALL)
SELECT month, branch_id, net_revenue, target, {ratio("net_revenue", "target")} AS attainment
FROM revenue LEFT JOIN branch_plan USING (month, branch_id)
"""
