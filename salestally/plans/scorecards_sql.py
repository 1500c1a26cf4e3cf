"""SQL equivalents of the scorecard jobs."""

from salestally.periods import Period
from salestally.plans.shared_sql import (
    BRANCH_TARGETS_CTE,
    LINE_GROUPS_CTE,
    SALES,
    SECTOR_TARGETS_CTE,
    cents,
    pace_variance,
    ratio,
    strict_sum,
)


def build_sector_scorecard_sql(
    period: Period, elapsed_days: str, working_days: str
) -> str:
    """Build the month-to-date sector scorecard query from SQL expressions for elapsed and total working days."""
    prior_year_period = period.year_earlier()
    return f"""
WITH {SALES}, {SECTOR_TARGETS_CTE},
compared AS (
    SELECT * FROM daily
    WHERE day BETWEEN '{period.first}' AND '{period.last}' OR day BETWEEN '{prior_year_period.first}' AND '{prior_year_period.last}'),
totals AS (
    SELECT month, sector, basis, {cents(strict_sum("sales"))} AS sales FROM compared GROUP BY ALL
    UNION ALL SELECT month, 'GERAL', basis, {cents(strict_sum("sales"))} FROM compared GROUP BY ALL),
this_month AS (
    SELECT s.*, target FROM totals s LEFT JOIN targets t ON s.month = t.month AND s.sector IS NOT DISTINCT FROM t.sector
    WHERE s.month = '{period.first}'),
report AS (
    SELECT 1 AS place, month, sector, basis, 'RESULTADO MES' AS indicator, CAST(sales AS DOUBLE) AS value
    FROM this_month
    UNION ALL SELECT 2, month, sector, unnest(['EMISSAO', 'BAIXA']), 'META MES ATUAL', target
    FROM targets WHERE month = '{period.first}'
    UNION ALL SELECT 3, month, sector, basis, 'ALCANCE', {ratio("sales", "target")} FROM this_month
    UNION ALL SELECT 4, month, sector, basis, 'ALCANCE ESPERADO',
        CASE WHEN target <> 0 THEN {ratio(elapsed_days, working_days)} END
    FROM this_month
    UNION ALL SELECT 5, month, sector, basis, 'VAR ALCANCE ESPERADO',
        {pace_variance("sales", "target", elapsed_days, working_days)}
    FROM this_month
    UNION ALL SELECT 6, month, sector, basis, 'RESULTADO MES ANO PASSADO', sales
    FROM totals WHERE month = '{prior_year_period.first}')
SELECT CAST(month AS VARCHAR) AS month, sector, basis, indicator, value,
       row_number() OVER (ORDER BY place, basis DESC, sector IS NOT DISTINCT FROM 'GERAL', sector NULLS LAST) AS id
FROM report
"""


def build_branch_scorecard_sql(
    period: Period, elapsed_days: str, working_days: str
) -> str:
    """Build the month-to-date branch scorecard query. The working-day expressions may reference ``branch_id``."""
    return f"""
WITH {LINE_GROUPS_CTE}, {BRANCH_TARGETS_CTE},
planned AS (SELECT * FROM branch_plan WHERE month = '{period.first}'),
revenue AS (
    SELECT branch_id, target, {strict_sum("net")} AS net FROM line_groups LEFT JOIN planned USING (branch_id)
    WHERE issue_date BETWEEN '{period.first}' AND '{period.last}' GROUP BY ALL),
report AS (
    SELECT 1 AS place, branch_id, 'VENDA LIQUIDA' AS indicator, CAST(net AS DOUBLE) AS value FROM revenue
    UNION ALL SELECT 2, branch_id, 'META MES ATUAL', target FROM planned
    UNION ALL SELECT 3, branch_id, 'ALCANCE', {ratio("net", "target")} FROM revenue
    UNION ALL SELECT 4, branch_id, 'ALCANCE ESPERADO', CASE WHEN target <> 0 THEN {elapsed_days} / {working_days} END FROM planned
    UNION ALL SELECT 5, branch_id, 'VAR ALCANCE ESPERADO', {pace_variance("net", "target", elapsed_days, working_days)}
    FROM revenue)
SELECT '{period.first}' AS month,
       CASE branch_id WHEN 1 THEN 'MATRIZ' WHEN 3 THEN 'JOINVILLE' WHEN 4 THEN 'CRICIUMA' WHEN 5 THEN 'CHAPECO'
                      WHEN 8 THEN 'BC' ELSE CAST(branch_id AS VARCHAR) END AS branch,
       indicator, value, row_number() OVER (ORDER BY place, branch_id NULLS LAST) AS id
FROM report
"""


# Scorecard queries for the default run date.
SECTOR_SCORECARD = build_sector_scorecard_sql(
    Period.between("2024-05-01", "2024-05-22"), "15", "21"
)
BRANCH_SCORECARD = build_branch_scorecard_sql(
    Period.between("2024-05-01", "2024-05-22"), "15", "21"
)
