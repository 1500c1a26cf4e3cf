"""SQL equivalents of the pace jobs for the default dates."""

from salestally.plans.shared_sql import (
    BRANCH_TARGETS_CTE,
    CALENDAR_CTE,
    LINE_GROUPS_CTE,
    SALES,
    SECTOR_TARGETS_CTE,
    cents,
    pace_variance,
    ratio,
    rounded_quotient,
)

_MONTH_TO_DATE_CTES = f"""{SALES}, {SECTOR_TARGETS_CTE}, {CALENDAR_CTE},
standing AS (
    SELECT c.*, t.sector, t.target, coalesce((
        SELECT sum(sales) FROM daily s
        WHERE s.basis = 'EMISSAO' AND s.month = c.month AND s.day <= c.day
          AND (s.sector IS NOT DISTINCT FROM t.sector OR t.sector = 'GERAL')), 0) AS so_far
    FROM calendar c JOIN targets t ON c.month = t.month)"""

SECTOR_PACE_HISTORY = f"""
WITH {_MONTH_TO_DATE_CTES}
SELECT day, sector, {cents("so_far")} AS sales, target, {ratio("sales", "target")} AS attainment,
       {ratio("elapsed", "working")} AS expected, {pace_variance("sales", "target", "elapsed", "working")} AS variance
FROM standing WHERE target <> 0
"""

BRANCH_PACE_HISTORY = f"""
WITH {LINE_GROUPS_CTE}, {BRANCH_TARGETS_CTE}, {CALENDAR_CTE},
standing AS (
    SELECT day, p.branch_id, elapsed, working, target,
           CASE WHEN count(net) = count(issue_date) THEN {cents("coalesce(sum(net), 0)")} END AS net_revenue
    FROM calendar JOIN branch_plan p USING (month)
    LEFT JOIN line_groups g ON g.branch_id = p.branch_id AND issue_date BETWEEN month AND day
    WHERE target <> 0 AND p.branch_id <> 1 GROUP BY ALL)
SELECT day, branch_id, net_revenue, target, {ratio("net_revenue", "target")} AS attainment,
       {ratio("elapsed", "working")} AS expected,
       {pace_variance("net_revenue", "target", "elapsed", "working")} AS variance
FROM standing
"""

BEHIND_PACE_STREAKS = f"""
WITH {_MONTH_TO_DATE_CTES},
marked AS (
    SELECT *, so_far * working < target * elapsed AS behind FROM standing
    WHERE is_working AND target > 0 AND sector IS DISTINCT FROM 'GERAL'),
runs AS (SELECT *, count(*) FILTER (NOT behind) OVER (PARTITION BY month, sector ORDER BY day) AS run FROM marked)
SELECT sector, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS working_days
FROM runs WHERE behind GROUP BY month, sector, run
"""

REQUIRED_DAILY_SALES = f"""
WITH {SALES}, {SECTOR_TARGETS_CTE},
standing AS (
    SELECT sector, basis, (
        SELECT {cents("coalesce(sum(amount), 0)")} FROM dated s
        WHERE s.basis = t.basis AND s.day BETWEEN '2024-05-01' AND '2024-05-22'
          AND (s.sector IS NOT DISTINCT FROM t.sector OR t.sector = 'GERAL')) AS sales, target
    FROM (SELECT *, unnest(['EMISSAO', 'BAIXA']) AS basis FROM targets WHERE month = '2024-05-01' AND target > 0) t)
SELECT *, {cents("greatest(target - sales, 0)")} AS gap, {cents(rounded_quotient("gap", "6", 2))} AS required_per_day,
       {cents(rounded_quotient("sales * 21", "15", 2))} AS projected
FROM standing
"""

SECTOR_ATTAINMENT_RANKING = f"""
WITH {SALES}, {SECTOR_TARGETS_CTE},
running AS (
    SELECT *, sum(sales) OVER (PARTITION BY month, sector ORDER BY day) AS so_far FROM daily WHERE basis = 'EMISSAO'),
months AS (
    SELECT t.month, t.sector, {ratio(cents("coalesce(sum(sales), 0)"), "target")} AS attainment,
           min(day) FILTER (so_far >= target) AS reached_on
    FROM targets t LEFT JOIN running r ON t.month = r.month AND t.sector IS NOT DISTINCT FROM r.sector
    WHERE target > 0 AND t.sector IS DISTINCT FROM 'GERAL' GROUP BY t.month, t.sector, target)
SELECT month, sector, attainment, CAST(rank() OVER (PARTITION BY month ORDER BY attainment DESC) AS INT) AS place,
       reached_on
FROM months
"""

TARGET_SHORTFALL_CARRYOVER = f"""
WITH RECURSIVE {SALES},
planned AS (
    SELECT * FROM sector_targets
    WHERE year(target_date) = 2024 AND day(target_date) = 1 AND sector IS DISTINCT FROM 'GERAL'),
months AS MATERIALIZED (
    SELECT month, sector,
           (SELECT {cents("coalesce(sum(target), 0)")} FROM planned p
            WHERE p.target_date = g.month AND p.sector IS NOT DISTINCT FROM g.sector) AS target,
           (SELECT {cents("coalesce(sum(amount), 0)")} FROM issued s
            WHERE s.month = g.month AND s.sector IS NOT DISTINCT FROM g.sector) AS sales
    FROM (SELECT DISTINCT sector, make_date(2024, unnest(range(1, 13)), 1) AS month FROM planned) g),
rolled AS (
    SELECT *, {cents("0")} AS carried_in, {cents("greatest(target - sales, 0)")} AS carried_out
    FROM months WHERE month = '2024-01-01'
    UNION ALL
    SELECT m.*, r.carried_out, {cents("greatest(m.target + r.carried_out - m.sales, 0)")}
    FROM rolled r JOIN months m ON m.month = r.month + INTERVAL 1 MONTH AND m.sector IS NOT DISTINCT FROM r.sector)
SELECT * FROM rolled
"""
