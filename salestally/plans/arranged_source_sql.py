"""Reference SQL for the closing figures of all months."""

from salestally.plans.shared_sql import (
    LINE_GROUPS_CTE,
    SALES,
    cents,
    month_of,
    strict_sum,
)

CLOSING_FIGURES = f"""
WITH {SALES}, {LINE_GROUPS_CTE}
SELECT month, 'sector' AS kind, sector AS unit, basis, {cents(strict_sum("sales"))} AS amount FROM daily GROUP BY ALL
UNION ALL
SELECT {month_of("issue_date")}, 'branch', CAST(branch_id AS VARCHAR), NULL, {cents(strict_sum("net"))}
FROM line_groups WHERE issue_date IS NOT NULL GROUP BY ALL
"""
