"""Reference SQL for the seed matrix and marginal totals of the target allocation."""

from salestally.plans.shared_sql import BRANCH_TARGETS_CTE, SECTOR_TARGETS_CTE

TARGET_GRID = f"""
WITH {SECTOR_TARGETS_CTE}, {BRANCH_TARGETS_CTE}
SELECT month, s.sector, b.branch_id,
       1 + (SELECT count(*) FROM invoices i WHERE i.branch_id = b.branch_id AND status = 'N' AND customer_id IN (
            SELECT customer_id FROM addresses JOIN zones z USING (zone_id)
            WHERE billing_flag = 'S' AND z.sector = s.sector)) AS weight,
       CAST(s.target AS DOUBLE) AS sector_target, CAST(b.target AS DOUBLE) AS branch_target
FROM targets s JOIN branch_plan b USING (month)
WHERE s.sector <> 'GERAL' AND b.branch_id IS NOT NULL AND s.target > 0 AND b.target > 0
"""
