"""Reference SQL for the ledger's contents after the first snapshot, and its totals after any snapshot."""

from salestally.plans.shared_sql import SALES

ORDER_SECTOR_SALES = f"""
WITH {SALES}
SELECT order_id, day, sector, basis, sum(amount) AS sales FROM dated GROUP BY ALL HAVING sales <> 0
"""
