"""Reference SQL for the tracking analyses, using the default run date."""

from salestally.plans.shared_sql import STAGE_EVENTS_CTE

TRACKING_STAGE_TIMES = f"""
WITH {STAGE_EVENTS_CTE}
SELECT event_code AS from_code, next_code AS to_code, count(*) AS moves, count(DISTINCT order_id) AS order_count,
       avg(days) AS mean_days, CAST(list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS INT) AS p90_days
FROM stages WHERE next_code IS NOT NULL GROUP BY event_code, next_code
"""

STALLED_ROUTED_ORDERS = f"""
WITH {STAGE_EVENTS_CTE}
SELECT order_id, min(event_date) FILTER (event_code = '1810') AS imported_on,
       last(event_code ORDER BY event_date, recorded_at, event_code) AS last_code, max(event_date) AS last_date,
       CAST(DATE '2024-05-23' - last_date AS INT) AS idle_days
FROM stages
WHERE event_date <= '2024-05-23' AND order_id IN (SELECT replace(order_ref, ',', '') FROM order_routes)
GROUP BY order_id HAVING imported_on IS NOT NULL AND NOT bool_or(event_code IN ('3000', '9000')) AND idle_days > 7
"""

LINKED_ORDER_GROUPS = """
WITH RECURSIVE claims AS (
    SELECT DISTINCT replace(order_ref, ',', '') AS order_id, substr(note, 24, 8) AS external_ref
    FROM tracking_events WHERE event_code = '1810' AND order_ref IS NOT NULL AND length(note) >= 31),
reach AS (
    SELECT order_id, order_id AS other FROM claims
    UNION
    SELECT r.order_id, b.order_id
    FROM reach r JOIN claims a ON a.order_id = r.other JOIN claims b ON a.external_ref = b.external_ref)
SELECT order_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY order_id
"""
