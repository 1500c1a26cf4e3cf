"""Reference SQL for the streaming tracking tables after all events have been processed."""

from salestally.plans.shared_sql import FEED_EVENTS_CTE, STAGE_EVENTS_CTE

DISTINCT_FEED_EVENTS = f"WITH {FEED_EVENTS_CTE} SELECT DISTINCT order_id, external_ref, status, event_day FROM feed_events"

CURRENT_ORDER_STATUS = f"""
WITH {STAGE_EVENTS_CTE}
SELECT order_id, min(event_date) OVER whole_order AS first_date, event_code AS last_code, event_date AS last_date,
       recorded_at AS last_recorded_at, bool_or(event_code = '3000') OVER whole_order AS dispatched
FROM stages WINDOW whole_order AS (PARTITION BY order_id) QUALIFY next_code IS NULL
"""

HOURLY_THROUGHPUT = """
SELECT date_trunc('hour', recorded_at) AS hour_start, event_code, CAST(sum(copies) AS BIGINT) AS received,
       count(*) AS distinct_events, count(*) FILTER (CAST(recorded_at AS DATE) - event_date >= 2) AS late_events
FROM (SELECT *, count(*) AS copies FROM tracking_events GROUP BY ALL) GROUP BY ALL
"""
