"""SQL equivalents of the tracking feed jobs for the default run dates."""

from salestally.plans.shared_sql import FEED_EVENTS_CTE

TRACKING_FEED = f"""
WITH {FEED_EVENTS_CTE}
SELECT DISTINCT order_id, external_ref, status, event_day
FROM feed_events WHERE event_date BETWEEN '2024-05-09' AND '2024-05-10'
"""

TRACKING_FEED_CATCH_UP = f"""
WITH {FEED_EVENTS_CTE},
runs AS (SELECT DATE '2024-05-06' + CAST(n AS INT) AS run_date FROM range(7) AS days(n))
SELECT order_id, external_ref, status, event_day, min(run_date) AS first_run
FROM feed_events JOIN runs ON event_date BETWEEN run_date - 1 AND run_date AND CAST(recorded_at AS DATE) <= run_date
GROUP BY ALL
"""
