"""SQL equivalent of the summary of an initial daily run for the default dates."""

from salestally.plans.feed_sql import TRACKING_FEED
from salestally.plans.scorecards_sql import BRANCH_SCORECARD, SECTOR_SCORECARD
from salestally.plans.year_to_date_sql import CUMULATIVE_TARGETS, YTD_REPORT

DAILY_REPORTING_RUN = f"""
SELECT 'sector_scorecard' AS job, count(*) AS published_rows, count(*) - count(value) AS null_values,
       sum(value) AS value_sum
FROM ({SECTOR_SCORECARD})
UNION ALL SELECT 'branch_scorecard', count(*), count(*) - count(value), sum(value) FROM ({BRANCH_SCORECARD})
UNION ALL SELECT 'ytd_report', count(*), count(*) - count(value), sum(value) FROM ({YTD_REPORT})
UNION ALL SELECT 'cumulative_targets', count(*), count(*) - count(target), sum(target) FROM ({CUMULATIVE_TARGETS})
UNION ALL SELECT 'tracking_feed', count(*), count(*) - count(external_ref), NULL FROM ({TRACKING_FEED})
"""
