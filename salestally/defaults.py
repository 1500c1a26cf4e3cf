"""Default dates and holidays for jobs."""

from datetime import date

RUN_DATE = date(2024, 5, 23)
REPORT_YEAR = 2024

YTD_FIRST_DAY = date(2023, 1, 1)
YTD_LAST_DAY = date(2023, 10, 31)

FEED_RUN_DATE = date(2024, 5, 10)
FEED_FIRST_RUN = date(2024, 5, 6)
FEED_LAST_RUN = date(2024, 5, 12)

# Models are trained on data before this date and evaluated on later data.
TRAINING_CUTOFF = date(2024, 7, 1)

# Brazilian public holidays on which the business closes.
HOLIDAYS = (
    date(2024, 1, 1),
    date(2024, 2, 13),
    date(2024, 3, 29),
    date(2024, 4, 21),
    date(2024, 5, 1),
    date(2024, 5, 30),
    date(2024, 11, 15),
    date(2024, 12, 25),
)
