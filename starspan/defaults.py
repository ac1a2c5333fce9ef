"""Default dates for job parameters. Jobs never read the system clock."""

from datetime import date, datetime

# The last day covered by reports, and the timestamp at which that day ends.
REPORT_DATE = date(2024, 6, 30)
RUN_TIME = datetime(2024, 7, 1)

# The as-of timestamp for point-in-time reports.
LOOKBACK_TIME = datetime(2024, 4, 16, 9)

# Models train on items that started before this cutoff and score the rest.
SCORED_FROM = datetime(2024, 4, 1)

# The last day of training data for the intake forecast.
FORECAST_AFTER = date(2024, 5, 31)
