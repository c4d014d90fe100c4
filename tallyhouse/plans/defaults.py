"""Default plan parameters. Plans never read the system clock, so reruns are reproducible."""

from datetime import date, datetime

# The warehouse's reporting time zone and its standard (non-DST) UTC offset in hours.
BASE_ZONE = "America/Chicago"
BASE_ZONE_STANDARD_HOURS = -6

# The extraction timestamp in UTC, and the last closed month end as of that time.
EXTRACTED_AT = datetime(2024, 3, 20, 12, 0, 0)
REPORTING_DAY = date(2024, 2, 29)

FISCAL_START_MONTH = 7
