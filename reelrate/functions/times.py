"""Date and time expressions over Unix epoch seconds. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS
_FIRST_SUNDAY_EPOCH_DAY = 3  # 1970-01-04, in days since 1970-01-01


def rating_time(seconds: str = "rated_at") -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_seconds(seconds)


def rating_year(seconds: str = "rated_at") -> Column:
    """Extract the calendar year via a date, because the year of a timestamp depends on the session time zone."""
    return F.year(
        F.date_from_unix_date(F.floor(F.col(seconds) / DAY_SECONDS).cast("int"))
    )


def rating_week(seconds: str = "rated_at") -> Column:
    """Round to the nearest Sunday 00:00 and return its date. Wednesday noon rounds up."""
    offset = WEEK_SECONDS // 2 - _FIRST_SUNDAY_EPOCH_DAY * DAY_SECONDS
    weeks = F.floor((F.col(seconds) + offset) / WEEK_SECONDS)
    return F.date_from_unix_date((weeks * 7 + _FIRST_SUNDAY_EPOCH_DAY).cast("int"))
