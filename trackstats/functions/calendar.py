"""Calendar parts of epoch-millisecond release instants.

The parts never depend on the session time zone: UTC parts come from the epoch day, and other
zones convert a zone-less timestamp explicitly. Dates use the proleptic Gregorian calendar, so
0001-01-01 is year 1 and, read at UTC-04:00, falls in December of year 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000

_UTC_NAMES = {"UTC", "Z", "+00:00", "GMT", "Etc/UTC"}


def release_day(epoch_millis: Column, zone: str = "UTC") -> Column:
    """DATE of an epoch-millisecond instant read in ``zone``."""
    if zone in _UTC_NAMES:
        whole_days = (epoch_millis - F.pmod(epoch_millis, F.lit(MILLIS_PER_DAY))) / MILLIS_PER_DAY
        return F.date_from_unix_date(whole_days.cast("int"))
    local = F.convert_timezone(
        F.lit("UTC"),
        F.lit(zone),
        F.timestamp_add("MILLISECOND", epoch_millis, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")),
    )
    return F.to_date(local)


def calendar_parts(epoch_millis: Column, zone: str = "UTC") -> dict[str, Column]:
    """Year, month (1-12), weekday (Monday 0) and day of month, as INT columns."""
    day = release_day(epoch_millis, zone)
    return {
        "year_of_release": F.year(day),
        "month_of_release": F.month(day),
        "weekday_of_release": F.weekday(day),
        "day_of_release": F.dayofmonth(day),
    }


def decade(year: Column) -> Column:
    """``year - year % 10``: 1999 gives 1990, -5 gives 0 (truncation toward zero)."""
    return year - year % 10
