"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# UTC hour of the daily chart fetch.
RUN_HOUR = 20


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    return F.floor(second_of_day / SECONDS_PER_HOUR).cast("int")


def hours_until_run(timestamp: Column | str, run_date: Column | str) -> Column:
    """Return the fractional hours from ``timestamp`` to the scheduled fetch on ``run_date``."""
    end_seconds = (
        F.unix_date(run_date).cast("bigint") * SECONDS_PER_DAY
        + RUN_HOUR * SECONDS_PER_HOUR
    )
    return (end_seconds * 1_000_000 - F.unix_micros(timestamp)) / (
        SECONDS_PER_HOUR * 1e6
    )
