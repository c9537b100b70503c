"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    day,
    floor,
    lit,
    month,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    year,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def interval_start(timestamp: Column, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned interval of the given length."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def time_between(unit: str, start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole ``seconds`` or ``milliseconds``, rounded down."""
    unit_micros = {"seconds": 1_000_000, "milliseconds": 1_000}[unit]
    micros = unix_micros(end) - unix_micros(start)
    return call_function(
        "div", micros - pmod(micros, lit(unit_micros)), lit(unit_micros)
    )


def build_period_conditions(
    timestamp: Column, boundaries: Sequence[datetime]
) -> list[Column]:
    """Build one predicate per half-open period before, between and after the ascending ``boundaries``."""
    lower_bounds = [lit(True), *(timestamp >= lit(boundary) for boundary in boundaries)]
    upper_bounds = [*(timestamp < lit(boundary) for boundary in boundaries), lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def parse_strict_date(text: Column) -> Column:
    """Parse a valid calendar date in exact ``yyyy-MM-dd`` format; return null for anything else."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age on ``as_of``. A 29 February birthday falls on 1 March in non-leap years."""
    is_before_birthday = (
        month(birth_date) * 100 + day(birth_date) > as_of.month * 100 + as_of.day
    )
    return as_of.year - year(birth_date) - is_before_birthday.cast("int")
