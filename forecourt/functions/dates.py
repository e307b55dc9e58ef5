"""Column expressions for dates and calendar units, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    datediff,
    lit,
    pmod,
    substring_index,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_DAY = 86_400_000_000

_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def day_first_date(text: Column) -> Column:
    """Parse a ``d/M/yyyy`` date with optional zero padding, returning null if it is invalid."""
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    # A cast is cheaper than a formatter, and unaffected by spark.sql.legacy.timeParserPolicy.
    return when(
        text.rlike(_DAY_FIRST_PATTERN),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def weeks_between(start_monday: Column | str, end_monday: Column | str) -> Column:
    """Return the number of whole weeks between two Mondays."""
    return (datediff(end_monday, start_monday) / 7).cast("int")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def period_number(year: Column, half: Column) -> Column:
    """Return the number of half-years since year 0, so consecutive periods differ by one."""
    return year * 2 + half - 1


def period_number_of_day(date: Column | str) -> Column:
    """Return the ``period_number`` of the half-year containing the date."""
    return period_number(F.year(date), when(F.month(date) <= 6, 1).otherwise(2))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))
