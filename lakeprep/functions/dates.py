"""UTC date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MILLISECONDS_PER_DAY = 86_400_000


def datenum_before(timestamp: str) -> Column:
    """Return the day before ``timestamp`` as ``yyyyMMdd``, since a file contains the previous day's data."""
    return expr(f"date_format(date_sub(CAST({timestamp} AS DATE), 1), 'yyyyMMdd')")


def epoch_day(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to epoch days, rounding down even before 1970. Return null on overflow."""
    ms_per_day = MILLISECONDS_PER_DAY
    days_sql = f"{epoch_ms} DIV {ms_per_day} - IF({epoch_ms} % {ms_per_day} < 0, 1, 0)"
    return expr(f"try_cast({days_sql} AS INT)")


def strict_date(text: str) -> Column:
    """Parse ``text`` as a date in exactly ``yyyy-MM-dd`` format, returning null if it is invalid."""
    is_well_formed = rf"{text} RLIKE r'\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z'"
    return expr(f"IF({is_well_formed}, try_cast({text} AS DATE), NULL)")
