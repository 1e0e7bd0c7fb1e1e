"""Payment time helpers. ``TransactionDT`` is the number of seconds since 2024-01-01 UTC."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, date_from_unix_date, floor

from riskloom.names import SECONDS

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY
# Fraud on more recent payments may not be reported yet, so they would be labelled legitimate.
LABEL_MATURITY = 30 * DAY

ORIGIN_SECONDS = int(datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp())


def period_no(period_seconds: int, seconds_column: str = SECONDS) -> Column:
    """Return the zero-based index of the payment's time bucket, ``period_seconds`` wide."""
    return floor(col(seconds_column) / period_seconds)


def payment_unix_seconds() -> Column:
    """Return the payment time in Unix seconds."""
    return col(SECONDS).cast("bigint") + ORIGIN_SECONDS


def payment_unix_micros() -> Column:
    return payment_unix_seconds() * MICROS_PER_SECOND


def utc_month(unix_seconds: Column) -> Column:
    """Return the UTC month, e.g. ``2024-03``. Formatting a date avoids the session time zone."""
    return date_format(
        date_from_unix_date(floor(unix_seconds / DAY).cast("int")), "yyyy-MM"
    )
