"""Time zone conversion, and date and timestamp parsing and formatting.

Scans use the site's wall-clock time (``timestamp_ntz``) and audit columns use instants
(``timestamp``). Nothing here depends on the session time zone, whose daylight-saving gaps would
shift wall-clock values.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from linentrace.domain import SITE_ZONE

_EPOCH = datetime(1970, 1, 1)
_YEAR = "(?!0000)[0-9]{4}"
_FORM_DATE = f"{_YEAR}/[0-9]{{1,2}}/[0-9]{{1,2}}"
_FORM_TIME = "([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_ISO_DATE = f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_ISO_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def to_site_timezone(dt: datetime) -> datetime:
    """Convert ``dt`` to the site time zone. A naive datetime is assumed to be in site time already."""
    return dt.astimezone(SITE_ZONE) if dt.tzinfo else dt.replace(tzinfo=SITE_ZONE)


def to_site_date(dt: datetime) -> date:
    """Return the date of ``dt`` in the site time zone."""
    return to_site_timezone(dt).date()


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in site time."""
    return F.lit(to_site_timezone(dt).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def timestamp_lit(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp`` literal."""
    return F.lit(to_site_timezone(dt).isoformat()).cast("timestamp")


def to_site_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` column to ``timestamp_ntz`` in site time."""
    since_epoch = F.lit(timedelta(microseconds=1)) * F.unix_micros(timestamp)
    return timestamp_ntz_lit(_EPOCH + SITE_ZONE.utcoffset(None)) + since_epoch


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two wall-clock times, as a decimal to avoid rounding errors in sums."""
    return (end - start).cast("decimal(18, 6)")


def time_bucket(timestamp_col: str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of length ``width`` that contains each wall-clock time."""
    epoch_micros = (
        seconds_between(timestamp_ntz_lit(_EPOCH), F.col(timestamp_col)) * 1_000_000
    ).cast("bigint")
    width_micros = F.lit(width // timedelta(microseconds=1))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def format_read_time(timestamp: Column, separator: str = " ") -> Column:
    """Format a wall-clock time as ``yyyy-MM-dd HH:mm:ss.SSSSSS``. Use the separator ``T`` for ISO 8601."""
    text = timestamp.cast("string")
    with_fraction = F.concat(
        text, F.substring(F.lit(".000000"), F.length(text) - 18, 7)
    )
    return (
        with_fraction
        if separator == " "
        else F.replace(with_fraction, F.lit(" "), F.lit(separator))
    )


def parse_read_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits as ``timestamp_ntz``; null if invalid."""
    return F.when(
        text.rlike(rf"\A{_ISO_DATE} {_ISO_TIME}\z"), text.try_cast("timestamp_ntz")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as ``date``; null if invalid."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_entry_date(text: Column) -> Column:
    """Parse ``yyyy/M/d`` (midnight) or ``yyyy/M/d H:m:s`` as ``timestamp_ntz``; null if invalid."""
    matches_format = text.rlike(rf"\A{_FORM_DATE}( {_FORM_TIME})?\z")
    return F.when(
        matches_format,
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"),
    )
