"""Strict parsing and formatting of the zone-less ISO time text used by deliveries.

Parsing is a regular-expression shape check followed by ``try_cast`` to TIMESTAMP_NTZ, so
impossible calendar values (month 13, Feb 30, hour 24 or 25) give NULL instead of failing the
job, and nothing outside the stated shapes is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of time text.
DATE_TIME_T = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_TIME_T_OR_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Output text formats: case files use seconds; serving forecasts minutes and a Z; research seconds and a Z.
SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
SERVING_FORMAT = "yyyy-MM-dd'T'HH:mm'Z'"
RESEARCH_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso(c: Column | str, allow_space: bool = True) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` (and, if allowed, a space for T) into TIMESTAMP_NTZ or NULL."""
    c = _col(c)
    pattern = DATE_TIME_T_OR_SPACE if allow_space else DATE_TIME_T
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def parse_date_or_iso(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` (midnight) or ``YYYY-MM-DDTHH:MM:SS`` into TIMESTAMP_NTZ or NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_ONLY) | c.rlike(DATE_TIME_T), c.try_cast("timestamp_ntz"))


def format_ts(c: Column | str, pattern: str = SECONDS_FORMAT) -> Column:
    """Format a TIMESTAMP_NTZ as wall-clock text (no zone conversion)."""
    return F.date_format(_col(c), pattern)


def parse_output_ts(c: Column | str) -> Column:
    """Parse forecast time text in either output form (minutes or seconds, trailing Z)."""
    c = _col(c)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?Z$"),
        F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz"),
    )


def add_hours(ts: Column | str, hours: Column | str | int) -> Column:
    """``ts`` plus a whole number of hours."""
    h = F.lit(hours) if isinstance(hours, int) else _col(hours)
    return F.timestamp_add("HOUR", h, _col(ts))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference ``later - earlier`` in hours as a double (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(3_600_000_000.0)
