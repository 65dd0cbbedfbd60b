"""Strict ISO-8601 parsing and UTC calendar text.

Spark's lenient parser accepts ``2024`` or ``2024-3-1``; review pages must
only yield a timestamp for the forms below, so the text is checked against a
pattern first and then normalised to one fixed layout for a strict parse:

  YYYY-MM-DD
  YYYY-MM-DD{T| }HH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]

A missing zone means UTC, a date alone means midnight UTC, and fraction digits
beyond microseconds are truncated.  Impossible dates and times give NULL.
"""

from pyspark.sql import Column, functions as F

ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?\z"
)

_LAYOUT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c) -> Column:
    """Parse ISO-8601 text into a UTC instant, or NULL when not accepted."""
    s = _col(c)
    date = F.regexp_extract(s, ISO_PATTERN, 1)
    time = F.regexp_extract(s, ISO_PATTERN, 2)
    frac = F.regexp_extract(s, ISO_PATTERN, 3)
    zone = F.regexp_extract(s, ISO_PATTERN, 4)
    normal = F.concat(
        date,
        F.lit(" "),
        F.when(time == "", F.lit("00:00:00")).otherwise(time),
        F.lit("."),
        F.rpad(F.substring(frac, 1, 6), 6, "0"),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(s.rlike(ISO_PATTERN), F.try_to_timestamp(normal, F.lit(_LAYOUT)))


def month_text(c) -> Column:
    """Calendar month 'yyyy-MM' of a timestamp in the session zone (UTC)."""
    return F.date_format(_col(c), "yyyy-MM")
