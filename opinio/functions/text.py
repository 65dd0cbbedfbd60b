"""White-space handling that matches Python's ``str.strip``.

Spark's ``trim`` removes only the ASCII space and ``\\s`` misses Unicode
spaces, so every strip in this package goes through ``strip_ws`` with the
explicit character set below.  "Blank" therefore has one meaning everywhere.
"""

from pyspark.sql import Column, functions as F

# The code points Python's str.strip() removes, in order: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c) -> Column:
    """Strip white space; NULL, empty or blank values become NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def is_blank(c) -> Column:
    """True when the value is empty after stripping; NULL for NULL input."""
    return strip_ws(c) == F.lit("")


def has_content(c) -> Column:
    """True when the value is not NULL and not blank; never NULL."""
    return F.coalesce(strip_ws(c) != F.lit(""), F.lit(False))


def empty_to_null(c) -> Column:
    """Turn exactly-empty strings into NULL, leaving everything else."""
    return F.nullif(_col(c), F.lit(""))


# Up to a number outside strings, and the number.
_JSON_NUMBER = r'''\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


def quote_numbers(json_text) -> Column:
    """JSON text with its numbers as marked strings, which JSON functions leave as written.

    Spark's JSON functions turn ``1e2`` into ``100.0`` and ``1.50`` into ``1.5``.
    ``unquote_numbers`` takes the marks out of what they return.
    """
    return F.regexp_replace(_col(json_text), _JSON_NUMBER, r'$1"\\u0001$2"')


def unquote_numbers(value) -> Column:
    """A value read from ``quote_numbers``, or its JSON text, with plain numbers."""
    return F.regexp_replace(_col(value), r'^\x01|"\\u0001([^"]*)"', "$1")


# DuckDB form of strip_ws for reference SQL: trim with the same code points.
WHITESPACE_SQL = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip_sql(col: str) -> str:
    """DuckDB expression stripping the same white space as ``strip_ws``."""
    return f"trim({col}, {WHITESPACE_SQL})"
