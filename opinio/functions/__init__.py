"""Column-level building blocks shared by every operator."""

from opinio.functions.text import WHITESPACE, strip_ws, clean_text, is_blank, has_content, empty_to_null
from opinio.functions.numeric import rounded_ratio, percent
from opinio.functions.timestamps import ISO_PATTERN, parse_iso_timestamp, month_text

__all__ = [
    "WHITESPACE", "strip_ws", "clean_text", "is_blank", "has_content", "empty_to_null",
    "rounded_ratio", "percent", "ISO_PATTERN", "parse_iso_timestamp", "month_text",
]
