"""String expressions: blank detection, normalisation, error types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as blank space in stored text: space, tab, carriage
# return and line feed.
BLANK_CHARS = " \t\r\n"


def is_blank(col: Column) -> Column:
    """Non-empty text made only of spaces, tabs and line breaks."""
    return col.rlike(r"^[ \t\r\n]+$")


def strip_blank(col: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(col, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def trimmed(col: Column) -> Column:
    """Remove all Unicode white space at both ends, no-break spaces included."""
    return F.regexp_replace(col, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def normalized_text(col: Column) -> Column:
    """Trimmed and lower-cased by Unicode rules; accents are kept."""
    return F.lower(strip_blank(col))


def error_type(message: Column) -> Column:
    """Exception type of a logged traceback.

    The last line that is not blank, cut at its first colon and trimmed;
    the whole trimmed line when it has no colon; null for a null or blank
    message.
    """
    lines = F.filter(F.split(message, "\n"), lambda line: line.rlike(r"\S"))
    last = F.element_at(lines, -1)
    head = F.substring_index(last, ":", 1)
    return F.when(F.size(lines) > 0, F.regexp_replace(head, r"^\s+|\s+$", ""))


def key_text(*cols: Column) -> Column:
    """Key as text: decimal ids, ``'null'`` for a null part, ``'|'`` between parts."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])
