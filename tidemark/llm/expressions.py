"""Column helpers for work on whole texts inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, for use inside a character class.
SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), F.lit(0))


def chars_without(text: Column, pattern: str) -> Column:
    """Code points of ``text`` outside the matches of ``pattern``."""
    return F.char_length(F.regexp_replace(text, pattern, ""))
