"""Splitting text the way line-oriented jobs expect.

A split at a separator keeps empty pieces inside the text but drops those at the
end, and text made only of separators gives no piece at all; text without the
separator (the empty string included) is one piece.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_pieces(text: Column, sep: str) -> Column:
    """Array of pieces of ``text`` split at every occurrence of the single character ``sep``."""
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    esc = re.escape(sep)
    stripped = F.regexp_replace(text, esc + r"+\z", "")
    return (F.when(text.isNull(), F.lit(None))
            .when(text == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def words(line: Column) -> Column:
    """Words of a line: pieces between U+0020 spaces, nothing else separates."""
    return split_pieces(line, " ")
