"""Tokenizing text lines the way the word counts split them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column) -> Column:
    """Split a line on U+0020 into an array of tokens.

    Trailing empty pieces are discarded, so an empty line gives one empty
    token and a non-empty line of only spaces gives none.  Leading or doubled
    spaces give empty tokens; tabs, punctuation, case and Unicode stay inside
    tokens.
    """
    body = F.rtrim(line, F.lit(" "))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(body == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def split_lines(text: Column) -> Column:
    """Split a document into lines on LF only (CR stays in the line)."""
    return F.split(text, "\n", -1)
