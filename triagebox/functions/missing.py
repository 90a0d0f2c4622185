"""Missing-value tokens of tracker exports.

Exports written by spreadsheet tools and data-frame libraries spell "no value" in many ways.
A value that equals one of these tokens exactly (case-sensitive, untrimmed) is treated as
missing, like SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 spellings of a missing value, as written by common CSV readers' defaults.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing(col: Column) -> Column:
    """True when the value is NULL or exactly one of the missing tokens; never NULL itself."""
    return col.isNull() | col.isin(*MISSING_TOKENS)


def null_if_missing(col: Column) -> Column:
    """The value itself, or NULL when it is missing; every other value is kept byte for byte."""
    return F.when(~col.isin(*MISSING_TOKENS), col)
