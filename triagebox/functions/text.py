"""Issue text: the summary with white space collapsed and trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more white-space code points: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000 (the 29 code points Python's
# str.isspace accepts). Zero-width characters are not white space.
WHITESPACE_RUN = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

# Text given to an issue whose summary is missing.
MISSING_SUMMARY_TEXT = "nan"


def normalize_text(summary: Column) -> Column:
    """Collapse every white-space run to one space, then drop the leading and trailing space.

    ``summary`` must already have missing tokens turned into NULL; a NULL summary gives
    the three-letter text ``nan``.
    """
    collapsed = F.regexp_replace(F.coalesce(summary, F.lit(MISSING_SUMMARY_TEXT)), WHITESPACE_RUN, " ")
    return F.trim(collapsed)


def text_length(text: Column) -> Column:
    """Length in Unicode code points (an emoji counts one), as BIGINT."""
    return F.length(text).cast("bigint")
