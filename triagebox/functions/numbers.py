"""The number rule used for creation times and score texts.

A value is a number when the whole text is an optional sign, then digits with an optional
fraction (or a bare fraction such as ``.5``), then an optional exponent; or ``inf`` /
``infinity`` in any case with an optional sign. Anything else -- dates, surrounding white
space, ``NaN``, hexadecimal floats, type suffixes such as ``1d`` -- is not a number.

Spark's own cast is more lenient (it trims, and accepts ``NaN``, ``1d`` and ``0x1p3``), so
the text is checked against the pattern first and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end: Java's $ would also match before a trailing line break.
NUMBER_PATTERN = (
    r"^[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
    r"|^[+-]?(?i:inf|infinity)\z"
)


def parse_number(col: Column) -> Column:
    """Double value of a text under the number rule; NULL for anything that is not a number."""
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))
