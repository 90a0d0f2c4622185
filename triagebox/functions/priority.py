"""Priority labels and their order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tracker priority labels, most urgent first, with their ordinal.
PRIORITY_ORDINALS: dict[str, int] = {
    "Blocker": 1,
    "Critical": 2,
    "Major": 3,
    "Minor": 4,
    "Trivial": 5,
}


def priority_ordinal(col: Column) -> Column:
    """Ordinal (BIGINT) of an exact, case-sensitive label; NULL for anything else."""
    labels = list(PRIORITY_ORDINALS.items())
    first_label, first_ordinal = labels[0]
    expr = F.when(col == first_label, F.lit(first_ordinal))
    for label, ordinal in labels[1:]:
        expr = expr.when(col == label, F.lit(ordinal))
    return expr.cast("bigint")
