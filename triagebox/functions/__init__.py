"""Column-level building blocks: every function here takes and returns a Spark ``Column``.

They are plain native expressions, so they stay inside whole-stage code generation and are
pushed through projections by the optimizer.
"""

from triagebox.functions.missing import MISSING_TOKENS, is_missing, null_if_missing
from triagebox.functions.numbers import NUMBER_PATTERN, parse_number
from triagebox.functions.priority import PRIORITY_ORDINALS, priority_ordinal
from triagebox.functions.text import WHITESPACE_RUN, normalize_text, text_length

__all__ = [
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "PRIORITY_ORDINALS",
    "WHITESPACE_RUN",
    "is_missing",
    "normalize_text",
    "null_if_missing",
    "parse_number",
    "priority_ordinal",
    "text_length",
]
