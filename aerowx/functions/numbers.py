"""Strict text-to-number conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, and optional surrounding white space.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def strict_double(text: Column) -> Column:
    """The double spelled by ``text``, or NULL for anything that is not a decimal number.

    Words such as ``NaN``, ``Infinity`` or ``None`` and empty text give NULL rather
    than an error, which keeps ANSI mode on for the rest of the plan.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))
