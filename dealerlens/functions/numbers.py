"""Tolerant parsing of numbers that arrive as text, and key clean-up.

The objectives and penetration sources deliver figures as text: padded with
blanks, sometimes empty, 'N/A' or NULL.  A figure is read only when its
trimmed text is a plain decimal number (optional sign, digits, optional
point); anything else becomes NULL rather than an error, so one bad row
cannot fail a whole report.  A number too large for its type is an error: read
as NULL it would silently change who is paid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dealerlens.functions.dates import col_of

# A plain decimal number: optional sign, digits with an optional point, or a
# point followed by digits.  No exponent, no separators.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

OBJECTIVE_TYPE = DecimalType(24, 13)
PENETRATION_TYPE = DecimalType(26, 18)


def trim_key(c: Column | str) -> Column:
    """Strip leading and trailing blanks (spaces only, not tabs)."""
    return F.trim(col_of(c))


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number (NULL stays NULL)."""
    return trim_key(c).rlike(DECIMAL_TEXT)


def parse_decimal(c: Column | str, dtype: DecimalType = OBJECTIVE_TYPE) -> Column:
    """Trimmed text read as a decimal, or NULL when it is not a number."""
    t = trim_key(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast(dtype))


def parse_objective(c: Column | str) -> Column:
    """An objective figure (sales target or tire threshold) as DECIMAL(24,13)."""
    return parse_decimal(c, OBJECTIVE_TYPE)


def parse_penetration(c: Column | str) -> Column:
    """A penetration share as DECIMAL(26,18)."""
    return parse_decimal(c, PENETRATION_TYPE)
