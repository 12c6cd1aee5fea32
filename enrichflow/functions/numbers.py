"""Integer predicates.

Parity uses the signed remainder (``%``, the sign of the dividend), not
``pmod``: ``-3 % 2`` is ``-1``, so a negative odd number is neither even
(remainder 0) nor odd (remainder 1), and a null number is neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def remainder_is(col: Column | str, divisor: int, remainder: int) -> Column:
    """True where ``col % divisor == remainder`` (signed remainder); null for null input."""
    return (F.col(col) if isinstance(col, str) else col) % divisor == remainder


def is_even(col: Column | str) -> Column:
    return remainder_is(col, 2, 0)


def is_odd(col: Column | str) -> Column:
    return remainder_is(col, 2, 1)
