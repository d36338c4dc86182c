"""Column expressions that read delivered text as typed values.

All rules are JVM-side expressions (regular expressions plus ``try_cast``),
so they stay inside whole-stage code generation.

* Numbers: after surrounding spaces are removed, an optional sign, digits
  with at most one decimal point (a digit on at least one side) and an
  optional exponent, or ``inf`` / ``infinity`` in any case.  Anything else
  (``NaN``, ``1d``, ``$9.99``, ``1,299.00``, the empty string) is null.
  Spark's own cast is more lenient (it takes ``1d`` and ``NaN``), hence the
  pattern guard.
* Quantities: the number above, cut toward zero, when it is finite and fits
  in a signed 64-bit integer.
* Timestamps: ``YYYY-MM-DD`` or ``YYYY-MM-DD[T ]HH:MM:SS[.f{1,6}]`` wall-clock
  time with a real calendar date; offsets, ``Z``, spaces around the text,
  ``MM/DD/YYYY`` and epoch numbers are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number with optional exponent, or infinity in any case, with
#: surrounding spaces allowed.  ``\z`` is the very end; ``$`` would also allow a line break.
NUMBER_TEXT_PATTERN = r"^ *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *\z"
#: Date alone, or date and time with an optional 1-6 digit fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"

#: Texts that mean "missing" in a CSV catalogue file (the usual reader defaults).
CSV_MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

_TWO_63 = 9223372036854775808.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text) -> Column:
    """Double read from number text, or null when the text is not a number.

    One pattern match guards the cast; the cast itself ignores the
    surrounding spaces the pattern allows.
    """
    t = _col(text)
    return F.when(t.rlike(NUMBER_TEXT_PATTERN), F.trim(t).try_cast("double"))


def quantity_ok(number: Column) -> Column:
    """True when a parsed number can be a whole quantity (finite, in 64-bit range)."""
    return F.coalesce((number >= F.lit(-_TWO_63)) & (number < F.lit(_TWO_63)), F.lit(False))


def parse_quantity(text) -> tuple[Column, Column]:
    """(quantity bigint or null, ok boolean) for quantity text."""
    number = parse_number(text)
    ok = quantity_ok(number)
    return F.when(ok, number.cast("bigint")), ok


def parse_timestamp(text) -> Column:
    """Zone-less timestamp from sale-time text, or null."""
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def null_missing_tokens(text, tokens=None) -> Column:
    """Null when the text is null or exactly one of the missing-value tokens."""
    t = _col(text)
    return F.when(~t.isin(list(tokens if tokens is not None else CSV_MISSING_TOKENS)), t)
