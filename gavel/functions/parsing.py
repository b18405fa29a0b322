"""Strict text-to-value parsing for message fields.

``try_cast`` to an integer type is already strict (optional sign and digits,
surrounding white space ignored, NULL on overflow) in any ANSI setting.  Its
double and timestamp parsing is lenient (``'NaN'``, ``'1d'`` and ``'0x1p3'``
are doubles, ``'2024-3-1 10:00:00'`` is a timestamp), so those parsers first
check the text against a pattern.  NULL means "does not parse".

Every parser is a built-in expression evaluated in generated code; the
patterns are literals, compiled once per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns use \z (end of input) rather than $, which would also match before
# a final line break.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
WALL_CLOCK_TEXT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\s*\z"
LOOSE_WALL_CLOCK_TEXT = (
    r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\s*\z"
)


def parse_int(text: Column) -> Column:
    """A 32-bit integer: optional sign and digits, white space around ignored."""
    return text.try_cast("int")


def parse_price(text: Column) -> Column:
    """A finite decimal number; exponents allowed, NaN and Infinity rejected.

    The pattern admits digits only, so the one non-finite result left is an
    overflow such as ``1e400``.
    """
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as a wall-clock TIMESTAMP_NTZ."""
    return F.when(text.rlike(WALL_CLOCK_TEXT), text.try_cast("timestamp_ntz"))


def parse_loose_wall_clock(text: Column) -> Column:
    """Like :func:`parse_wall_clock`, also with a ``T`` separator or a fraction."""
    return F.when(text.rlike(LOOSE_WALL_CLOCK_TEXT), text.try_cast("timestamp_ntz"))


def message_fields(value: Column) -> Column:
    """Split message text on ``;`` (no quoting) after dropping trailing empty fields.

    An empty text has no fields.  Empty fields in the middle are kept.
    """
    trimmed = F.rtrim(value, F.lit(";"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ";", -1)
    )
