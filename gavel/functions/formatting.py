"""Rendering values as message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def price_text(price: Column) -> Column:
    """A price with exactly two decimals, rounded half up from its shortest text.

    Casting a double to DECIMAL goes through the double's shortest decimal
    text and rounds half up, so 2.675 becomes 2.68 and 15.0 becomes 15.00.
    """
    return price.try_cast("decimal(38,2)").cast("string")


def wall_clock_text(ts: Column) -> Column:
    """A TIMESTAMP_NTZ as ``yyyy-MM-dd HH:mm:ss`` (fractions of a second dropped).

    Cast to text rather than ``date_format``, which would pass the value
    through the session zone and shift times inside a skipped hour.
    """
    return F.substring(ts.cast("string"), 1, 19)
