"""ZIP code padding and masking as plain column expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_zip(c) -> Column:
    """Left-pad an all-digit ZIP shorter than 5 with zeros; anything else is unchanged.

    Feeds that went through a spreadsheet or type inference lose leading zeros (8104 for
    08104). Longer values, ZIP+4 and non-digit text are left alone; ``lpad`` is applied
    only to short values because it would also cut long ones.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{1,4}$"), F.lpad(c, 5, "0")).otherwise(c)


def is_blank(c) -> Column:
    """True for null or for text made only of characters up to U+0020 (spaces, tabs, ...)."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^[\x00-\x20]*$")


def mask_suffix(c, keep: int, width: int = 5) -> Column:
    """``width - keep`` stars, then the last ``keep`` characters, whatever the input length.

    Blank or null input gives an empty string. ``keep`` 4 and 2 give the two stored masks.
    """
    c = _col(c)
    stars = "*" * (width - keep)
    return F.when(is_blank(c), F.lit("")).otherwise(F.concat(F.lit(stars), F.right(c, F.lit(keep))))


def default_empty(c) -> Column:
    """A null value becomes the empty string; others are unchanged."""
    return F.coalesce(_col(c), F.lit(""))
