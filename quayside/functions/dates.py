"""Submission-day formats.

Stored submission days are ``yyyy/MM/dd`` strings. Unparsable values become null; they
never raise, even with ANSI mode on.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_day_path(c) -> Column:
    """``2020-05-13 17:59:31`` (fractional seconds allowed) becomes ``2020/05/13``.

    The whole value must be a valid date and time; ``N/A`` or 30 February gives null.
    """
    c = _col(c)
    text = F.regexp_replace(c, r"\.[0-9]{1,9}$", "")
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    ts = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(ok, F.date_format(ts, "yyyy/MM/dd"))


def us_day_path(c) -> Column:
    """``5/13/2020`` or ``05/13/2020`` becomes ``2020/05/13``; anything else gives null."""
    c = _col(c)
    ok = c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    d = F.try_to_date(c, "M/d/yyyy")
    return F.when(ok, F.date_format(d, "yyyy/MM/dd"))


def utc_format(ts, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock time, whatever the session time zone.

    ``pattern`` is made of ``yyyy MM dd HH mm ss`` and literal text. The parts are cut from the text of a
    timestamp without a zone, so an hour that the session's clocks skip or repeat stays as it is."""
    seconds = F.unix_seconds(_col(ts))
    text = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("string")
    starts = {"yyyy": 1, "MM": 6, "dd": 9, "HH": 12, "mm": 15, "ss": 18}
    parts = [p for p in re.split("(yyyy|MM|dd|HH|mm|ss)", pattern) if p]
    return F.concat(*[F.substring(text, starts[p], len(p)) if p in starts else F.lit(p) for p in parts])


def stamp_ingest(df, at=None):
    """Add ``timestamp``, the batch's ingest time in epoch seconds: ``at`` (a datetime or
    epoch seconds) when given, else the current time - one value for the whole batch."""
    import datetime as dt
    if at is None:
        value = F.unix_seconds(F.current_timestamp())
    elif isinstance(at, dt.datetime):
        value = F.lit(int(at.timestamp()))
    else:
        value = F.lit(int(at))
    return df.withColumn("timestamp", value.cast("bigint"))
