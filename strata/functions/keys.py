"""Surrogate keys, validity bounds and delivery dates."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound of an open dimension version: 2099-01-01 12:00:00 UTC.
OPEN_END = datetime(2099, 1, 1, 12, 0, 0, tzinfo=timezone.utc)
_OPEN_END_MICROS = int(OPEN_END.timestamp()) * 1_000_000


def open_end() -> Column:
    """The open-version ``valid_to`` as a timestamp literal (an instant, zone-free)."""
    return F.timestamp_micros(F.lit(_OPEN_END_MICROS))


def surrogate_key(id_col: str | Column, ts_col: str | Column) -> Column:
    """Hex MD5 of the id in decimal followed by the version time as text.

    Spark renders a timestamp as ``yyyy-MM-dd HH:mm:ss`` plus ``.`` and the
    fraction without trailing zeros, in the session zone (pinned to UTC).
    NULL when either part is NULL.
    """
    id_c = F.col(id_col) if isinstance(id_col, str) else id_col
    ts_c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.md5(F.concat(id_c.cast("string"), ts_c.cast("string")))


def utc_date(ts_col: str | Column) -> Column:
    """Calendar date of an instant in the session zone (UTC); NULL stays NULL."""
    ts_c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.to_date(ts_c)
