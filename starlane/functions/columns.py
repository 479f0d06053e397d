"""Column expressions used across the warehouse.

Every function returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation. None depends on the session time
zone: instants are turned into dates with explicit zones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(quantity="quantity", list_price="list_price", discount="discount") -> Column:
    """Net line amount: quantity x price x (1 - discount), a missing discount as 0."""
    return _col(quantity) * _col(list_price) * (F.lit(1.0) - F.coalesce(_col(discount), F.lit(0.0)))


def full_name(first="first_name", last="last_name") -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def utc_instant(value) -> Column:
    """A timestamp literal for a UTC instant given as a date, datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts="landed_at") -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(float(_MICROS_PER_DAY))).cast("int"))


def local_date(ts, zone: str) -> Column:
    """Calendar date of an instant in the given IANA time zone.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant; reading the shifted value's UTC date gives the local date.
    """
    return utc_date(F.from_utc_timestamp(_col(ts), zone))


def business_date(ts="landed_at", zone: str = "America/Sao_Paulo", days_back: int = 0) -> Column:
    """Business date of an instant in a zone, ``days_back`` days earlier, as ``yyyyMMdd`` text."""
    day = local_date(ts, zone)
    if days_back:
        day = F.date_sub(day, days_back)
    return F.date_format(day, "yyyyMMdd")


def date_key(d="order_date") -> Column:
    """Integer calendar key ``yyyyMMdd`` of a date (NULL stays NULL)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d="date") -> list[Column]:
    """Year, month and day of month of a date, as longs named year, month, day."""
    d = _col(d)
    return [
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
    ]


def month_start(d="order_date") -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(d), "month")


def row_fingerprint(*columns) -> Column:
    """64-bit fingerprint of several columns, NULL-aware.

    ``xxhash64`` skips NULL inputs, so ``(1, NULL)`` and ``(NULL, 1)`` would
    collide; each value is paired with its own NULL flag to keep them apart.
    The fingerprint only narrows a comparison: rows with equal fingerprints
    must still be compared column by column.
    """
    parts = []
    for c in columns:
        c = _col(c)
        parts.extend([c.isNull(), c])
    return F.xxhash64(*parts)
