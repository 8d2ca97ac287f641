"""Date, id and rounding expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_yyyymmdd(c: str | Column) -> Column:
    """``yyyyMMdd`` text -> date; NULL unless the text is exactly eight digits of a real day."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def compact_day(c: str | Column) -> Column:
    """A day written ``yyyyMMdd`` or ``yyyy-MM-dd`` -> date (dashes removed first); NULL otherwise."""
    return valid_yyyymmdd(F.regexp_replace(_col(c), "-", ""))


def file_day(file_name: str | Column) -> Column:
    """The day encoded in the first eight characters of a daily file name."""
    return valid_yyyymmdd(F.substring(_col(file_name), 1, 8))


def local_date_of_epoch(epoch_seconds: str | Column, utc_offset_hours: float = 8.0) -> Column:
    """Calendar date of epoch seconds at a fixed UTC offset (UTC+8 by default).

    Plain integer arithmetic, so the answer does not depend on the session time zone."""
    shifted = _col(epoch_seconds) + F.lit(int(utc_offset_hours * 3600))
    return F.date_from_unix_date(F.floor(shifted / 86400).cast("int"))


def payer(agent_consume: str | Column = "agent_consume", cost_uid: str | Column = "cost_uid",
          cust_uid: str | Column = "cust_uid") -> Column:
    """The account that paid a spend-report row: the agent when it booked spend, else the customer."""
    return F.when(_col(agent_consume) > 0, _col(cost_uid)).otherwise(_col(cust_uid))


def round_half_up(c: str | Column, places: int) -> Column:
    """Half-up rounding of a double at its decimal representation (Spark's ``round``)."""
    return F.round(_col(c), places)


def ratio_half_up(numerator: str | Column, denominator: str | Column, places: int = 3) -> Column:
    """``numerator / denominator`` of two counts rounded half up to ``places`` decimals, in exact
    integer arithmetic (no binary floating-point ties); NULL when the denominator is 0."""
    n, d = _col(numerator).cast("bigint"), _col(denominator).cast("bigint")
    scale = 10 ** places
    q = F.floor((n * (2 * scale) + d) / (d * 2))
    return F.when(d > 0, q.cast("double") / scale)


# A decimal number written out, without exponent, type suffix or names such as Infinity.
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
