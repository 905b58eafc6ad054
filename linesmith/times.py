"""Days and hours in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(time: str) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def utc_hour(time: str) -> Column:
    """The start of an instant's UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def utc_hour_text(hour: str) -> Column:
    """The start of a UTC hour as ``YYYY-MM-DDThh:00:00Z``."""
    in_day = F.pmod(F.floor(F.unix_seconds(hour) / 3600), F.lit(24)).cast("string")
    return F.concat(utc_date(hour).cast("string"), F.lit("T"), F.lpad(in_day, 2, "0"), F.lit(":00:00Z"))
