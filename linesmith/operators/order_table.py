"""Typed order rows: reading order lines into checked columns, or saying why not.

A value is read only when its column can hold it exactly, so ``2.5`` and
``2.50`` give one amount and no text can stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.schemas import ORDER_COLUMNS, ORDER_HEADER

# A number that decimal(18,4) holds exactly: sign, up to 14 whole digits, up to 4 decimals; more zeros are allowed.
AMOUNT = r"^(-?)0*([0-9]{1,14})(?:(\.[0-9]{1,4})0*)?\z"
# Both written forms of an order time; each is in UTC.
ORDER_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)\z"

MAY_BE_MISSING = ("ad_id", "order_timestamp")


def amount(text: Column) -> Column:
    """A price as an exact decimal, null if it is none or does not fit."""
    return F.when(text.rlike(AMOUNT), F.regexp_replace(text, AMOUNT, "$1$2$3").try_cast("decimal(18,4)"))


def order_time(text: Column) -> Column:
    """A UTC order time as an instant, whatever the session's time zone; null if it is no real time."""
    utc = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("Z"))
    return F.when(text.rlike(ORDER_TIME), utc.try_cast("timestamp"))


READERS = {
    "quantity": lambda text: F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int")),
    "regular_product_price": amount,
    "total_price_with_discount": amount,
    "order_timestamp": order_time,
}


def read_orders(lines: DataFrame) -> DataFrame:
    """Every order line but headers with its typed columns and ``reason``.

    ``reason`` is null for a readable row. Otherwise it names the first column
    that is missing or unreadable. Only an ad and a time may be missing.
    """
    # Exploding the one array of fields keeps filters on ``reason`` from being moved below the split and repeating it.
    split = lines.where(F.col("line") != ORDER_HEADER).select(
        "file", "line_no", F.explode(F.array(F.split("line", ",", -1))).alias("fields")
    )
    texts = split.select(
        "file", "line_no", *[F.nullif(F.trim(F.get("fields", i)), F.lit("")).alias(f"_{c}") for i, c in enumerate(ORDER_COLUMNS)]
    )
    typed = texts.select("*", *[READERS.get(c, lambda text: text)(F.col(f"_{c}")).alias(c) for c in ORDER_COLUMNS])
    problems = []
    for c in ORDER_COLUMNS:
        if c not in MAY_BE_MISSING:
            problems.append(F.when(F.col(f"_{c}").isNull(), F.lit(f"missing {c}")))
        if c in READERS:
            problems.append(F.when(F.col(f"_{c}").isNotNull() & F.col(c).isNull(), F.lit(f"unreadable {c}")))
    return typed.select("file", "line_no", *ORDER_COLUMNS, F.coalesce(*problems).alias("reason"))


def order_table(lines: DataFrame) -> DataFrame:
    """The readable order rows of all files, each combination of values once."""
    return read_orders(lines).where(F.col("reason").isNull()).select(*ORDER_COLUMNS).distinct()
