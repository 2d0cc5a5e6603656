"""Row rules of a strict load, shared by staging, quarantines, checks and the load itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import expressions as X
from tallyhouse.schemas import CUSTOMER_LIMITS, CUSTOMER_TEXT_COLUMNS, ORDER_LIMITS, ORDER_TEXT_COLUMNS


def _batch_date(feed: DataFrame) -> Column:
    """The feed's own batch_date, or the one in its file names."""
    return F.col("batch_date") if "batch_date" in feed.columns else X.batch_date("source_file").alias("batch_date")


def order_lines(order_feed: DataFrame) -> DataFrame:
    """Order lines with NULL text read as '', plus their batch date; nothing trimmed or folded."""
    return order_feed.select(
        *[X.text(c).alias(c) for c in ORDER_TEXT_COLUMNS],
        "source_file", "line_no", "landed_at",
        _batch_date(order_feed),
    )


def customer_rows(customer_feed: DataFrame) -> DataFrame:
    """Customer rows with NULL text read as '', plus their batch date."""
    return customer_feed.select(
        *[X.text(c).alias(c) for c in CUSTOMER_TEXT_COLUMNS],
        "source_file", "line_no", "landed_at",
        _batch_date(customer_feed),
    )


def order_too_long(prefix: str = "") -> Column:
    """Any staging column of an order line over its character limit."""
    checks = [X.too_long(F.col(prefix + c), n) for c, n in ORDER_LIMITS.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def customer_too_long() -> Column:
    checks = [X.too_long(F.col(c), n) for c, n in CUSTOMER_LIMITS.items()]
    return checks[0] | checks[1] | checks[2]


def order_reason_codes() -> Column:
    """Sorted codes of the row rules an order line breaks (an empty array when it is valid).

    Expects text columns with NULL already read as ''.
    """
    ship = F.col("ship_date")
    codes = [
        F.when(~X.valid_quantity("quantity"), F.lit("bad_quantity")),
        F.when(~X.valid_money("sales"), F.lit("bad_sales")),
        F.when(~X.valid_money("profit"), F.lit("bad_profit")),
        F.when(~X.valid_discount("discount"), F.lit("bad_discount")),
        F.when(order_too_long(), F.lit("too_long")),
        F.when(X.lenient_date("order_date").isNull(), F.lit("bad_order_date")),
        F.when((ship != "") & X.lenient_date(ship).isNull(), F.lit("bad_ship_date")),
    ]
    return X.present_codes(*codes)


def order_bad_value() -> Column:
    """A number that does not parse or fit, or text over its limit: the staging rules."""
    return (~X.valid_quantity("quantity") | ~X.valid_money("sales") | ~X.valid_money("profit")
            | ~X.valid_discount("discount") | order_too_long())


def order_bad_date() -> Column:
    """An order date, or a non-empty ship date, that is not a real year-month-day date."""
    ship = F.col("ship_date")
    return X.lenient_date("order_date").isNull() | ((ship != "") & X.lenient_date(ship).isNull())


def typed_order_columns() -> list[Column]:
    """The measures of a line typed for the warehouse (valid only where the rules pass)."""
    return [
        F.col("sales").try_cast(X.MONEY).alias("sales"),
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("discount").try_cast(X.DISCOUNT).alias("discount"),
        F.col("profit").try_cast(X.MONEY).alias("profit"),
    ]
