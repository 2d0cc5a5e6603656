"""Mart views, CSV files and raw-value checks on small rows made up for the tests."""

import datetime as dt
import tempfile

import golden
from tallyhouse.functions import expressions as X
from tallyhouse.operators.quality import check_column_types, check_foreign_keys
from tallyhouse.sources.files import read_csv_text, write_csv


def test_csv_keeps_blanks(spark):
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(spark.createDataFrame([(" Home ", 'a "b", c'), (None, "x\ny")], "p string, q string"), folder)
    assert sorted(map(tuple, read_csv_text(spark, folder).collect())) == [("", "x\ny"), (" Home ", 'a "b", c')]


def test_a_line_break_after_a_number_is_an_error(spark):
    row = spark.createDataFrame([("12.50\n", "3\n", "12.50", "3")], "a string, b string, c string, d string")
    assert tuple(row.select(X.valid_money("a"), X.valid_quantity("b"), X.valid_money("c"), X.valid_quantity("d")).first()) == (
        False, False, True, True)


def test_only_an_empty_sales_value_is_excused(spark):
    line = list(golden.order_rows()[0])
    line[9] = line[10] = line[11] = line[12] = ""
    feeds = golden.feeds(spark, orders=[tuple(line)])
    found = {r.column_name: r.not_numeric for r in check_column_types(feeds.order_feed, feeds.customer_feed).collect()}
    assert (found["sales"], found["quantity"], found["discount"], found["profit"]) == (0, 1, 1, 1)
