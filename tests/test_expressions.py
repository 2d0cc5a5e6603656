import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions import expressions as X


def test_date_key_lenient_vectors(spark):
    rows = [("2023-06-15",), ("2021-01-01",), ("2023-12-31",), ("not-a-date",), (None,), ("2022-3-7",),
            ("2022-02-30",), ("2022-03-07x",), ("22-03-07",), ("2022-003-07",)]
    got = spark.createDataFrame(rows, "t string").select("t", X.date_key_lenient("t").alias("k")).collect()
    assert {r.t: r.k for r in got} == {
        "2023-06-15": 20230615, "2021-01-01": 20210101, "2023-12-31": 20231231, "not-a-date": None, None: None,
        "2022-3-7": 20220307, "2022-02-30": None, "2022-03-07x": None, "22-03-07": None, "2022-003-07": None}


def test_calendar_attributes(spark):
    days = [dt.date(2023, 6, 17), dt.date(2023, 6, 18), dt.date(2023, 6, 19), dt.date(2021, 1, 1),
            dt.date(2023, 1, 15), dt.date(2023, 3, 1), dt.date(2023, 4, 1), dt.date(2023, 12, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(*X.calendar_columns("d"))
    by = {r.full_date: r for r in df.collect()}
    assert [by[d].is_weekend for d in days[:3]] == [True, True, False]
    assert by[dt.date(2023, 6, 19)].day_of_week == 0 and by[dt.date(2023, 6, 19)].day_name == "Monday"
    assert by[dt.date(2023, 6, 18)].day_of_week == 6
    assert (by[dt.date(2021, 1, 1)].week, by[dt.date(2021, 1, 1)].year) == (53, 2021)
    assert [by[d].quarter for d in days[4:]] == [1, 1, 2, 4]
    assert by[dt.date(2023, 1, 15)].month_name == "January" and by[dt.date(2023, 1, 15)].date_key == 20230115


def test_iso_year_and_week_start(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 12, 30),)], "d date")
    got = df.select(X.iso_year("d").alias("y"), X.week_start("d").alias("w")).collect()
    assert (got[0].y, got[0].w) == (2020, dt.date(2020, 12, 28))
    assert (got[1].y, got[1].w) == (2025, dt.date(2024, 12, 30))


def test_ratio_and_mean_discount(spark):
    df = spark.createDataFrame([(Decimal("40.00"), Decimal("200.00")), (Decimal("1.00"), Decimal("0.00")),
                                (Decimal("-15.00"), Decimal("150.00")), (Decimal("50.00"), Decimal("300.00"))],
                               "p decimal(22,2), s decimal(22,2)")
    got = [r[0] for r in df.select(X.ratio_pct("p", "s")).collect()]
    assert got == [Decimal("20.00"), None, Decimal("-10.00"), Decimal("16.67")]
    # One discount of 0.01 among 201 facts: the mean rounds to 0.0000, which avg() would not give.
    disc = spark.createDataFrame([(Decimal("0.01"),)] + [(Decimal("0.00"),)] * 200, "d decimal(5,2)")
    m = disc.agg(X.mean_discount(F.sum("d"), F.count(F.lit(1)))).first()[0]
    assert m == Decimal("0.0000")


def test_number_rules(spark):
    rows = [("12", "1204.50", "0.1"), ("1.5", "1,204.50", "0.10"), ("+3", "", "1.00"), ("-2", "-12.3", "0.0"),
            ("99999999999", "12345678901", "1234")]
    df = spark.createDataFrame(rows, "q string, s string, d string")
    got = df.select(X.valid_quantity("q"), X.valid_money("s"), X.valid_discount("d")).collect()
    assert [tuple(r) for r in got] == [(True, True, True), (False, False, True), (True, False, True),
                                       (True, True, True), (False, False, False)]


def test_batch_date_and_load_time(spark):
    df = spark.createDataFrame([("orders_20220314_s007.csv",), ("customers_20211231_s000.csv",)], "f string")
    got = df.select(X.batch_date("f").alias("b"), X.load_timestamp(X.batch_date("f")).alias("t")).collect()
    assert got[0].b == dt.date(2022, 3, 14) and got[0].t == dt.datetime(2022, 3, 15, 2, 0)
    assert got[1].t == dt.datetime(2022, 1, 1, 2, 0)


def test_accepted_numbers(spark):
    money = {"12.50": True, "12.5": True, "+7": True, "-0.10": True, "007.10": True, " 12.50": False, "12.505": False, "1e2": False,
             "12.": False, "12345678901": False, "": False, "1234567890.12": True}
    whole = {"5": True, "+5": True, "-5": True, "05": True, " 5": False, "5.0": False, "2147483648": False, "": False}
    for texts, rule in ((money, X.valid_money), (whole, X.valid_quantity)):
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", rule("t").alias("ok")).collect()
        assert {r.t: r.ok for r in rows} == texts
