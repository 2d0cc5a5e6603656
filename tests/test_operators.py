from pyspark.sql import functions as F

from tallyhouse.operators.calendar import date_spine
from tallyhouse.operators.numbering import count_smaller, number_rows


def test_number_rows_is_the_same_for_any_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v"))
    wide = number_rows(df, ["k"], "pos", start=100, partitions=6).collect()
    narrow = number_rows(df, ["k"], "pos", start=100).collect()
    assert sorted((r.k, r.pos) for r in wide) == sorted((r.k, r.pos) for r in narrow)
    assert sorted(r.pos for r in wide) == list(range(101, 5101))
    assert all(r.pos == r.k + 101 for r in wide)


def test_number_rows_descending_order(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "id int, g int")
    got = number_rows(df, [F.col("g").desc(), F.col("id").asc()], "pos", partitions=4).collect()
    order = [r.id for r in sorted(got, key=lambda r: r.pos)]
    assert order == sorted(range(30), key=lambda i: (-(i % 3), i))


def test_count_smaller(spark):
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, x int")
    got = {r.id: r.s for r in count_smaller(df, "x", "s").collect()}
    for i, v in enumerate(vals):
        assert got[i] == (None if v is None else sum(1 for w in vals if w is not None and w < v))


def test_date_spine_merges_ranges(spark):
    import datetime as dt
    d = dt.date
    r = spark.createDataFrame([(d(2023, 1, 1), d(2023, 1, 7)), (d(2023, 1, 5), d(2023, 1, 9)),
                               (d(2023, 2, 1), d(2023, 2, 1)), (d(2023, 3, 5), d(2023, 3, 1)), (None, d(2023, 1, 1))],
                              "lo date, hi date")
    days = sorted(x.full_date for x in date_spine(r).collect())
    assert len(days) == 10 and days[0] == d(2023, 1, 1) and days[-1] == d(2023, 2, 1)
