"""The feed archive on rows made up for the test."""

import datetime as dt
import tempfile

import golden
from tallyhouse.sources import archive


def test_a_stopped_archive_goes_on_without_repeats(spark):
    feed = spark.createDataFrame(golden.order_rows("20230227") + golden.order_rows("20230301", golden.ORDERS[:2]), golden.ORDER_SCHEMA)
    feed = feed.unionByName(feed.where("line_no = 1"))
    root, days = tempfile.mkdtemp(prefix="archive-"), (dt.date(2023, 2, 26), dt.date(2023, 3, 1))
    archive.archive_feed(feed, root, "orders", *days, chunk_days=2, stop_after=1)
    # Lines of an append that stopped before it was recorded.
    feed.write.parquet(f"{root}/orders/attempt=stopped/batch_date=2023-03-01")
    for _ in range(2):
        archive.archive_feed(feed, root, "orders", *days)
    found = archive.append_report(spark, root).orderBy("batch_date").collect()
    assert [(r.batch_date.day, r.appended, r.archive_rows) for r in found] == [(26, 0, 0), (27, 6, 6), (28, 0, 6), (1, 3, 9)]
    kept = archive.archived_lines(spark, root, "orders", feed.schema)
    assert sorted(map(str, kept.collect())) == sorted(map(str, feed.collect()))
