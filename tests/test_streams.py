"""Streams stopped and restarted from their checkpoint give the result of one uninterrupted run."""

from pyspark.sql import functions as F

from tankline.operators.merge import newest_of_both
from tankline.plans.ticket_load import quarantine_rows
from tankline.session import scratch_path
from tankline.streaming import jobs as S

from .conftest import rows_of_spark
from .test_replay import _feed


def _deliver(feed, landing, days):
    feed.where(F.col("day").isin(days)).write.mode("append").partitionBy("year", "month", "day").parquet(landing)


def test_quarantine_restart_writes_each_row_once(spark):
    feed = _feed(spark)
    landing, out, ckpt = (scratch_path(spark, n) for n in ("q_landing", "q_out", "q_ckpt"))
    _deliver(feed, landing, [1, 2])
    S.stream_quarantine(spark, S.feed_stream(spark, landing, 1), out, ckpt)
    _deliver(feed, landing, [3, 4, 5])
    S.stream_quarantine(spark, S.feed_stream(spark, landing, 1), out, ckpt)
    load, quarantined = S.read_quarantine_outputs(spark, out)
    got = load.unionByName(quarantined).drop("batch_id")
    want = quarantine_rows(feed)
    cols = ["ticket_id", "transaction_id", "updated_at", "is_valid", "rejection_reasons"]
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_the_newest_row_of_table_and_batch_wins(spark):
    def table(*rows):
        return spark.createDataFrame(list(rows), "k string, at string, v string").selectExpr("k", "timestamp(at) at", "v")

    old = table(("a", "2024-01-05", "newer"), ("b", "2024-01-01", "tie"), ("c", None, "no time"), (None, "2024-01-01", "null key"),
                ("twice", "2024-01-01", "1"), ("twice", "2024-01-02", "2"), ("alone", "2024-01-01", "x"), ("alone", "2024-01-01", "x"))
    new = table(("a", "2024-01-04", "late"), ("b", "2024-01-01", "new"), ("c", "2024-01-01", "new"), (None, "2024-01-02", "new"),
                ("twice", "2024-01-01", "late"), ("added", None, "new"))
    got = sorted((str(r["k"]), r["v"]) for r in newest_of_both(old, new, ["k"], "at").collect())
    assert got == [("None", "new"), ("a", "newer"), ("added", "new"), ("alone", "x"), ("alone", "x"), ("b", "new"),
                   ("c", "new"), ("twice", "2")]
