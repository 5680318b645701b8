"""Results that must not depend on time zones, shuffle reuse, or how a stream is cut."""

import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tankline.operators import merge as M
from tankline.operators.profile import distinct_profile
from tankline.operators.quantiles import exact_quantiles
from tankline.plans import read_table
from tankline.plans.ticket_load import ticket_quarantine
from tankline.session import scratch_path
from tankline.streaming import jobs as S


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_mark_is_the_same_instant_in_every_driver_time_zone(spark, zone):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = zone
        time.tzset()
        rows = spark.sql("select timestamp_micros(1718000000123456L + 3600000000L * id) t, id from range(5)")
        mark = M.high_water_mark(rows.where("id < 3"), "t")
        later = M.changes_since(rows, "t", mark, datetime(2025, 1, 1, tzinfo=timezone.utc))
        assert [r["id"] for r in later.orderBy("id").collect()] == [3, 4]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_instants_that_share_a_local_time_are_distinct(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 05:30 and 06:30 UTC on 3 November 2024 are both 01:30 in New York
        rows = spark.sql("select timestamp_micros(t) t from values (1730611800000000L), (1730615400000000L) v(t)")
        assert distinct_profile(rows).first()["distinct_count"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_exact_quantiles_without_exchange_reuse(spark):
    values = spark.range(20000).select(F.lit("x").alias("column_name"), F.pmod(F.xxhash64("id"), 9973).alias("value"))
    want = sorted(r["value"] for r in values.collect())
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r["p"]: r["quantile"] for r in exact_quantiles(values, [0.25, 0.75]).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == {0.25: want[4999], 0.75: want[14999]}


def test_first_deliveries_pass_however_late_and_however_the_stream_is_cut(spark, sf):
    feed = read_table(spark, sf, "ticket_feed").where("year = 2024 and month = 3 and day <= 9")
    landing = scratch_path(spark, "landing")
    feed.repartition("day").write.partitionBy("year", "month", "day").parquet(landing)
    want = {tuple(r) for r in feed.drop("year", "month", "day").collect()}
    for files in (1, 4):
        out, checkpoint = scratch_path(spark, "dedup"), scratch_path(spark, "dedup-checkpoint")
        for _ in range(2):  # the second start finds nothing new
            S.stream_redelivery_dedup(S.feed_stream(spark, landing, files), out, checkpoint)
        got = spark.read.parquet(out).drop("year", "month", "day", "row_hash", "seen_until", "batch_id").collect()
        assert {tuple(r) for r in got} == want


def test_quarantine_rows_stay_where_they_are(spark, sf):
    out = ticket_quarantine(spark, sf)
    files = out.select(F.input_file_name().alias("f")).distinct().count()
    assert files > 2  # more than one task wrote, not one per verdict
