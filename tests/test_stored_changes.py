"""Link list history, and summaries of bounded size, on small inputs."""

import datetime

from pyspark.sql import functions as F
from linkrank.operators.sketches import heavy_destinations

CHANGES = "change_id bigint, src_id bigint, op string, dsts array<bigint>, changed_at timestamp"


def _at(day, hour=0):
    return datetime.datetime(2024, 1, day, hour)


def test_heavy_destinations(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") % 100 == 0, 1).when(F.col("id") % 500 == 1, 2).otherwise(F.col("id") + 10).alias("dst_id"))
    got = {r.dst_id: r.records for r in heavy_destinations(rows).collect()}
    assert set(got) == {1, 2} and abs(got[1] - 1000) <= 10 and abs(got[2] - 200) <= 10
    assert heavy_destinations(rows.limit(0)).count() == 0
