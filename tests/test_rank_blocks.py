"""What blocks of link lists send each other, on made-up lists."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.operators.rank_blocks import damped, rank_blocks
from linkrank.session import ensure_checkpoint_dir


def test_a_step_moves_eight_bytes_for_a_block_and_page(spark):
    """However often a block links to a page, and however long the page's id is."""
    ensure_checkpoint_dir(spark)
    rows = [(10**12 + i, [10**12 + j for j in range(50)] * 3, 1 / 150) for i in range(200)]
    blocks = rank_blocks(spark.createDataFrame(rows, "src bigint, dsts array<bigint>, w double"), 30_000, 100_000)
    sums = blocks.first_sums(spark.createDataFrame([(row[0], 1.0) for row in rows], "id bigint, rank double"))
    for _ in range(2):
        assert sums.agg(F.sum(F.length("data"))).first()[0] <= 8 * blocks.blocks * 50
        assert {r.part for r in sums.select("part").distinct().collect()} == {"sums"}
        sums = blocks.next_sums(sums, damped(1.0))
    blocks.release()


def test_a_page_in_every_block_is_reported_once(spark):
    """Nothing links to page 7, and its few lists need not lie in its own block."""
    ensure_checkpoint_dir(spark)
    lists = [(7, [1, 2, 3], 0.25), (7, [4], 0.25), (1, [2, 5], 0.5), (5, [5, 1], 0.5)]
    blocks = rank_blocks(spark.createDataFrame(lists, "src bigint, dsts array<bigint>, w double"), 8, 2)
    assert blocks.busy == [7]
    weights = np.zeros((8, 8))
    for src, dsts, w in lists:
        for dst in dsts:
            weights[dst, src] += w
    values, step = np.ones(8), damped(0.5, 1.0)
    sums = blocks.first_sums(spark.range(1, 8).select("id", F.lit(1.0).alias("rank")))
    for _ in range(2):
        values = 0.5 * weights @ values + 1.0
        found = blocks.values(sums, step, ["rank"]).collect()
        assert sorted(r.id for r in found) == [1, 2, 3, 4, 5, 7]
        assert {r.id: r["rank"] for r in found} == pytest.approx({i: values[i] for i in (1, 2, 3, 4, 5, 7)})
        sums = blocks.next_sums(sums, step)
    blocks.release()
