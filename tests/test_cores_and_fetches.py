"""Link cores against plain peeling, and link lists at fetches against a plain search, on made-up rows."""

import datetime
import random
from pathlib import Path
from linkrank.operators.cores import link_cores


def peeled(lines):
    """Cores by taking off the page with the fewest neighbours again and again."""
    around = {}
    for src, dsts in lines:
        for page in (src, *dsts):
            around.setdefault(page, set())
        for dst in set(dsts) - {src}:
            around[src].add(dst)
            around[dst].add(src)
    core, depth = {}, 0
    while around:
        page = min(around, key=lambda p: len(around[p]))
        depth = max(depth, len(around[page]))
        core[page] = depth
        for other in around.pop(page):
            around[other].discard(page)
    return core


def test_cores_equal_peeling(spark):
    rng = random.Random(4)
    lines = [(rng.randrange(80), [rng.randrange(80) for _ in range(rng.randrange(6))]) for _ in range(90)]
    lines += [(i, [*range(200, 208), 0]) for i in range(200, 208)] + [(300, []), (301, [301])]
    found = link_cores(spark.createDataFrame(lines, "src bigint, dsts array<bigint>")).collect()
    assert {r.id: r.core for r in found} == peeled(lines)


def test_cores_of_many_steps_and_blocks_move_little(spark):
    # A long chain loses one page at each end a step, and its ends are in other blocks.
    lines = [(i, [i + 1]) for i in range(40)] + [(i, [100, 101, 102, 103]) for i in range(100, 104)] + [(-5, [100])]
    links = spark.createDataFrame(lines, "src bigint, dsts array<bigint>")
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(folder.glob("*"))
    found = link_cores(links, block_neighbours=3).collect()
    assert {r.id: r.core for r in found} == peeled(lines)
    assert len(set(folder.glob("*")) - before) < 12  # several steps are taken before anything is stored
