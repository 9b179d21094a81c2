"""Mixed orders keep every source within one block of its target weight."""

from __future__ import annotations

import random
from collections import Counter
from itertools import islice

import pytest

from geotide.llm.mixing import mix_sources, schedule


def test_schedule_stays_within_one_block_of_exact_weights():
    rng = random.Random(4)
    third = [(1 / 3) ** 0.7] + [(2 / 57) ** 0.7] * 19
    for weights in ([1], [1, 1], [7, 2, 1], [0.5, 0.3, 0.1, 0.05, 0.05], [rng.random() for _ in range(25)], third, [1, 1e-4]):
        targets = {f"s{i}": w / sum(weights) for i, w in enumerate(weights)}
        had, steps = Counter(), 20_000
        for t, (source, slot) in enumerate(islice(schedule(targets, dict.fromkeys(targets, steps)), steps), 1):
            had[source] += 1
            assert slot == t - 1
            assert all(abs(had[s] - w * t) < 1 for s, w in targets.items())
        assert t == steps


@pytest.mark.parametrize("block", [1, 7])
def test_mixes_all_rows(spark, block):
    sizes = {"big": 900, "small": 200, None: 90, "odd one": 1}
    rows = [(i, s, "x") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string").repartition(6)
    weights = {"big": 5, "small": 3, None: 1.5, "odd one": 0.5}
    mixed = mix_sources(docs, weights, block=block).orderBy("slot", "place").collect()
    assert sorted(r.doc_id for r in mixed) == [r[0] for r in rows]
    had, left = Counter(), Counter(sizes)
    for t, row in enumerate(mixed, 1):
        had[row.source] += 1
        left[row.source] -= 1
        if left[row.source] == 0:
            break
        assert all(abs(had[s] - w / 10 * t) < 2 * block for s, w in weights.items())
    assert t > block


def test_more_sources_than_any_cycle(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('site', if(id < 6000, 0, id % 1500)) as source")
    weights = {f"site{i}": 1 + 3000 * (i == 0) for i in range(1500)}
    mixed = mix_sources(docs, weights).orderBy("slot").collect()
    assert len({r.doc_id for r in mixed}) == len({r.slot for r in mixed}) == 9000
    large = 0
    for t, row in enumerate(mixed[:1400], 1):
        large += row.source == "site0"
        assert abs(large - 3001 / 4500 * t) < 1


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, source string").selectExpr("*", "'x' AS slots", "0 AS run")
    assert mix_sources(docs, {"a": 1}).count() == 3
    assert mix_sources(docs.limit(0), {"a": 1}).count() == 0
    with pytest.raises(Exception, match="no weight for source a"):
        mix_sources(docs, {"b": 1}).collect()
    with pytest.raises(ValueError, match="positive"):
        next(schedule({"a": 0}, {"a": 1}))
