from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from rows import SCHEMA, documents

from sparklots.llm import mixing
from sparklots.llm.mixing import mix_sources, period_shares, period_slots


@pytest.mark.parametrize("weights", [[1], [5, 1], [3, 3, 3], [0.5, 0.2, 0.17, 0.13], list(range(1, 40))])
def test_no_source_is_ever_a_block_away_from_its_share(weights):
    shares = period_shares(weights, 512)
    assert sum(shares) == 512
    slots = period_slots(shares)
    owner = {slot: source for source, own in enumerate(slots) for slot in own}
    done = Counter()
    for slot in range(512):
        done[owner[slot]] += 1
        assert all(abs(done[s] - (slot + 1) * share / 512) < 1 for s, share in enumerate(shares))


def test_mix_has_every_document_and_the_target_weights(spark):
    rows = [(i, "x", "en", "small" if i < 200 else None if i < 600 else "large", 1) for i in range(5000)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("slot", F.lit(7))
    weights = {"small": 0.25, None: 0.25, "large": 0.5}
    mixed = mix_sources(table, size=F.lit(1), weights=weights, block_size=10).collect()
    assert {r.doc_id for r in mixed} == set(range(5000))
    copies = Counter((r.doc_id, r.epoch) for r in mixed)
    assert max(copies.values()) == 1
    blocks = defaultdict(set)
    for row in mixed:
        blocks[row.slot].add(row.source)
    assert all(len(sources) == 1 for sources in blocks.values())
    assert set(blocks) == set(range(len(blocks)))
    done = Counter()
    for slot in range(len(blocks)):
        done[next(iter(blocks[slot]))] += 1
        assert all(abs(done[s] - (slot + 1) * w) < 1.1 for s, w in weights.items())


@pytest.mark.parametrize("small", [7, 64, 150])
def test_repeated_source_that_fills_no_whole_block_has_its_weight_everywhere(spark, small):
    rows = [(i, "x", "en", "small" if i < small else "large", 1) for i in range(6000)]
    table = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(table, size=F.lit(1), weights={"small": 0.5, "large": 0.5}, block_size=100)
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} == set(range(6000))
    done = Counter()
    for row in mixed.groupBy("slot", "source").count().orderBy("slot").collect():
        done[row.source] += row["count"]
        assert abs(done["small"] - done["large"]) <= 100
    assert done["small"] == done["large"] == 6000 - small


def test_weight_below_one_slot_in_a_period_is_kept(spark):
    rows = [(i, "x", "en", "tiny" if i < 2 else "large", 1) for i in range(50_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(table, size=F.lit(1), weights={"tiny": 1e-9, "large": 1}, block_size=1)
    assert mixed.count() == 50_000


@pytest.mark.parametrize("weights", [None, {"s1": 3, None: 2, "s2": 1}])
def test_more_sources_than_one_schedule_holds(spark, monkeypatch, weights):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 20)
    monkeypatch.setattr(mixing, "GROUP_SOURCES", 8)
    names = [None, *(f"s{i}" for i in range(1, 40))]
    rows = [(i, "x", "en", names[min(i % 97, i % 40)], 1) for i in range(8000)]
    table = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(table, size=F.lit(1), weights=weights, block_size=10)
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} == set(range(8000))
    blocks = mixed.groupBy("slot", "source").count().orderBy("slot").collect()
    assert len({b.slot for b in blocks}) == len(blocks)
    sizes = Counter(row[3] for row in rows)
    wanted = {s: weights.get(s, 1) if weights else n**0.7 for s, n in sizes.items()}
    total, done, all_done = sum(wanted.values()), Counter(), 0
    for block in blocks:
        done[block.source] += block["count"]
        all_done += block["count"]
        assert all(abs(done[s] - all_done * w / total) < 25 for s, w in wanted.items())


def test_takes_odd_rows_and_empty_tables(spark):
    table = spark.createDataFrame(documents() + documents()[:5], SCHEMA)
    mixed = mix_sources(table, block_size=500)
    assert mixed.where("epoch = 0").count() == table.count()
    assert mix_sources(table.limit(0)).count() == 0
