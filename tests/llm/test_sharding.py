from collections import defaultdict

from pyspark.sql import functions as F

from sparklots.llm.sharding import assign_shards, jump_shard


def test_slots_have_no_gaps_and_growth_moves_rows_only_to_the_new_shard(spark):
    rows = spark.range(3000).withColumn("slot", F.lit("clash")).union(spark.range(5).select("id", F.lit("again")))
    found = assign_shards(rows, "id", 8).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 8)
    assert len(found) == 3005 and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = sum(row.grown_shard == 8 for row in found)
    assert 0.07 < moved / len(found) < 0.16


def test_any_number_of_shards_is_filled_evenly_and_grows_consistently(spark):
    sizes = [1, 2, 3, 50, 51, 700, 701]
    keys = spark.range(20_000).select(*(jump_shard(F.col("id"), n).alias(f"n{n}") for n in sizes))
    for row in keys.limit(3000).collect():
        assert all(0 <= row[f"n{n}"] < n for n in sizes)
        assert row.n51 in (row.n50, 50) and row.n701 in (row.n700, 700)
    counts = [r["count"] for r in keys.groupBy("n50").count().collect()]
    assert len(counts) == 50 and min(counts) > 300 and max(counts) < 500


def test_takes_null_keys_and_empty_tables(spark):
    nulls = spark.createDataFrame([(None,), (None,), (1,)], "id long")
    found = assign_shards(nulls, "id", 4).where("id is null").collect()
    assert len(found) == 2 and found[0].shard == found[1].shard
    assert assign_shards(nulls.limit(0), "id", 4).count() == 0
