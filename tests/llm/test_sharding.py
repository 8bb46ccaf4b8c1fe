from collections import defaultdict

from pyspark.sql import functions as F

from ledgerspark.llm import sharding


def placed(spark, tree, n=4000):
    return {r["k"]: r["s"] for r in spark.range(n).select(
        F.col("id").alias("k"), sharding.shard_of(F.col("id"), tree).alias("s")).collect()}


def test_new_region_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(8)
    before, after = placed(spark, tree), placed(spark, sharding.with_own_region(tree, 8))
    moved = [k for k in before if before[k] != after[k]]
    assert {after[k] for k in moved} == {8}
    assert 250 < len(moved) < 650  # a ninth of 4000 is 444


def test_weight_change_moves_rows_only_through_its_subtree(spark):
    tree = sharding.even_tree(8)
    before = placed(spark, tree)

    def moves(shards):
        changed = {**tree, "region0": {**tree["region0"], "rack1": shards}}
        return {(before[k], s) for k, s in placed(spark, changed).items() if s != before[k]}

    # The rack weighs as much as before, so rows move between its two shards alone.
    assert moves({2: 0.5, 3: 1.5}) == {(2, 3)}
    # Rack and region weigh more: rows enter the region, and inside it the rack.
    assert all(old >= 4 and new < 4 or new in (2, 3) for old, new in moves({2: 1.0, 3: 3.0}))


def test_shares_follow_weights(spark):
    counts = defaultdict(int)
    for shard in placed(spark, {"a": {"r": {0: 3.0, 1: 1.0}}, "b": {"r": {2: 4.0}}}, 8000).values():
        counts[shard] += 1
    assert abs(counts[0] - 3000) < 250 and abs(counts[1] - 1000) < 200 and abs(counts[2] - 4000) < 250


def test_odd_rows_and_slots(spark):
    rows = [(None, "x"), (None, None), (1, ""), (1, ""), (2, "y" * 100_000), (3, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, path string")
    out = sharding.assign_shards(docs, sharding.even_tree(3))
    assert out.count() == 6 and out.columns == ["doc_id", "path", "shard"]
    slots = defaultdict(list)
    for r in sharding.shard_slots(out, ["doc_id"]).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == 6
    empty = sharding.shard_slots(out.where("false"), ["doc_id"])
    assert empty.count() == 0 and "slot" in empty.columns
