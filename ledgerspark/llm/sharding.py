"""Place rows on shards by descending a weighted tree of regions, racks and shards.

At every level the row's key draws one number per child, ``-ln(u) / weight``
with ``u`` hashed from the child's path and the key, and goes to the smallest.
A child's draw depends on its own path and weight alone. So when weights
change, rows move only into or out of the subtrees whose weights changed, and
a shard added as a subtree of its own takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.ids import dense_index

Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

RACKS_PER_REGION = 2
SHARDS_PER_RACK = 2


def even_tree(shards: int) -> dict[str, dict[str, dict[int, float]]]:
    """Shards of weight 1, two to a rack and two racks to a region, numbered from 0."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        region = rack // RACKS_PER_REGION
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_own_region(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """The tree with one more shard in a region of its own, so that no other shard gains rows."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _children(tree: Tree) -> dict[str, list[tuple[str, float]]]:
    """For each inner node's path, its children's paths and weights (the sums of their shards)."""
    nodes: dict[str, list[tuple[str, float]]] = {"": []}
    for region, racks in tree.items():
        nodes[""].append((region, sum(sum(shards.values()) for shards in racks.values())))
        nodes[region] = [(f"{region}/{rack}", sum(shards.values())) for rack, shards in racks.items()]
        for rack, shards in racks.items():
            nodes[f"{region}/{rack}"] = [(f"{region}/{rack}/{s}", w) for s, w in shards.items()]
    return nodes


def shard_of(key: Column, tree: Tree, seed: int = 0) -> Column:
    """The shard of each key. A null key is a key like any other. Weights must be above 0."""
    nodes = _children(tree)
    if not nodes[""] or any(w <= 0 for children in nodes.values() for _, w in children):
        raise ValueError("a tree needs at least one shard, and every weight must be above 0")
    children = F.create_map(*[
        item for path, below in nodes.items() for item in (
            F.lit(path), F.array(*[F.struct(F.lit(p).alias("path"), F.lit(float(w)).alias("weight"))
                                   for p, w in below]))])

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), child["path"], key), 12)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["path"].alias("path"))

    path: Column = F.lit("")
    for _ in ("region", "rack", "shard"):
        path = F.array_min(F.transform(F.element_at(children, path), draw))["path"]
    return F.substring_index(path, "/", -1).cast("int")


def assign_shards(docs: DataFrame, tree: Tree, key: str = "doc_id", out: str = "shard",
                  seed: int = 0) -> DataFrame:
    """All rows and columns of ``docs`` with their shard in column ``out``.

    An existing column named ``out`` is replaced. Rows with equal keys, nulls
    included, share a shard; an empty table gives an empty table.
    """
    return docs.withColumn(out, shard_of(F.col(key), tree, seed))


def shard_slots(rows: DataFrame, order: list[str], shard: str = "shard", out: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in ``order``.

    The rows are numbered over all shards at once in range partitions, so a
    large shard is spread over many tasks; its first number is then taken off.
    """
    numbered = dense_index(rows, [shard, *order], out="_row")
    first = numbered.groupBy(shard).agg(F.min("_row").alias("_first"))
    same = numbered[shard].eqNullSafe(first[shard])
    # One row per shard of the tree, so the broadcast side is as small as the tree.
    return (numbered.join(F.broadcast(first), same).drop(first[shard])
            .withColumn(out, F.col("_row") - F.col("_first")).drop("_row", "_first"))
