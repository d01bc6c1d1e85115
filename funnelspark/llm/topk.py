"""Exact search for the rows with the largest inner product, with a KD-tree for each shard of the rows."""

from __future__ import annotations

from heapq import heappop, heappush
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from funnelspark.llm.common import written

LEAF_ROWS = 256
LEAST = -2 ** 63  # as a floor: none


def tree_of(rows: np.ndarray) -> dict[str, np.ndarray]:
    """KD-tree by median splits on the widest dimension.

    `order` lists the rows so that each node holds those from `start` to `stop`. The boxes from `low` to `high` just hold
    a node's rows. Its children are node number `child` and the next, or none where that is 0.
    """
    order, spans, child, low, high = np.arange(len(rows)), [(0, len(rows))], [], [], []
    for start, stop in spans:  # children are appended as their parent is visited
        own = rows[order[start:stop]]
        low.append(own.min(axis=0))
        high.append(own.max(axis=0))
        if stop - start <= LEAF_ROWS or not rows.shape[1]:  # vectors without components cannot be split
            child.append(0)
            continue
        middle = (stop - start) // 2  # equal rows are split all the same
        halves = np.argpartition(own[:, int(np.argmax(high[-1] - low[-1]))], middle)
        order[start:stop] = order[start:stop][halves]
        child.append(len(spans))
        spans += [(start, start + middle), (start + middle, stop)]
    start, stop = np.array(spans).T
    return {"order": order, "start": start, "stop": stop, "child": np.array(child), "low": np.stack(low),
            "high": np.stack(high)}


def packed(**arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers as bytes, each in the shortest type that holds its values."""
    out = BytesIO()
    np.savez(out, **{name: a.astype(np.min_scalar_type(min(int(a.min(initial=0)), -1 - int(a.max(initial=0)))))
                     for name, a in arrays.items()})
    return out.getvalue()


def unpacked(data: bytes) -> dict[str, np.ndarray]:
    return {name: a.astype(np.int64) for name, a in np.load(BytesIO(data)).items()}


def multipliable(rows: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as floating point where their products are exact in it, which is many times as fast; else as Python ints."""
    largest = np.prod([np.abs(a.astype(np.float64)).max(initial=0) for a in (rows, queries)]) * rows.shape[-1]
    kind = np.float64 if largest < 2 ** 52 else object
    return rows.astype(kind), queries.astype(kind)


def search(tree: dict[str, np.ndarray], queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int):
    """Yield (ids, scores) of each query's `k` best rows of a tree, best first; none below the query's floor.

    Nodes are visited by the highest score that their box allows. The search ends when that is below the k-th best
    score so far, which starts at the floor.
    """
    ids, child = tree["ids"], tree["child"].tolist()
    rows, queries = multipliable(tree["rows"], queries)
    low, high = tree["low"].astype(rows.dtype), tree["high"].astype(rows.dtype)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    leaves = {at: (ids[start:stop], rows[start:stop])
              for at, (start, stop) in enumerate(zip(tree["start"], tree["stop"])) if not child[at]}
    for query, own, floor, bound in zip(queries, query_ids, floors.tolist(), bounds):
        floor = -np.inf if floor == LEAST else floor
        best_ids, best = np.empty(0, ids.dtype), np.empty(0, bound.dtype)
        heap = [(-bound[0], 0)]
        while heap and -heap[0][0] >= floor:
            at = heappop(heap)[1]
            if at not in leaves:
                for node in (child[at], child[at] + 1):
                    heappush(heap, (-bound[node], node))
                continue
            leaf_ids, leaf = leaves[at]
            scores = leaf @ query
            good = np.flatnonzero((scores >= floor) & (leaf_ids != own))
            if not len(good):
                continue
            best_ids, best = np.concatenate([best_ids, leaf_ids[good]]), np.concatenate([best, scores[good]])
            if len(best) >= k:
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
                floor = max(floor, best[-1]) if len(best) == k else floor
        order = np.lexsort((best_ids, -best))[:k]
        yield best_ids[order], best[order]


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component x; null for a vector that is null or holds null or non-finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_products(rows: DataFrame, queries: DataFrame, k: int, shard_rows: int = 16_384,
                 block_rows: int = 16_384) -> DataFrame:
    """(query_id, rank, id, score): for each query the `k` rows with the highest inner product, best first.

    Both tables have columns id (long) and vector (array<long>). A query's own id is left out; ties go to the smaller
    id; a query with fewer than `k` candidates gets all of them. Rows are dealt by a hash of their id into shards, whose
    trees are built and stored once, and queries into blocks. Every block meets every shard in a task of its own, both
    packed into about a byte per small component, so a row travels once per block and a query once per shard. Each block
    searches one shard first; the k-th scores found there are the floors for all others.

    Vectors of different length are not compared, and empty ones score 0 with each other; null ids or vectors take no
    part. Scores beyond 64 bits are cut to that range. Repeated rows count once each; repeated queries are asked once, and
    a query id with several vectors gets a list for each. An empty table gives an empty result.
    """
    rows, queries = (t.where("id is not null and vector is not null").select("id", "vector") for t in (rows, queries))
    shards, blocks = 1 + rows.count() // shard_rows, 1 + queries.count() // block_rows

    def plant(own: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(own["vector"]).astype(np.int64)
        tree = tree_of(vectors)
        order = tree.pop("order")
        tree = packed(ids=own["id"].to_numpy()[order], rows=vectors[order], **tree)
        return own[["shard", "length"]].head(1).assign(tree=tree)

    def bundle(own: pd.DataFrame) -> pd.DataFrame:
        asked = packed(ids=own["id"].to_numpy(), nth=own["nth"].to_numpy(), floors=own["floor"].to_numpy(),
                       vectors=np.stack(own["vector"]).astype(np.int64))
        return own[["block", "length"]].head(1).assign(asked=asked)

    def meet(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(block):
            asked = unpacked(block["asked"].iloc[0])
            found = search(unpacked(shard["tree"].iloc[0]), asked["vectors"], asked["ids"], asked["floors"], k)
            out = [(query, nth, i, min(max(int(score), LEAST), -1 - LEAST))
                   for query, nth, (ids, scores) in zip(asked["ids"], asked["nth"], found) for i, score in zip(ids, scores)]
        return pd.DataFrame(out, columns=["query_id", "nth", "id", "score"])

    dealt = rows.withColumns({"length": F.size("vector"), "shard": F.pmod(F.xxhash64("id"), F.lit(shards))})
    trees = written(dealt.groupBy("shard", "length").applyInPandas(
        plant, "shard long, length int, tree binary"), "trees")
    asked = (queries.groupBy("id").agg(F.array_sort(F.collect_set("vector")).alias("vectors"))
             .select("id", F.posexplode("vectors").alias("nth", "vector"))
             .withColumns({"length": F.size("vector"), "block": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))}))

    def run(asked: DataFrame, pairs: Column) -> DataFrame:
        bundles = asked.groupBy("block", "length").applyInPandas(bundle, "block long, length int, asked binary")
        sides = (trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))),
                 bundles.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))))
        left, right = (side.where(pairs).groupBy("shard", "block", "length") for side in sides)
        return left.cogroup(right).applyInPandas(meet, "query_id long, nth int, id long, score long")

    first = F.col("shard") == F.pmod("block", F.lit(shards))
    found = written(run(asked.withColumn("floor", F.lit(LEAST)), first), "search")
    if shards > 1:
        floors = (found.groupBy(F.col("query_id").alias("id"), "nth")
                  .agg(F.when(F.count("*") >= k, F.min("score")).alias("floor")))
        later = asked.join(floors, ["id", "nth"], "left").withColumn("floor", F.coalesce("floor", F.lit(LEAST)))
        found = found.union(run(later, ~first))
    order = Window.partitionBy("query_id", "nth").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
