"""Exact top-k search by inner product with a KD-tree per shard.

The vectors are dealt into shards, and each shard becomes a tree: the widest
dimension is split at its median until a leaf is small, and every node keeps
the tight box around its vectors.  A box bounds the inner product of whatever
lies in it with a query, so a search opens the most promising box first and
stops when no box can beat the k-th result.  Every block of queries searches
one shard first; the k-th scores found there go along to all other shards,
which mostly have little left to open.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import read, stored

#: Vectors in a shard and queries in a block at most, on average; vectors in a leaf.
SHARD, BLOCK, LEAF = 16384, 1024, 128
TREE = "dims int, shard long, ids array<long>, vectors binary, starts array<int>, ends array<int>, low binary, high binary"
FOUND = "query_id long, vec_id long, score long"


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[int], list[int], np.ndarray, np.ndarray]:
    """The order of ``vectors`` in the leaves, and for each node its first and
    last place in that order and the corners of its box.  Node k has the
    children 2k + 1 and 2k + 2; a node that is not there is empty."""
    order, depth = np.arange(len(vectors)), max(0, int(np.ceil(np.log2(max(1, len(vectors)) / LEAF))))
    starts, ends, low, high = [0], [len(vectors)], [], []
    for node in range(2 ** (depth + 1) - 1):
        a, b = starts[node], ends[node]
        own = vectors[order[a:b]]
        low.append(own.min(axis=0) if b > a else np.zeros(vectors.shape[1]))
        high.append(own.max(axis=0) if b > a else np.zeros(vectors.shape[1]))
        if node < 2 ** depth - 1:
            half = (b - a) // 2
            if half:
                widest = int(np.argmax(high[node] - low[node]))
                order[a:b] = order[a:b][np.argpartition(own[:, widest], half)]
            starts += [a, a + half]
            ends += [a + half, b]
    return order, starts, ends, np.array(low), np.array(high)


def search_tree(tree: dict, query: np.ndarray, own_id: int, bounds: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
    """The ``k`` best (id, score) with a score of ``floor`` or more; equal scores go to smaller ids."""
    ids, scores, last = np.empty(0, np.int64), np.empty(0), len(bounds) // 2
    queue = [(-bounds[0], 0)]
    while queue and -queue[0][0] >= floor:
        _, node = heapq.heappop(queue)
        if node < last:
            for child in (2 * node + 1, 2 * node + 2):
                if tree["ends"][child] > tree["starts"][child]:
                    heapq.heappush(queue, (-bounds[child], child))
            continue
        here = slice(tree["starts"][node], tree["ends"][node])
        new = tree["vectors"][here] @ query
        good = (new >= floor) & (tree["ids"][here] != own_id)
        if good.any():
            ids, scores = np.append(ids, tree["ids"][here][good]), np.append(scores, new[good])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                floor = scores[-1]
    return list(zip(ids.tolist(), scores.astype(np.int64).tolist(), strict=True))


def _trees(rows: DataFrame, shards: int) -> DataFrame:
    def tree(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["vector"])
        order, starts, ends, low, high = build_tree(vectors)
        return pd.DataFrame({"dims": [vectors.shape[1]], "shard": group["shard"].iloc[:1], "ids": [group["vec_id"].to_numpy()[order]],
                             "vectors": [vectors[order].tobytes()], "starts": [starts], "ends": [ends],
                             "low": [low.tobytes()], "high": [high.tobytes()]})

    return (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("dims", "shard").applyInPandas(tree, TREE))


def _search(trees: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best of each shard for the queries sent to it (dims, shard, block,
    vec_id, vector, floor)."""

    def search(key: tuple, tree: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(tree) and len(block):
            dims, row = int(key[0]), tree.iloc[0]
            table = lambda name: np.frombuffer(row[name]).reshape(-1, dims)
            shard = {"ids": row["ids"], "vectors": table("vectors"), "starts": row["starts"], "ends": row["ends"]}
            ask = np.stack(block["vector"])
            bounds = np.maximum(ask, 0) @ table("high").T + np.minimum(ask, 0) @ table("low").T
            for own, query, each, floor in zip(block["vec_id"], ask, bounds, block["floor"], strict=True):
                found += [(own, *hit) for hit in search_tree(shard, query, own, each, k, floor)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    # A tree goes once to each block of queries that it has to answer.
    by = ["dims", "shard", "block"]
    sent = trees.join(queries.select(*[F.col(c).alias(c) for c in by]).distinct(), ["dims", "shard"])
    return sent.groupBy(*by).cogroup(queries.groupBy(*by)).applyInPandas(search, FOUND)


def top_by_inner_product(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024,
                         vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` where the
    column ``is_query`` holds, the ``k`` rows with the highest inner product.

    Components count as floor(``scale`` * x).  A row is never its own result;
    equal scores rank by vec_id; with fewer candidates all are returned.
    Vectors that are null, empty or hold null or non-finite components, and
    rows without id, take no part.  Vectors of different length never meet.
    Repeated rows are candidates of their own, but an id asks only once: with
    different vectors it asks with the least of them.
    """
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    rows = (vectors.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & fine)
            .select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("vector"), F.size(vector).alias("dims"), is_query.alias("asks")))
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards = max(2 * vectors.sparkSession.sparkContext.defaultParallelism, -(-count // SHARD))
    blocks = max(1, -(-asking // BLOCK))
    trees = stored(_trees(rows.drop("asks"), shards))
    asked = rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("vector", "dims")).alias("least")).select("vec_id", "least.*")
    queries = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)))
    home = F.pmod("block", F.lit(shards))
    first = stored(_search(trees, queries.withColumns({"shard": home, "floor": F.lit(float("-inf"))}), k))
    reached = first.groupBy("query_id").agg(F.min("score").cast("double").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)
    rest = (queries.join(reached.select(F.col("query_id").alias("vec_id"), "floor"), "vec_id", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"))).where(F.col("shard") != home))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(_search(trees, rest, k)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth embedding."""
    return top_by_inner_product(read(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)
