"""Nearest neighbours by Euclidean distance, from one vantage-point tree per shard.

A node of the tree splits its vectors by their distance to one of them. For a
query at distance ``d`` from that vector, the triangle inequality bounds how near
any vector of a branch can be; branches that cannot improve the answer are
skipped. ``relax`` above one multiplies that bound, which skips more branches and
may miss a neighbour; at one the search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256

# How far rounding may move a squared distance found by a matrix product, as a share of the squared lengths.
ROUNDING = 1e-11

# Per node: first and last row, where the outer branch begins, the two branches'
# smallest and largest distance to the node's vector, and the branches' nodes.
NODE = np.dtype([("start", "<i8"), ("end", "<i8"), ("outer", "<i8"), ("range", "<f8", (2, 2)), ("child", "<i8", 2)])


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((queries[:, None, :] - vectors[None, :, :]) ** 2).sum(axis=2))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the vectors in the tree, and its nodes (the root first)."""
    order, nodes = np.arange(len(vectors)), [(0, len(vectors), -1, ((0, 0), (0, 0)), (-1, -1))]
    pick, at = np.random.default_rng(0), 0
    while at < len(nodes):
        start, end, *_ = nodes[at]
        if end - start > LEAF:
            chosen = pick.integers(start, end)
            order[[start, chosen]] = order[[chosen, start]]
            rest = order[start + 1:end]
            away = distances(vectors[order[start]][None], vectors[rest])[0]
            by = np.argsort(away, kind="stable")
            order[start + 1:end], away, half = rest[by], away[by], len(by) // 2
            nodes[at] = (start, end, start + 1 + half, ((away[0], away[half - 1]), (away[half], away[-1])), (len(nodes), len(nodes) + 1))
            nodes += [(start + 1, start + 1 + half, -1, ((0, 0), (0, 0)), (-1, -1)), (start + 1 + half, end, -1, ((0, 0), (0, 0)), (-1, -1))]
        at += 1
    return order, np.array(nodes, NODE)


class TreeSearch:
    """Finds the ``k`` nearest rows of one tree for a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, k: int, relax: float):
        self.ids, self.vectors, self.nodes, self.k, self.relax = ids, vectors, nodes, k, relax

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids, a row per query, nearest first; missing ones are infinitely far."""
        self.query_ids, self.queries = query_ids, queries
        self.best = np.full((len(queries), self.k), np.inf)
        self.found = np.full((len(queries), self.k), np.iinfo(np.int64).max)
        self.home = np.full(len(queries), -1)
        if len(self.ids):
            self._settle(0, np.arange(len(queries)))
            self._visit(0, np.arange(len(queries)))
        return self.best, self.found

    def _candidates(self, active: np.ndarray, rows: slice) -> np.ndarray:
        """Which rows may be among a query's nearest: a superset, as a matrix product rounds."""
        queries, vectors = self.queries[active], self.vectors[rows]
        with np.errstate(over="ignore", invalid="ignore"):
            long, wide = (queries ** 2).sum(axis=1), (vectors ** 2).sum(axis=1)
            about = long[:, None] + wide - 2 * (queries @ vectors.T)
            about[self.ids[rows] == self.query_ids[active][:, None]] = np.inf
            slack = 2 * ROUNDING * (long + wide.max())
            limit = self.best[active, -1] ** 2 + slack
            # Written so that overflowing numbers stay candidates.
            near = ~(about > limit[:, None])
            crowded = np.flatnonzero(near.sum(axis=1) > self.k)
            if len(crowded):
                kth = np.partition(about[crowded], self.k - 1, axis=1)[:, self.k - 1]
                near[crowded] &= ~(about[crowded] > (kth + slack[crowded])[:, None])
        return near

    def _offer(self, active: np.ndarray, rows: slice, near: np.ndarray) -> None:
        """Keep the nearest of what each query has and its rows marked in ``near``."""
        times = near.sum(axis=1)
        some = np.flatnonzero(times)
        if not len(some):
            return
        query, row = np.nonzero(near[some])
        place = np.arange(len(query)) - np.repeat(np.cumsum(times[some]) - times[some], times[some])
        away, ids = np.full((len(some), times.max()), np.inf), np.full((len(some), times.max()), np.iinfo(np.int64).max)
        active = active[some]
        ids[query, place] = self.ids[rows][row]
        away[query, place] = np.sqrt(((self.queries[active[query]] - self.vectors[rows][row]) ** 2).sum(axis=1))
        away[ids == self.query_ids[active][:, None]] = np.inf
        away, ids = np.hstack([self.best[active], away]), np.hstack([self.found[active], ids])
        by = np.lexsort((ids, away), axis=1)[:, :self.k]
        self.best[active], self.found[active] = np.take_along_axis(away, by, 1), np.take_along_axis(ids, by, 1)

    def _settle(self, number: int, active: np.ndarray) -> None:
        """Search the one leaf where each query would stand, for a first bound."""
        node = self.nodes[number]
        if node["outer"] < 0:
            rows = slice(node["start"], node["end"])
            self.home[active] = number
            self._offer(active, rows, self._candidates(active, rows))
            return
        away = distances(self.queries[active], self.vectors[node["start"]][None])[:, 0]
        outer = away > (node["range"][0, 1] + node["range"][1, 0]) / 2
        for branch, into in enumerate((active[~outer], active[outer])):
            if len(into):
                self._settle(int(node["child"][branch]), into)

    def _visit(self, number: int, active: np.ndarray) -> None:
        """Search the rest, each leaf once for all queries that it may help."""
        node = self.nodes[number]
        if node["outer"] < 0:
            active, rows = active[self.home[active] != number], slice(node["start"], node["end"])
            if len(active):
                self._offer(active, rows, self._candidates(active, rows))
            return
        rows = slice(node["start"], node["start"] + 1)
        away = distances(self.queries[active], self.vectors[rows])
        self._offer(active, rows, away <= self.best[active, -1:])
        for branch, (low, high) in enumerate(node["range"]):
            least = np.maximum(low - away[:, 0], away[:, 0] - high)
            # Rounding must not skip a vector exactly as far as the last one kept.
            into = active[least * self.relax <= self.best[active, -1] * (1 + 1e-9) + 1e-12]
            if len(into):
                self._visit(int(node["child"][branch]), into)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.2, shard_rows: int = 1024, block: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` rows nearest to each query.

    Both inputs have ``vec_id`` and ``embedding``. ``score`` is the distance in
    double precision; equal distances go to the smaller ``vec_id``. A row is never
    its own neighbour. Rows with a null id take no part, nor do vectors that are
    null, empty or zero or hold a null or non-finite component; vectors are
    compared only with others of their length. Repeated rows of ``vectors`` are each
    found; a repeated query is answered once, and queries that share an id but not
    the vector are ranked apart.
    There are a few shards per core, as every one of them gets a copy of all queries, and at most
    as many as the session has shuffle partitions. But no shard has fewer than about
    ``shard_rows`` vectors or more than 64 times as many, so each fits a task.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return (df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"), F.size(vector).alias("length"))
                .where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0)))

    def tree(key: tuple, rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        data = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order, nodes = build_tree(data)
        return pa.table({"shard": [key[0].as_py()], "length": pa.array([key[1].as_py()], pa.int32()), "ids": [ids[order].tobytes()],
                         "data": [data[order].tobytes()], "nodes": [nodes.tobytes()]})

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, data, nodes = (np.frombuffer(batch[c][i].as_buffer(), t) for c, t in (("ids", "<i8"), ("data", "<f8"), ("nodes", NODE)))
                asked = batch["asked"][i].values
                query_ids = asked.field("vec_id").to_numpy()
                wanted = asked.field("vector").flatten().to_numpy().reshape(len(query_ids), -1)
                away, near = TreeSearch(ids, data.reshape(len(ids), -1), nodes, k, relax).search(query_ids, wanted)
                there = np.isfinite(away)
                times = there.sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, times)), pa.array(np.repeat(asked.field("query").to_numpy(), times)),
                                                  pa.array(near[there]), pa.array(away[there])], names=["query_id", "query", "vec_id", "score"])

    most = vectors.count() / shard_rows
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    shards = max(1, ceil(most / 64), min(tasks, ceil(most)))
    blocks = -(-queries.count() // block) or 1
    trees = (usable(vectors).groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), "length")
             .applyInArrow(tree, "shard bigint, length int, ids binary, data binary, nodes binary"))
    # Every shard has to see every query; they come in blocks that fit a task.
    asked = (usable(queries).distinct().withColumn("query", F.xxhash64("vector")).groupBy("length", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("vec_id", "query", "vector")).alias("asked"))
             .select("length", "asked", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard")))
    # Spark judges the queries by their size before they are repeated for every shard, so it would broadcast far too much.
    near = asked.join(trees.hint("merge"), ["shard", "length"]).select("ids", "data", "nodes", "asked").mapInArrow(found, "query_id bigint, query bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
