"""Exact top-k search by inner product with M-trees.

Candidates are dealt evenly into trees.  A tree groups its vectors in pages; each
page has a routing vector, a covering radius and its distance to the parent page.
A search visits the most promising page first, and skips pages, and vectors within
them, whose stored distances prove by the triangle inequality that they cannot be
among the best.  Blocks of queries meet every tree, different trees in different tasks,
and each tree's best are merged.

Largest inner products become smallest distances by one more coordinate: with M
the largest norm, v gets sqrt(M^2 - |v|^2) and the query 0.  Distances only rule
candidates out, with a margin for rounding; scores are exact integers.

Vectors that are null, empty or hold a null or non-finite component take no part;
vectors meet only queries of their own length.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import checkpoint_root

TREE, QUERIES, PAGE, FANOUT = 8192, 1024, 128, 12
SCALE = 1024
MAX_TASKS = 10_000


class Tree:
    """Pages over integer vectors; page: (radius, distance to parent, routing vector, children or rows, their distances)."""

    def __init__(self, places: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.places, self.ids, self.vectors = places, ids, vectors
        norms = (vectors * vectors).sum(axis=1)
        self.top = int(norms.max())
        self.lifted = np.column_stack((vectors, np.sqrt(self.top - norms)))
        self.root = self.page(np.arange(len(ids)), self.lifted.mean(axis=0), 0.0)

    def page(self, rows: np.ndarray, centre: np.ndarray, to_parent: float) -> tuple:
        away = np.linalg.norm(self.lifted[rows] - centre, axis=1)
        if len(rows) <= PAGE:
            return away.max(), to_parent, centre, rows, away
        pivots = self.lifted[rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
        near = np.array([np.linalg.norm(self.lifted[rows] - p, axis=1) for p in pivots]).argmin(axis=0)
        parts = [(p, rows[near == i]) for i, p in enumerate(pivots) if (near == i).any()]
        if len(parts) == 1:  # equal vectors: split them evenly
            parts = [(centre, part) for part in np.array_split(rows, FANOUT)]
        children = [self.page(part, p, float(np.linalg.norm(p - centre))) for p, part in parts]
        return away.max(), to_parent, centre, children, None

    def search(self, place: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, -id), best first, without the row at `place`."""
        lifted, base = np.append(query, 0.0), float(query @ query + self.top)
        best: list[tuple[int, int]] = []  # a heap with the worst on top

        def reach() -> float:
            """No vector farther than this can still be among the best."""
            return np.sqrt(max(0.0, base - 2 * best[0][0])) * (1 + 1e-9) + 1e-3 if len(best) == k else np.inf

        start = float(np.linalg.norm(lifted - self.root[2]))
        waiting, order = [(0.0, 0, start, self.root)], 1
        while waiting:
            least, _, distance, (_, _, _, inside, away) = heapq.heappop(waiting)
            limit = reach()
            if least > limit:
                break
            if away is None:
                for child in inside:
                    if abs(distance - child[1]) - child[0] > limit:
                        continue
                    to_child = float(np.linalg.norm(lifted - child[2]))
                    if to_child - child[0] <= limit:
                        heapq.heappush(waiting, (max(0.0, to_child - child[0]), order, to_child, child))
                        order += 1
                continue
            rows = inside[np.abs(distance - away) <= limit]
            rows = rows[self.places[rows] != place]
            for item in zip((self.vectors[rows] @ query).tolist(), (-self.ids[rows]).tolist()):
                if len(best) < k:
                    heapq.heappush(best, item)
                elif item > best[0]:
                    heapq.heapreplace(best, item)
        return sorted(best, reverse=True)


@lru_cache(maxsize=2)
def _loaded(tree: bytes) -> Tree:
    return pickle.loads(tree)


def _packed(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.array(table.column("vector").to_pylist(), np.int64)
    return table.column("place").to_numpy(), table.column("id").to_numpy(), vectors


def _plant(table: pa.Table) -> pa.Table:
    return pa.table({"width": table.column("width")[:1], "part": table.column("part")[:1],
                     "tree": pa.array([pickle.dumps(Tree(*_packed(table)))], pa.binary())})


def _block(table: pa.Table) -> pa.Table:
    return pa.table({"width": table.column("width")[:1], "queries": pa.array([pickle.dumps(_packed(table))], pa.binary())})


def _meetings(rows: DataFrame) -> DataFrame:
    """Each tree with each block of queries of its width: tree, queries.  Trees are spread over the tasks."""
    parts = 1 + rows.count() // TREE
    trees = (rows.withColumn("part", F.pmod(F.xxhash64("place"), F.lit(parts))).groupBy("width", "part")
             .applyInArrow(_plant, "width int, part long, tree binary"))
    asked = rows.where("asks")
    dealt = F.pmod(F.xxhash64("place"), F.lit(1 + asked.count() // QUERIES)).alias("block")
    blocks = (asked.groupBy("width", dealt).applyInArrow(_block, "width int, queries binary")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))
    tasks = min(parts, MAX_TASKS)  # a given number of partitions is not merged for being small in bytes
    trees, blocks = (side.repartition(tasks, "width", "part") for side in (trees, blocks))
    return trees.join(blocks, ["width", "part"]).select("tree", "queries")


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding",
                vec_id: str = "vec_id") -> DataFrame:
    """The k rows with the highest inner product for every query row: query_id, rank (from 1), vec_id, score.

    Components are scaled by 1024 and rounded down; a query does not meet its own row; ties go to the smaller id.
    """
    checkpoint_root(vectors.sparkSession)
    finite = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), is_query.alias("asks"),
                           F.col(f"`{vector}`").cast("array<double>").alias("raw"))
            .where(F.col("id").isNotNull() & (F.size("raw") > 0) & finite)
            .select("id", "asks", F.size("raw").alias("width"), F.monotonically_increasing_id().alias("place"),
                    F.transform("raw", lambda x: F.floor(x * SCALE)).alias("vector")).checkpoint())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch.column("tree"), batch.column("queries")):
                found = [(place, query_id, -negative, score)
                         for place, query_id, query in zip(*pickle.loads(block.as_py()))
                         for score, negative in _loaded(tree.as_py()).search(place, query, k)]
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["place", "query_id", "vec_id", "score"])

    found = _meetings(rows).mapInArrow(run, "place long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
