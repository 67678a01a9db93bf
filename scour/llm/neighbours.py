"""Nearest vectors by largest inner product, from few random projections.

One more coordinate gives all vectors the same length, so that the largest inner
product becomes the smallest distance. Vectors are then projected to a few
normally distributed directions, where a kd-tree indexes them. A search takes the
tree's leaves in order of projected distance and computes the exact products of
their vectors. The square of projected over true distance follows a chi-square
distribution, so the search can stop as soon as any vector still unseen is closer
than the worst one kept with only a small probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scour.llm.shared import checkpointed

LEAF = 64
#: Leaves that a search checks before it looks again whether to stop.
STEP = 8


def chi_square_bound(degrees: int, confidence: float) -> float:
    """Value that a chi-square variable with an even number of degrees stays below with probability ``confidence``."""

    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


@dataclass
class KdTree:
    """Leaves of at most LEAF points: ``order[start:end]`` are a leaf's points, ``low`` and ``high`` the corners of its box."""

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> KdTree:
        leaves, parts = [], [np.arange(len(points))]
        while parts:
            part = parts.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            inside = points[part]
            widest = np.argmax(inside.max(axis=0) - inside.min(axis=0))
            halves = np.argpartition(inside[:, widest], len(part) // 2)
            parts += [part[halves[: len(part) // 2]], part[halves[len(part) // 2 :]]]
        end = np.cumsum([len(x) for x in leaves])
        corners = [(points[x].min(axis=0), points[x].max(axis=0)) for x in leaves]
        return cls(np.concatenate(leaves), end - [len(x) for x in leaves], end, np.array([c[0] for c in corners]), np.array([c[1] for c in corners]))

    def nearest_leaves(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves in order of distance, and the squares of their distances."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        distance = (gap**2).sum(axis=1)
        order = np.argsort(distance, kind="stable")
        return order, distance[order]


def search(vectors: np.ndarray, queries: np.ndarray, length: float, k: int, projections: int, confidence: float, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the places and inner products of its ``k`` nearest vectors, none longer than ``length``."""
    directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, projections))
    rest = np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))
    tree = KdTree.build(vectors @ directions[:-1] + rest[:, None] * directions[-1])
    vectors = vectors[tree.order]
    bound = chi_square_bound(projections, confidence)
    found = []
    for query in queries:
        size = math.sqrt(query @ query)
        leaves, distance = tree.nearest_leaves(query * (length / size) @ directions[:-1])
        places, products = np.empty(0, dtype=np.int64), np.empty(0)
        for i in range(0, len(leaves), STEP):
            if len(products) == k:
                worst = 2 * length**2 - 2 * products.min() * length / size
                if distance[i] >= bound * worst:
                    break
            new = np.concatenate([np.arange(tree.start[x], tree.end[x]) for x in leaves[i : i + STEP]])
            # Summed row by row, so that equal vectors get equal products.
            places, products = np.concatenate((places, new)), np.concatenate((products, (vectors[new] * query).sum(axis=1)))
            if len(products) > k:
                best = np.argpartition(-products, k - 1)[:k]
                places, products = places[best], products[best]
        found.append((tree.order[places], products))
    return found


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
    projections: int = 10, confidence: float = 0.97, block_rows: int = 20_000, seed: int = 42,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), id and ``score`` of each query's ``k`` nearest vectors.

    A vector isn't a neighbour of the query with its id. Ties go to the smaller id.
    Null and zero vectors, those with null or non-finite components, and those of
    another than the most common number of components take no part, as query or
    as neighbour; so do rows without an id. Rows that repeat an id and its vector
    count once. Every block of about ``block_rows`` vectors is indexed and searched
    by itself for every block of queries. A vector that many ids share is kept
    once, with the smallest of its ids, as no other can be among the nearest.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(f"`{vector_col}`").cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))
        return df.select(F.col(f"`{id_col}`").alias("id"), v.alias("v"), norm.alias("norm")).where(finite & (F.col("norm") > 0) & F.col("id").isNotNull())

    everything = usable(vectors)
    sizes = everything.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max("norm").alias("length")).orderBy(F.desc("n"), "size").first()
    id_type = everything.schema["id"].dataType.simpleString()
    if sizes is None:
        return everything.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_col), F.col("norm").alias("score"))
    alike = F.size("v") == sizes["size"]
    length = float(sizes["length"])
    by_id = Window.partitionBy("v").orderBy("id")
    distinct = everything.where(alike).select("id", "v").distinct().withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1)
    distinct = checkpointed(distinct.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = checkpointed(usable(queries).where(alike).select("id", "v").distinct())
    blocks, query_blocks = (max(1, math.ceil(df.count() / block_rows)) for df in (distinct, asked))

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("v"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    def search_block(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(asked):
            ids = block["ids"].tolist()
            # One more than k, as the query's own vector is among them.
            found = search(np.stack(block["v"]), np.stack(asked["v"]), length, min(k + 1, len(block)), projections, confidence, seed)
            for query, (places, products) in zip(asked["id"], found):
                rows = sorted((-p, i) for place, p in zip(places, products) for i in ids[place] if i != query)
                out += [(query, i, -p) for p, i in rows[:k]]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    pairs = ["block", "query_block"]
    found = (
        dealt(distinct, "block", blocks, "query_block", query_blocks)
        .groupBy(*pairs)
        .cogroup(dealt(asked, "query_block", query_blocks, "block", blocks).groupBy(*pairs))
        .applyInPandas(search_block, f"query_id {id_type}, id {id_type}, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
