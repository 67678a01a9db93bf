"""Whitened principal components of vectors, from exact bit-sliced cross-products.

Entries are whole numbers. Each dimension is shifted to start at zero and cut into
bit planes, which are packed across rows into 64-bit words. The number of rows where
two planes both hold a one is the popcount of their AND; weighted by the planes'
places, these counts add up to the exact sum of products of two dimensions. A plane
that is always one gives the sums of single dimensions in the same way. Sums are
centred as whole numbers, so rounding starts only at the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.llm.shared import checkpointed

#: Components with a smaller share of the largest variance are rounding noise.
NOISE = 1e-12
_HALF = 64


def plane_products(rows: np.ndarray, planes: int) -> np.ndarray:
    """Per place value s and pair (i, j): how often plane a of column i and plane b of column j, a + b = s, are both one.

    ``rows`` holds unsigned numbers of at most ``planes`` bits.
    """
    n, width = rows.shape
    bits = np.zeros((planes, width, -(-n // 64) * 8), dtype=np.uint8)
    for b in range(planes):
        packed = np.packbits((rows >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=0)
        bits[b, :, : len(packed)] = packed.T
    words = bits.view(np.uint64).reshape(planes * width, -1)
    products = np.zeros((2 * planes - 1, width, width), dtype=np.int64)
    for k, own in enumerate(words):
        a, i = divmod(k, width)
        if own.any():
            products[a : a + planes, i] += np.bitwise_count(words & own).sum(axis=1, dtype=np.int64).reshape(planes, width)
    return products


def _scatter(low: int, planes: int):
    """Sums of products of all columns and a last column of ones, in two halves that fit a decimal."""

    def scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"]).astype(np.int64)
                shifted = x.view(np.uint64) - np.array([low]).view(np.uint64)
                products = plane_products(np.hstack([shifted, np.ones((len(x), 1), dtype=np.uint64)]), planes)
                total = products if total is None else total + products
        if total is not None:
            sums = sum(p.astype(object) << s for s, p in enumerate(total))
            i, j = np.triu_indices(len(sums))
            values = sums[i, j]
            yield pd.DataFrame({"i": i, "j": j, "high": [Decimal(int(v) >> _HALF) for v in values], "low": [Decimal(int(v) % (1 << _HALF)) for v in values]})

    return scatter


@dataclass
class Whitening:
    """Mean and scaled components of the vectors that it was fitted on."""

    n: int
    sums: list[int]
    #: One column for each component: unit eigenvector over the root of its eigenvalue.
    axes: np.ndarray
    #: Each component's share of the total variance.
    explained: list[float]

    def apply(self, vectors: Column) -> Column:
        """For whole-number vectors: ``deviation`` (sum of squares of n * x - sums; null
        beyond a long) and ``whitened``, one value for each component."""

        @F.pandas_udf("deviation long, whitened array<double>")
        def transform(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            sums = np.array(self.sums, dtype=object)
            for batch in batches:
                x = np.stack(batch) if len(batch) else np.empty((0, len(sums)), dtype=np.int64)
                most = max(int(x.max(initial=0)), -int(x.min(initial=0))) * self.n + max(map(abs, self.sums))
                exact = np.int64 if most**2 * len(sums) < 1 << 63 else object
                centred = x.astype(exact) * self.n - sums.astype(exact)
                squares = [int(s) if s < 1 << 63 else None for s in (centred**2).sum(axis=1)]
                whitened = (centred / self.n).astype(float) @ self.axes
                yield pd.DataFrame({"deviation": pd.array(squares, dtype="Int64"), "whitened": list(whitened)})

        return transform(vectors)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Whitening by the largest ``components`` variances of the rows of ``vectors`` (column x,
    whole numbers, all of one length); None without rows.

    Only sums over all rows come to the driver: one for each pair of dimensions.
    """
    bounds = vectors.agg(F.min(F.array_min("x")).alias("low"), F.max(F.array_max("x")).alias("high")).first()
    if bounds["low"] is None:
        return None
    planes = max(1, (bounds["high"] - bounds["low"]).bit_length())
    parts = vectors.mapInPandas(_scatter(bounds["low"], planes), "i int, j int, high decimal(38,0), low decimal(38,0)")
    cells = parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    width = max(c["j"] for c in cells)
    products = np.zeros((width + 1, width + 1), dtype=object)
    for c in cells:
        products[c["i"], c["j"]] = products[c["j"], c["i"]] = (int(c["high"]) << _HALF) + int(c["low"])
    n, shifted = products[width, width], products[width, :width]
    centred = n * products[:width, :width] - np.outer(shifted, shifted)
    values, axes = np.linalg.eigh(np.array([[int(c) / n**2 for c in row] for row in centred]))
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > NOISE * values.max()]
    trace = int(centred.trace()) / n**2
    sums = [int(s) + n * bounds["low"] for s in shifted]
    return Whitening(n, sums, axes[:, order] / np.sqrt(values[order]), [float(values[k] / trace) for k in order])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256, components: int = 4) -> DataFrame:
    """Whitened components of every vector, one row for each vector and component.

    Entries are multiplied by ``scale`` and rounded down. Mean and covariance are
    those of the distinct vectors, so copies don't count twice. Returns the id,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (squared distance of n times the vector from the sum of all; null
    beyond a long), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of ``whitened`` over
    the distinct vectors is from the identity).

    Null and empty vectors, those with null or non-finite entries and those of
    another than the most common length (of equally common ones the shortest) are
    left out. Repeated rows and null ids keep rows of their own. A component without
    variance has no rows: there are none at all if all vectors are equal.
    """
    entries = F.col(f"`{vector_col}`").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size(entries) > 0)
    rows = vectors.where(usable).select(F.col(f"`{id_col}`").alias("id"), F.transform(entries, lambda c: F.floor(c * scale)).alias("x"))
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("x") == (length["length"] if length else 0))
    distinct = checkpointed(rows.select("x").distinct())
    fitted = fit_whitening(distinct, components)
    shares = fitted.explained if fitted else []
    error = 0.0
    if shares:
        pairs = [(i, j) for i in range(len(shares)) for j in range(i, len(shares))]
        w = distinct.select(fitted.apply(F.col("x"))["whitened"].alias("w"))
        found = w.agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
        rows = rows.withColumn("new", fitted.apply(F.col("x")))
    else:
        rows = rows.where("false").withColumn("new", F.lit(None).cast("struct<deviation:long,whitened:array<double>>"))
    return rows.select("id", "new.deviation", F.posexplode("new.whitened").alias("k", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("k") + 1).alias("component"),
        F.lit(fitted.n if fitted else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("k")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
