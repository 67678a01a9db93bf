"""Near-duplicate texts by circulant MinHash, confirmed on whole shingle sets.

A first permutation lays all shingles out on a ring of 2**32 places. A second one
gives every place a value; turning it by k places gives the k-th coordinate of a
signature: the smallest value among a set's places. So two permutations serve for
all coordinates. Two sets agree in a coordinate with a probability equal to their
similarity. Coordinates are cut into bands, and sets that agree in a whole band
meet in a bucket, where their similarity is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.llm.components import connected_components
from scour.llm.shared import checkpointed

#: Two sets of similarity 0.85 share no band with a probability below one in a million.
BANDS, ROWS = 24, 5
#: Buckets are compared in parts of about so many shingles.
PART = 2_000_000
_PIECE = 2048
_RUN = ["group", "i", "j"]


def shingle_set(text: str | None, words: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; empty without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, dtype=np.uint64)
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(tokens) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b]) for a, b in zip(starts[:last].tolist(), (ends[-last:] - 1).tolist())]
    return np.unique(np.array(hashes, dtype=np.uint64))


def permute(places: np.ndarray, key: int) -> np.ndarray:
    """A permutation of the ring of 2**32 places, chosen by ``key``."""
    x = places ^ np.uint32(key)
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """Smallest value of the turned second permutation among the shingles' places, for each turn."""
    places = permute((shingles >> np.uint64(32)).astype(np.uint32), 0x5BD1E995)
    turns = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(places), _PIECE):
        np.minimum(least, permute(places[i : i + _PIECE] + turns, 0x27D4EB2F).min(axis=1), out=least)
    return least


def _digest(shingles: np.ndarray) -> str | None:
    """128-bit name of a set; null for the empty set."""
    return xxhash.xxh3_128_hexdigest(shingles.tobytes()) if len(shingles) else None


def _signed(text: Column, words: int) -> Column:
    """A text's set: its name, size and one bucket key for each band."""
    weights = np.random.default_rng(1).integers(1 << 63, size=ROWS, dtype=np.uint64) | np.uint64(1)

    @F.pandas_udf("name string, size long, buckets array<long>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                shingles = shingle_set(text, words)
                bands = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64) if len(shingles) else np.empty((0, ROWS), dtype=np.uint64)
                rows.append((_digest(shingles), len(shingles), (bands * weights).sum(axis=1).view(np.int64)))
            yield pd.DataFrame(rows, columns=["name", "size", "buckets"])

    return of(text)


def _contents(text: Column, words: int) -> Column:
    """A text's set: its name and all its shingles."""

    @F.pandas_udf("name string, shingles array<long>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            sets = [shingle_set(text, words) for text in batch]
            yield pd.DataFrame({"name": [_digest(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]})

    # Else Spark would filter by the result before it has picked the texts, so run this on all.
    return of.asNondeterministic()(text)


def similar_links(names: list[str], sets: list[np.ndarray], percent: int) -> list[tuple[str, str]]:
    """Links that join the same sets as all pairs with 100 * intersection >= percent * union do, fewer than there are sets."""
    sizes = np.array([len(s) for s in sets])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    held = np.zeros(places.max() + 1, dtype=np.int64)
    links, rest = [], np.arange(1, len(sets))
    reached = [0]
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
            continue
        a = reached.pop()
        own = places[starts[a] : starts[a] + sizes[a]]
        held[own] = 1
        shared = np.add.reduceat(held[places], starts)[rest]
        held[own] = 0
        near = 100 * shared >= percent * (sizes[a] + sizes[rest] - shared)
        found = rest[near]
        links += [(names[a], names[b]) for b in found]
        reached.extend(found)
        rest = rest[~near]
    return links


def _linker(percent: int):
    """Links within runs of rows of one part of a bucket; a run may go on in the next batch."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, run in rows.groupby(_RUN, sort=False):
            found += similar_links(run["name"].tolist(), run["shingles"].tolist(), percent)
        return pd.DataFrame(found, columns=["a", "b"])

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            ends = (batch[_RUN] == batch[_RUN].iloc[-1]).all(axis=1).to_numpy()
            tail = len(batch) - int(ends.sum())
            if tail or (held and (held[-1][_RUN].iloc[-1] != batch[_RUN].iloc[-1]).any()):
                yield links(pd.concat([*held, batch.iloc[:tail]]))
                held = []
            held.append(batch.iloc[tail:])
        if held:
            yield links(pd.concat(held))

    return link


def _buckets(sets: DataFrame) -> DataFrame:
    """``name``, ``group`` and number of ``parts`` for each set in a bucket with others.

    Buckets with the same members, as near copies have in most bands, count once.
    """
    cells = sets.select("name", "size", F.posexplode("buckets").alias("band", "bucket"))
    crowded = (
        cells.groupBy("band", "bucket")
        .agg(F.count("*").alias("n"), F.sum("size").alias("total"), F.bit_xor(F.xxhash64("name")).alias("x"), F.bit_xor(F.xxhash64("name", F.lit(1))).alias("y"))
        .where("n > 1")
        .groupBy("n", "total", "x", "y")
        .agg(F.min(F.struct("band", "bucket")).alias("first"))
    )
    group = F.xxhash64("first.band", "first.bucket", "x", "y")
    parts = F.ceil(F.col("total") / PART).cast("int")
    return cells.join(crowded.select("first.*", group.alias("group"), parts.alias("parts")), ["band", "bucket"]).select("name", "group", "parts")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 85) -> DataFrame:
    """The id, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Texts are lower-cased (A-Z) and cut into shingles of ``words`` words; a shorter
    text is one shingle. Documents are linked if their sets' intersection is at
    least ``percent`` of their union. Those linked directly or through others share
    a component, named by its smallest id; the document with that id is kept. Null,
    empty and blank texts have no shingles and are linked with nothing. Rows without
    an id take their component's smallest id, or null where there is none. Repeated
    rows stay separate rows.

    Only sets that share a bucket are compared, and documents with equal sets are
    compared as one. A bucket of more than ``PART`` shingles is cut into parts and
    every two of them are compared in a task of their own, so no task holds a large
    bucket and none is left out.
    """
    text = F.col(f"`{text_col}`")
    marked = checkpointed(docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("hash"), _signed(text, words).alias("set")).select("id", "hash", "set.*"))
    sets = marked.where("name is not null").groupBy("name").agg(F.min("id").alias("least"), F.min("hash").alias("hash"), F.first("size").alias("size"), F.first("buckets").alias("buckets"))
    sets = checkpointed(sets)
    buckets = checkpointed(_buckets(sets))
    wanted = sets.join(buckets.select("name").distinct(), "name", "left_semi").select("hash")
    texts = docs.select(text.alias("text")).withColumn("hash", F.xxhash64("text")).join(wanted, "hash", "left_semi").select("text").distinct()
    contents = texts.select(_contents(F.col("text"), words).alias("set")).select("set.*").dropDuplicates(["name"])
    part = F.pmod(F.xxhash64("name"), F.col("parts")).cast("int")
    links = (
        buckets.join(contents, "name")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("group", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "name", "shingles")
        .repartition(*_RUN)
        .sortWithinPartitions(*_RUN)
        .mapInPandas(_linker(percent), "a string, b string")
    )
    roots = sets.join(connected_components(links).withColumnRenamed("node", "name"), "name", "left").select("name", "least", F.coalesce("root", "name").alias("root"))
    roots = checkpointed(roots)
    named = roots.join(roots.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("name", "component_id")
    grouped = marked.where("name is not null").join(named, "name").select("id", "size", "component_id")
    alone = marked.where("name is null").select("id", "size", F.col("id").alias("component_id"))
    return grouped.union(alone).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
