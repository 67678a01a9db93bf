"""Near-duplicate texts by SimHash fingerprints and covering hash tables.

A text's fingerprint has 64 bits, each the majority of that bit among the
hashes of the text's word shingles. Texts are linked when their fingerprints
differ in at most ``radius`` bits. To find all such pairs, every fingerprint is
put into 2**(radius + 1) - 1 tables, each keeping only the bits of one mask. The
masks are built so that whichever ``radius`` bits differ, some mask leaves all
of them out, so no linked pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.llm.components import connected_components
from scour.llm.shared import checkpointed, row_hash

BITS = 64
#: Fingerprints of one bucket are compared in parts of so many.
PART = 10_000
_CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(tokens) - words + 1)
    starts, ends = starts[:last].tolist(), (ends[-last:] - 1).tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, dtype=np.int64)
    for i in range(0, last, _CHUNK):
        hashes = b"".join([digest(line[a:b], seed) for a, b in zip(starts[i : i + _CHUNK], ends[i : i + _CHUNK])])
        ones += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, words: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Masks of which, for any ``radius`` bits, at least one holds none of them.

    Each bit gets a non-zero vector of radius + 1 binary digits. A mask belongs to
    a non-zero vector v and holds the bits whose vectors have an odd product with
    v. ``radius`` vectors always leave a v that is orthogonal to all of them.
    """
    n = 2 ** (radius + 1)
    vectors = [i % (n - 1) + 1 for i in range(BITS)]
    masks = [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def spanning_links(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``radius`` do, fewer than there are fingerprints."""
    links, rest = [], fps
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            a = reached.pop()
            near = np.bitwise_count(rest ^ a) <= radius
            if near.any():
                found = rest[near]
                links += [(int(a), int(b)) for b in found]
                reached.extend(found)
                rest = rest[~near]
    return links


def _linker(radius: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Links within runs of rows that have one bucket; a run may go on in the next batch."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            keys, fps = rows[["t", "key", "i", "j"]].to_numpy(), rows["fp"].to_numpy().view(np.uint64)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            found = [x for run in np.split(fps, cuts) for x in spanning_links(run, radius)]
            return pd.DataFrame(np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = batch[["t", "key", "i", "j"]].to_numpy()
            tail = int(np.flatnonzero((keys != keys[-1]).any(axis=1)).max(initial=-1)) + 1
            if tail or (held and tuple(held[-1].iloc[-1][["t", "key", "i", "j"]]) != tuple(keys[-1])):
                yield links(pd.concat([*held, batch.iloc[:tail]]))
                held = []
            held.append(batch.iloc[tail:])
        if held:
            yield links(pd.concat(held))

    return link


def near_links(fps: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``fps`` (column fp, each once)
    that differ in at most ``radius`` bits, directly or through others.

    A bucket of more than ``PART`` fingerprints is cut into parts and every two of
    them are compared in a task of their own, so no task holds a large bucket.
    """
    cells = fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in covering_masks(radius)])).alias("t", "key"))
    crowded = cells.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    return (
        cells.join(crowded, ["t", "key"])
        .withColumn("parts", parts)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("t", "key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "fp")
        .repartition("t", "key", "i", "j")
        .sortWithinPartitions("t", "key", "i", "j")
        .mapInPandas(_linker(radius), "a long, b long")
        .distinct()
    )


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 3) -> DataFrame:
    """``id``, ``tie`` (hash of the row), ``fp`` and ``component_id`` of every document.

    Documents whose fingerprints are linked, directly or through others, share a
    component, named by its smallest id (null if it has no id). Null, empty and
    blank texts have fingerprint 0 and are linked like any other; texts of fewer
    than ``words`` words are one shingle. Repeated rows stay separate rows.
    """
    marked = checkpointed(
        docs.select(F.col(f"`{id_col}`").alias("id"), row_hash(docs).alias("tie"), fingerprint_column(F.col(f"`{text_col}`"), words).alias("fp"))
    )
    fps = marked.groupBy("fp").agg(F.min("id").alias("least"))
    roots = fps.join(connected_components(near_links(fps, radius)).withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    roots = checkpointed(roots)
    named = roots.join(roots.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fp", "root", "component_id")
    return marked.join(named, "fp")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id."""
    groups = near_copy_groups(docs, id_col, text_col, words, radius)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "tie"))["tie"].alias("_tie"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row_hash(docs).alias("_tie"))
    return rows.join(first, "_tie", "left_semi").groupBy("_tie").agg(F.first("doc").alias("doc")).select("doc.*")
