"""Pack documents into sequences of fixed length by conflict-constrained best fit.

Documents are dealt at random into blocks of bounded size and each block is
packed by itself, longest first. Open bins are ordered by the room they have
left and carry a bitmap of what they hold: how often each source occurs and
which groups of copies. The search starts at the smallest room that suffices
and goes on to the next until it meets a bin without a conflict, so every piece
goes to the tightest compatible bin of its block.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.llm.shared import checkpointed, word_count

SCHEMA = "bin_id long, place int, id {id}, source string, first_word long, n_words int"


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[int]:
    """Bin number of each piece, in the given order of placement.

    A bin holds at most ``capacity`` words, ``per_source`` pieces of one source
    and one piece of each cluster of copies.
    """
    source_at = {s: i * per_source for i, s in enumerate(dict.fromkeys(sources))}
    repeated = [c for c, n in Counter(clusters).items() if n > 1]
    cluster_bit = {c: 1 << (len(source_at) * per_source + i) for i, c in enumerate(repeated)}
    rooms: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(capacity + 1)]  # room -> bitmap -> bins
    open_rooms = 0  # bit r is set when some bin has r words of room
    bins, used = [], 0
    for size, source, cluster in zip(sizes, sources, clusters):
        first = source_at[source]
        copies = cluster_bit.get(cluster, 0)
        conflict = 1 << (first + per_source - 1) | copies
        room, held, chosen = capacity, 0, -1
        wider = open_rooms >> size
        while wider:
            r = size + (wider & -wider).bit_length() - 1
            held = next((bitmap for bitmap in rooms[r] if not bitmap & conflict), None)
            if held is not None:
                room = r
                chosen = rooms[r][held].pop()
                if not rooms[r][held]:
                    del rooms[r][held]
                    if not rooms[r]:
                        open_rooms ^= 1 << r
                break
            wider &= wider - 1
        if chosen < 0:
            chosen, used, held = used, used + 1, 0
        nth = first
        while held >> nth & 1:
            nth += 1
        rooms[room - size][held | 1 << nth | copies].append(chosen)
        open_rooms |= 1 << (room - size)
        bins.append(chosen)
    return bins


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    capacity: int = 2048,
    per_source: int = 4,
    block_rows: int = 20_000,
    seed: int = 42,
) -> DataFrame:
    """Where each word of each document goes: one row per piece of a document.

    Texts longer than ``capacity`` words are cut; their full pieces fill bins of
    their own and the rest is packed like any other text. Returns ``bin_id``,
    ``place`` (order in the bin, from 0), the document's id and source, and the
    piece's ``first_word`` (from 0) and ``n_words``. Equal texts form a cluster of
    copies. Null is a source of its own. Null and empty texts take no room: they
    get one row with a null bin. Repeated rows are packed one by one. Blocks hold
    about ``block_rows`` documents each, at any size of the corpus.
    """
    text = F.col(f"`{text_col}`")
    sized = checkpointed(
        docs.select(
            F.col(f"`{id_col}`").alias("id"),
            F.col(f"`{source_col}`").cast("string").alias("source"),
            word_count(text).alias("size"),
            F.xxhash64(text).alias("cluster"),
            F.rand(seed).alias("draw"),
        )
    )
    blocks = max(1, round(sized.count() / block_rows))
    id_type = sized.schema["id"].dataType.simpleString()

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        out, used = [], 0
        block = block.sort_values(["draw"])
        block["rest"] = block["size"] % capacity
        for r in block[block["size"] >= capacity].itertuples():
            for start in range(0, r.size - r.rest, capacity):
                out.append((used, 0, r.id, r.source, start, capacity))
                used += 1
        for r in block[block["size"] == 0].itertuples():
            out.append((None, 0, r.id, r.source, 0, 0))
        rest = block[block["rest"] > 0].sort_values("rest", ascending=False, kind="stable")
        bins = best_fit(rest["rest"].tolist(), rest["source"].tolist(), rest["cluster"].tolist(), capacity, per_source)
        places: Counter = Counter()
        for r, b in zip(rest.itertuples(), bins):
            out.append((used + b, places[b], r.id, r.source, r.size - r.rest, r.rest))
            places[b] += 1
        packed = pd.DataFrame(out, columns=["bin_id", "place", "id", "source", "first_word", "n_words"])
        packed["bin_id"] = packed["bin_id"].astype("Int64") + (int(key[0]) << 32)
        packed["id"] = packed["id"].astype(object).where(packed["id"].notna(), None)
        return packed

    return (
        sized.withColumn("block", F.floor(F.col("draw") * blocks))
        .groupBy("block")
        .applyInPandas(pack, SCHEMA.format(id=id_type))
        .withColumnRenamed("id", id_col)
    )
