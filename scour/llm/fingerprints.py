"""Fingerprints of documents that tell how much two versions differ.

A text is cut into pieces of a few words, and their digests are put into an invertible Bloom
lookup sketch: each digest is added to one cell in each of three rows, and a cell
keeps the number and the exclusive-or of what it got. Subtracting two sketches
cancels what the texts share. Peeling then recovers the rest: a cell with a single
digest reveals it, and taking that out of its other cells reveals more. Where a
sketch is too small for the difference, peeling gets stuck, and the digests are dealt
to several sketches instead. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.llm.shared import bind, checkpointed

#: A piece of text ends with a line, or after a word of 5 or 8 characters; in long runs
#: without blanks, after some common characters. So an edit only changes the pieces
#: around it. Where nothing of that comes up, a piece has 64 characters.
PIECE = r"(?s).{1,64}?(?:\n+|(?=\s)(?:(?<=\s\S{5})|(?<=\s\S{8}))\s+|(?<=\S{12}[aeiE37。、，的是不のはに])|\Z)|.{1,64}"
ROWS = 3
#: Cells in each row of a fingerprint.
WIDTH = 8
#: Digests are dealt to as many small sketches as this share of them takes. One that gets
#: stuck is tried again with other numbers of cells in a row, which deal digests to other cells.
SHARE, WIDTHS = 10, (8, 16, 32)
_ROUNDS = 16
_CHECK_BITS = 24
_CHECK = (1 << _CHECK_BITS) - 1
#: Lowest of the hash bits that number a digest's cell in the first row. The next rows take bits 13 higher.
_LOWEST = {8: _CHECK_BITS, 16: _CHECK_BITS + 3, 32: _CHECK_BITS + 7}


def digests(text: Column) -> Column:
    """Digests of a text's pieces, each once: 40 bits of hash and, to recognise a single digest, 24 bits of check."""
    parts = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: bind(F.shiftrightunsigned(F.xxhash64(p), _CHECK_BITS), lambda h: F.shiftleft(h, _CHECK_BITS).bitwiseOR(_check(h)))))


def _check(number: Column) -> Column:
    return F.xxhash64(number).bitwiseAND(F.lit(_CHECK))


def _each_cell(width: int, cell: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``cell`` for every cell, row by row; it gets a function that tells whether a digest belongs there."""

    def row(lowest: int) -> Column:
        places = F.array(*[F.lit(i << lowest).cast("long") for i in range(width)])
        return F.transform(places, lambda place: cell(lambda key: key.bitwiseAND(F.lit((width - 1) << lowest)) == place))

    return F.concat(*[row(_LOWEST[width] + 13 * r) for r in range(ROWS)])


def _sums(keys: Column, width: int) -> Column:
    """The exclusive-or of the digests in each cell."""
    zero = F.lit(0).cast("long")
    return _each_cell(width, lambda here: F.aggregate(keys, zero, lambda total, key: F.when(here(key), total.bitwiseXOR(key)).otherwise(total)))


def sketch(keys: Column) -> Column:
    """Cells (n, key) of an array of digests, row by row."""
    zero = F.lit(0).cast("long")
    cell = lambda held: F.struct(F.size(held).alias("n"), F.aggregate(held, zero, lambda total, key: total.bitwiseXOR(key)).alias("key"))
    return _each_cell(WIDTH, lambda here: bind(F.filter(keys, here), cell))


def peel(sums: Column, width: int) -> Column:
    """The digests that add up to ``sums``; null if they are too many to recover."""
    single = lambda c: (c != 0) & (_check(F.shiftrightunsigned(c, _CHECK_BITS)) == c.bitwiseAND(F.lit(_CHECK)))

    def step(s: Column, _: Column) -> Column:
        def take_out(found: Column) -> Column:
            rest = F.zip_with(s["sums"], _sums(found, width), lambda c, taken: c.bitwiseXOR(taken))
            done = F.struct(s["sums"].alias("sums"), s["keys"].alias("keys"), F.lit(False).alias("going"))
            return F.when(F.size(found) == 0, done).otherwise(F.struct(rest.alias("sums"), F.concat(s["keys"], found).alias("keys"), F.lit(True).alias("going")))

        return F.when(s["going"], bind(F.array_distinct(F.filter(s["sums"], single)), take_out)).otherwise(s)

    start = F.struct(sums.alias("sums"), F.array().cast("array<long>").alias("keys"), F.lit(True).alias("going"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, step, lambda s: F.when(F.forall(s["sums"], lambda c: c == 0), s["keys"]))


def differing(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Digests that only one of the arrays ``a`` and ``b`` holds: by their fingerprints
    if these suffice, else by as many sketches as the digests take.

    What both hold cancels in an exclusive-or, so a sketch of the digests of both is the
    difference of their sketches."""

    def deal(keys: Column, n: Column, lowest: int) -> Column:
        """``keys`` as n arrays, by twelve of the check bits."""
        number = lambda key: F.shiftright(key, lowest).bitwiseAND(F.lit(0xFFF)) % n
        return F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda i: F.filter(keys, lambda key: number(key) == i))

    def compare(keys: Column) -> Column:
        # What no sketch tells apart is compared digest by digest.
        once = F.filter(keys, lambda key: F.size(F.filter(keys, lambda other: other == key)) == 1)
        return F.coalesce(*[peel(_sums(keys, width), width) for width in WIDTHS], once)

    def dealt(n: Column) -> Column:
        # In two steps, so that long texts aren't read once for each sketch.
        return F.flatten(F.transform(deal(F.concat(a, b), n, 0), lambda group: F.flatten(F.transform(deal(group, n, 12), compare))))

    between = F.zip_with(sketch_a, sketch_b, lambda x, y: x["key"].bitwiseXOR(y["key"]))
    return F.coalesce(peel(between, WIDTH), bind(F.ceil(F.sqrt((F.size(a) + F.size(b) + 1) / SHARE)), dealt))


def likeness(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Share of all pieces of two texts that both hold; 1 for two texts without any."""
    both = F.size(a) + F.size(b)
    return bind(F.size(differing(a, b, sketch_a, sketch_b)), lambda d: F.when(both == 0, 1.0).otherwise((both - d) / (both + d)))


def written(cells: Column) -> Column:
    """A sketch as text: number and hexadecimal digest of each cell."""
    return F.array_join(F.transform(cells, lambda c: F.concat(c["n"].cast("string"), F.lit(":"), F.hex(c["key"]))), " ")


def next_in_order(rows: DataFrame) -> DataFrame:
    """``rows`` (id, key, n) with ``next_key``: the key of the row with the next smaller id; after the last comes the first.

    Rows are cut into ranges of ids; only each range's first row is compared
    across ranges.
    """
    order = [F.desc_nulls_last("id"), F.col("key")]
    ranged = checkpointed(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    inside = Window.partitionBy("part").orderBy(*order)
    firsts = ranged.withColumn("nth", F.row_number().over(inside)).where("nth = 1").select("part", "key")
    parts = Window.orderBy("part")  # a row for each range
    following = firsts.select("part", F.coalesce(F.lead("key").over(parts), F.first("key").over(parts)).alias("following"))
    return ranged.withColumn("next_key", F.lead("key").over(inside)).join(following, "part").select("id", "key", "n", F.coalesce("next_key", "following").alias("next_key"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a version of it whose last third comes from the next document.

    The last floor(n / 3) characters are replaced by the first as many of the
    document with the next smaller id, or by all it has. Returns the id,
    ``n_chars``, ``edited`` (text), ``fingerprint`` and ``edited_fingerprint`` (of equal
    texts they are equal), ``near_edited`` and ``near_next``: likeness to the edited
    text and to the next document. A null text counts as empty. Rows that repeat
    an id and its text count once.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("id", "text"))
    links = checkpointed(next_in_order(texts.select("id", "key", F.length("text").alias("n")).distinct()))
    repeated = links.count() < texts.count()
    # Both joins below use the same two columns, and so one shuffle of the texts.
    texts = texts.select("key", "text").repartition("key")
    if repeated:
        texts = texts.dropDuplicates(["key"])
    wanted = links.select(F.col("next_key").alias("key"), F.col("key").alias("for"), "id", F.floor(F.col("n") / 3).cast("int").alias("taken"))
    heads = texts.join(wanted, "key").select(F.col("for").alias("key"), "id", "taken", F.left("text", F.col("taken")).alias("head"), digests(F.col("text")).alias("next_keys"))
    edited = F.concat(F.left("text", F.length("text") - F.col("taken")), "head")
    return (
        texts.join(heads, "key")
        .select("id", F.length("text").alias("n_chars"), edited.alias("edited"), digests(F.col("text")).alias("keys"), "next_keys")
        .withColumn("edited_keys", digests(F.col("edited")))
        .withColumn("cells", sketch(F.col("keys")))
        .withColumn("edited_cells", sketch(F.col("edited_keys")))
        .select(
            F.col("id").alias(id_col), F.col("n_chars").cast("long").alias("n_chars"), "edited",
            written(F.col("cells")).alias("fingerprint"), written(F.col("edited_cells")).alias("edited_fingerprint"),
            likeness(F.col("keys"), F.col("edited_keys"), F.col("cells"), F.col("edited_cells")).alias("near_edited"),
            likeness(F.col("keys"), F.col("next_keys"), F.col("cells"), sketch(F.col("next_keys"))).alias("near_next"),
        )
    )
