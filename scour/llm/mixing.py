"""Mix sources to target weights by systematic sampling.

A source's target is its share of the corpus by weight. Every document of a
source is expected to be taken target / source size times. Documents are laid
on a line in order of size, each as long as its expected copies; one random
offset per source sets marks one unit apart, and a document is taken once for
every mark that it covers. As neighbours on the line have like sizes, the words
taken stay within about one largest document of the target. Where a few long
documents make up a source, that is still much, so of several random offsets
each source uses the one that comes nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.llm.shared import checkpointed, row_hash, word_count

#: Documents of one source and size are numbered in so many separate groups.
BUCKETS = 256
#: Random offsets that each source chooses from.
OFFSETS = 16


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Target words of each source.

    ``sources`` holds one row per source: ``key`` (sorts as the sources do) and
    ``source_size``. Sources get ``weights`` in turn, repeating. A target stops at
    ``max_repeats`` times the source's size, and what is cut off goes to the
    other sources by weight, until none is above. Equivalently, every target is
    min(limit, level * weight) for the one level at which targets add up to all
    words; the level follows from running sums in order of limit / weight.
    """
    everything = Window.partitionBy()
    by_fullness = Window.orderBy("_full_at", "key")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_n") % len(weights) + 1)
    upto = by_fullness.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / (
        F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    )
    return (
        sources.withColumn("_n", (F.row_number().over(Window.orderBy("key")) - 1).cast("int"))
        .withColumn("_w", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_full_at", F.col("_limit") / F.col("_w"))
        .withColumn("_total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_level", level)
        # The first source that the level leaves below its limit, and all after it, are not cut.
        .withColumn("_below", F.max(F.when(F.col("_level") < F.col("_full_at"), 1).otherwise(0)).over(upto))
        .withColumn("_open_level", F.min(F.when(F.col("_below") == 1, F.struct("_full_at", "key", "_level"))).over(everything)["_level"])
        .select("key", "source_size", F.when(F.col("_below") == 1, F.col("_open_level") * F.col("_w")).otherwise(F.col("_limit")).alias("target"))
    )


def marks(offset: Column, rate: Column, start: Column, n: Column) -> Column:
    """Marks that ``n`` documents cover from place ``start`` of the line on."""
    return F.floor(offset + rate * (start + n)) - F.floor(offset + rate * start)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: float = 3,
    seed: int = 42,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc`` (struct of the columns to
    ``carry``, all by default; texts that aren't carried aren't shuffled), ``size``
    (words), ``source_size``, ``target`` (words wanted of its source) and
    ``copies``. A null source is a source of its own, sorted last; null and empty
    texts have size 0 and are taken as often as others of their source; a source
    without words gets no copies. Reruns on the same rows agree; repeated rows
    are counted one by one. An empty table gives an empty result.
    """
    source = F.col(f"`{source_col}`")
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"),
        F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source.cast("string"))).alias("key"),
        word_count(F.col(f"`{text_col}`")).alias("size"),
        F.pmod(F.xxhash64(F.col(f"`{id_col}`")), F.lit(BUCKETS)).cast("int").alias("bucket"),
        F.col(f"`{id_col}`").alias("id"),
        row_hash(docs).alias("tie"),
    )
    counts = checkpointed(sized.groupBy("key", "size", "bucket").agg(F.count("*").alias("n")))
    by_size = counts.groupBy("key", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(by_size.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, max_repeats)

    def before(*keys: str, order: str):
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(w), F.lit(0))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sizes = by_size.withColumn("smaller", before("key", order="size")).join(targets, "key").withColumn("rate", rate)
    # Multiples of 1/1024, so that adding them to whole expected copies is exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("key")) + F.col("try") * F.lit(1024 // OFFSETS), F.lit(1024)) / 1024
    words = F.col("size") * marks(F.col("offset"), F.col("rate"), F.col("smaller"), F.col("n"))
    offsets = (
        sizes.withColumn("try", F.explode(F.sequence(F.lit(0), F.lit(OFFSETS - 1))))
        .withColumn("offset", offset)
        .groupBy("key", "try", "offset")
        .agg(F.abs(F.sum(words) - F.first("target")).alias("miss"))
        .groupBy("key")
        .agg(F.min_by("offset", F.struct("miss", "try")).alias("offset"))
    )
    starts = (
        counts.withColumn("in_size", before("key", "size", order="bucket"))
        .join(sizes.drop("n").join(offsets, "key"), ["key", "size"])
        .select("key", "size", "bucket", (F.col("smaller") + F.col("in_size")).alias("start"), "source_size", "target", "rate", "offset")
    )
    place = F.row_number().over(Window.partitionBy("key", "size", "bucket").orderBy("id", "tie")) - 1
    copies = marks(F.col("offset"), F.col("rate"), F.col("start") + F.col("place"), F.lit(1))
    return (
        sized.withColumn("place", place)
        .join(starts, ["key", "size", "bucket"])
        .select("doc", "size", "source_size", "target", F.least(copies, F.ceil("rate")).cast("int").alias("copies"))
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: every document repeated as often as it is taken."""
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
