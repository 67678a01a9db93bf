"""Turn the stored documents into training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes
every stage's result as Parquet and gives it to the next, so that a lost executor
never costs more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm.mixing import mix_sources, take_copies
from scour.llm.near_copies import keep_one_of_each
from scour.llm.packing import pack_documents
from scour.llm.pseudonyms import pseudonymise
from scour.llm.queries import PSEUDONYM_KEY
from scour.llm.toxicity import fit_tagger, toxicity
from scour.session import new_output_path, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    tagger = fit_tagger(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity(tagger, F.col("text"))["score"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return keep_one_of_each(docs, words=3, radius=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal numbers and dates."""
    text = pseudonymise(F.col("text"), spark.conf.get(PSEUDONYM_KEY, ""))["text"]
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the weighted mix of sources takes it."""
    return take_copies(mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences: which words of which document go where."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_output_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
