"""Each corpus operator applied to the stored tables: job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm.fingerprints import compare_with_edits
from scour.llm.main_text import fit_weights, main_text_column
from scour.llm.minhash import near_duplicates
from scour.llm.mixing import mix_sources
from scour.llm.near_copies import near_copy_groups
from scour.llm.neighbours import nearest_neighbours
from scour.llm.packing import pack_documents
from scour.llm.pseudonyms import pseudonymise
from scour.llm.secret_scan import ACCESS_KEY, ASSIGNED, HEX, find_secrets, written
from scour.llm.toxicity import fit_tagger, toxicity
from scour.llm.whitening import whiten
from scour.session import read_table

#: Session setting with the secret key of pseudonyms.
PSEUDONYM_KEY = "spark.scour.pseudonym.key"


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, carry=["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_copy_groups(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2,048 words filled from all documents."""
    return pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic words of every document; a fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    tagger = fit_tagger(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (
        docs.select("doc_id", held_out.alias("held_out"), toxicity(tagger, F.col("text")).alias("found"))
        .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")
    )


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal numbers and dates replaced by pseudonyms.

    The key comes from the session setting ``PSEUDONYM_KEY``. Without it values
    stay linked, but anyone can undo the permutation.
    """
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", pseudonymise(F.col("text"), spark.conf.get(PSEUDONYM_KEY, "")).alias("new")).select("doc_id", "new.*")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: places of all, and counts and a digest of the basic kinds."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    basic = (ASSIGNED.kind, ACCESS_KEY.kind, HEX.kind)
    kinds = F.array_join("spans.kind", ",")
    counts = [F.regexp_count(kinds, F.lit(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    digest = F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256)
    return found.select(F.col("id").alias("doc_id"), *counts, digest.alias("base_sha256"), written(F.col("spans")).alias("spans"))


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    pages = read_table(spark, data_dir, "pages")
    text = main_text_column(F.col("html"), fit_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, and how alike they are."""
    compared = compare_with_edits(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four largest whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents with nearly the same word shingles that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
