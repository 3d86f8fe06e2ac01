"""Runnable corpus jobs: each takes a session and the folder holding the tables and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    line_dedup,
    lm_scoring,
    manifest,
    mixing,
    neighbours,
    phrases,
    pieces,
    private_data,
    quality,
    simhash,
    token_counts,
    warc,
)
from ledgerlens.llm.frames import table
from ledgerlens.session import new_folder


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from each document when sources have target weights."""
    return mixing.mixture(table(spark, folder, "documents"), weights=(5, 2, 1), passes=1.5, max_passes=2.0).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repetitions", "part")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like the good, non-toxic labelled ones than like the corpus as a whole."""
    good = table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return lm_scoring.with_losses(table(spark, folder, "documents"), good)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier in the corpus, and where those were."""
    return line_dedup.without_repeated_runs(table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text."""
    model = pieces.read_model()
    coded = pieces.encode(table(spark, folder, "documents").select("doc_id", "text"), model, decoded="decoded")
    return coded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    scored = quality.with_scores(docs.select("doc_id", "text"), quality.train(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=3, radius=3)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC files in the shared folder and tells what is read back for each."""
    archive = new_folder(spark, "archive")
    warc.write_archive(table(spark, folder, "pages"), archive)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    own = F.col("type") == "response"
    return warc.read_archive(spark, archive).select(
        page("record_id").alias("page_id"), F.when(own, F.octet_length("payload")).otherwise(F.col("size")).cast("long")
        .alias("payload_bytes"),
        F.when(own, warc.sha1_base32(F.col("payload"))).otherwise(F.substring_index("digest", ":", -1)).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), "file", "start")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Exact histogram of encoded lengths with what each context limit would keep."""
    return token_counts.length_histogram(table(spark, folder, "documents"), token_counts.read_ranks())


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Root hash of all documents and a proof for each, held against copies of which every seventh or so was altered."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0)
    rows = manifest.with_proofs(table(spark, folder, "documents"), received=manifest.leaf_hash(n_chars=F.col("n_chars") + altered))
    return rows.withColumn("folded_root", manifest.folded(F.col("received"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    found = private_data.with_spans(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    plain = F.filter("spans", lambda s: s["kind"].isin(*private_data.PLAIN_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in private_data.PLAIN_KINDS],
                        F.sha2(private_data.as_text(plain), 256).alias("base_sha256"),
                        private_data.as_text(F.col("spans")).alias("spans"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    return phrases.collocations(table(spark, folder, "documents"), support=100, longest=5, top=2000)
