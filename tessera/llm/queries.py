"""Whole-corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.chat import Tokenizer, format_conversations, read_conversations
from tessera.llm.divergence import compare_sources
from tessera.llm.language import identify, train
from tessera.llm.licenses import PHRASES, scan_licenses
from tessera.llm.merkle import proof_digest, prove_rows, root_from, row_digest
from tessera.llm.mixing import add_copies, plan_mix, text_size
from tessera.llm.quality import score_quality
from tessera.llm.repeats import find_repeats
from tessera.llm.rules import BASE, DEFAULT, is_rejected, measure
from tessera.llm.secrets import made_up_findings, scan_secrets, train_forest
from tessera.llm.simhash import near_duplicates
from tessera.llm.warc import read_records, write_archives
from tessera.llm.winnowing import find_passages
from tessera.session import scratch_dir, written

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near-duplicates it belongs to."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = near_duplicates(documents, shingle=3, distance=3, keep=["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how many of its words lie in passages of ten words or more that the benchmark has too."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_passages(documents, benchmark, window=10, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality, learned from heuristics that vote on all documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_quality(documents.select("doc_id", "text")).select("doc_id", "label", "quality", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its language, learned from three quarters of the labelled documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licenses it mentions, and where the short phrases that name one stand."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    named = F.filter("places", lambda p: p.exact & p.label.isin([t.label for t in PHRASES]))
    starts = F.transform(named, lambda p: p.start)
    joined = lambda places: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))))
    return scan_licenses(documents).select(
        "doc_id",
        "n_words",
        F.size(named).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p.containment)), F.lit(0.0)).alias("score"),
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its measurements, the rules it fails as bits, and the verdict of the current policy."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ledger = measure(documents).drop("text")
    return ledger.withColumn("base_failed", is_rejected(BASE)).withColumn("kept", ~is_rejected(DEFAULT))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, with sources weighing 3, 1 and 2 in turn."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = written(documents.select("doc_id", "source", text_size(F.col("text")).alias("size")), "sizes")
    taken = add_copies(sizes, plan_mix(sizes, turn_weights(sizes), share=1.5, max_epochs=2))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def turn_weights(documents: DataFrame) -> DataFrame:
    """Weights 3, 1 and 2 in turn for the sources in order, null last."""
    sources = documents.select("source").distinct()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    return sources.withColumn("weight", F.when(turn == 1, 3).when(turn == 2, 1).otherwise(2))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the strings in it that could be credentials, and which of them are."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    found = scan_secrets(documents, train_forest(made_up_findings(spark)))
    secrets = F.filter("findings", lambda f: f.is_secret)
    return found.select("doc_id", F.size("findings").alias("n_candidates"), F.size(secrets).alias("n_secrets"), "findings")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to WARC archives and return what every record says when read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = scratch_dir(spark, "warc")
    kind = pages.schema["page_id"].dataType
    records = read_records(write_archives(pages, folder), folder)
    return records.select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and return what every one of them says when read back from its tokens."""
    tokenizer = Tokenizer()
    read = read_conversations(*format_conversations(conversations, tokenizer), tokenizer)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its proof in the dataset's Merkle tree, and whether an audit finds it unchanged.

    The audit takes a copy of the documents in which a fifth, picked by a checksum of their ids, has lost its
    capitals, and works out the root from each copy and the original's proof.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    proven = prove_rows(documents, F.col("source"), F.col("doc_id"), digest(F.col("text")), [F.col("doc_id"), digest(damaged).alias("found")])
    folded = proven.withColumn("folded_root", root_from(F.col("found"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every source differs from each other one of its language, and the terms that set it apart."""
    return compare_sources(spark.read.parquet(f"{data_dir}/documents.parquet"), min_docs=30, top=50)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what is left of it without the passages of 400 bytes or more that occur twice."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_repeats(documents, length=400).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, run: n + run.end - run.start).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
