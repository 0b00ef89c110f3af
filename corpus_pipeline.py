"""Prepare a corpus for training: one stage after the other, each written before the next one starts.

Every stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before has kept and ``sf_dir`` the
folder with the other tables. All but the last return the columns of ``docs``; the last adds how often the mix
takes each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import UNKNOWN, identify, train
from tessera.llm.mixing import add_copies, plan_mix, text_size
from tessera.llm.queries import turn_weights
from tessera.llm.secrets import made_up_findings, scan_secrets, train_forest
from tessera.llm.simhash import near_duplicates
from tessera.llm.winnowing import find_passages
from tessera.session import written


def _row() -> Column:
    """A document as it came, out of the way of columns that an operator adds."""
    return F.struct("*").alias("row")


def _columns(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` out of ``row``, some of them changed."""
    return [changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language and write what the text says into ``lang``, where it is missing.

    A text without letters is in none. If no document has a language to learn from, all those with letters are
    kept as they are.
    """
    model = train(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(_row(), identify(F.col("text"), model).lang.alias("found")).where(F.col("found") != UNKNOWN)
    return found.select(_columns(docs, lang=F.coalesce("row.lang", "found")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates(docs.select(_row(), "doc_id", "text"), shingle=3, distance=3).where("is_kept").select(_columns(docs))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with the benchmark; shorter items are no reason to."""
    found = find_passages(docs.select(_row(), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)
    return found.where(~F.exists("spans", lambda s: s.end - s.start >= 10)).select(_columns(docs))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with credentials blanked out."""
    found = scan_secrets(docs.select(_row(), "text"), train_forest(made_up_findings(spark)))
    return found.select(_columns(docs, text=F.col("redacted"), n_chars=F.length("redacted").cast("bigint")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources have their target weights; those that the mix leaves out go."""
    sized = docs.withColumn("size", text_size(F.col("text")))
    sizes = written(sized.select("doc_id", "source", "size"), "sizes")
    return add_copies(sized, plan_mix(sizes, turn_weights(sizes), share=1.5, max_epochs=2)).where(F.col("copies") > 0)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the table ``documents`` and return the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
