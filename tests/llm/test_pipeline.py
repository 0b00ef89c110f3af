"""The stages that prepare a corpus, one by one and in turn, on a small corpus with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.session import scratch_dir

ENGLISH = "the house and this river were with that which from there when would about people water little under light through".split()
GERMAN = "das haus und dieser fluss waren mit jenem welche von dort wenn würde über leute wasser kleine unter licht durch".split()
# Made up: never a valid credential.
KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
PASSAGE = "seven green lanterns hang above the old harbour gate every winter evening"


def prose(words: list[str], seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


def corpus() -> list[tuple]:
    rows = [(i, prose(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de", "web" if i % 3 else None) for i in range(40)]
    return rows + [
        (100, None, "en", "web"),
        (101, "", None, None),
        (102, "12 + 30 = 42", "en", "web"),
        (103, prose(ENGLISH, 103), None, "web"),  # its language is not given
        (104, prose(ENGLISH, 103) + " the", "en", "web"),  # a near copy of the one before
        (104, prose(ENGLISH, 103) + " the", "en", "web"),  # a repeated row
        (105, f"{prose(ENGLISH, 105)} {PASSAGE.upper()}, {prose(ENGLISH, 106)}", "en", "books"),
        (106, f'{prose(ENGLISH, 107)} token = "{KEY}" {prose(ENGLISH, 108)}', "en", "books"),
        (107, prose(GERMAN, 109, 60000), "de", "books"),
        (None, prose(GERMAN, 110), "de", "books"),
    ]


@pytest.fixture(scope="module")
def folder(spark) -> str:
    path = scratch_dir(spark, "corpus")
    documents = spark.createDataFrame(corpus(), "doc_id bigint, text string, lang string, source string")
    documents.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(f"{path}/documents.parquet")
    # The item of one word occurs in all English documents.
    spark.createDataFrame([(1, PASSAGE), (2, None), (3, "river")], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_whole_pipeline(spark, folder):
    mixed = corpus_pipeline.run(spark, folder).collect()
    found = {r.doc_id: r for r in mixed}
    assert not set(found) & {100, 101, 102, 104, 105}
    assert all(r.copies in (1, 2) for r in mixed)
    assert len(mixed) == len(found)
    assert all(KEY not in r.text and r.n_chars == len(r.text) for r in mixed)


@pytest.mark.parametrize(
    "stage, gone",
    [("language", {100, 101, 102}), ("near_duplicates", {104}), ("decontamination", {105}), ("secrets", set())],
)
def test_stage_drops_only_what_it_should(spark, folder, stage, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    given = {row[0] for row in corpus()}
    if stage == "near_duplicates":  # texts without words are alike too
        gone = gone | {101}
    assert given - ids == gone
    if stage == "language":
        assert {r.lang for r in kept.where("doc_id = 103").collect()} == {"en"}


def test_documents_without_any_language_are_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {row[0] for row in corpus()} - {r.doc_id for r in kept.collect()} == {100, 101, 102}


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_takes_empty_tables_and_clashing_columns(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    run = dict(corpus_pipeline.STAGES)[stage]
    assert run(spark, docs.limit(0), folder).count() == 0
    clashing = ["size", "copies", "target", "weight", "fingerprint", "component_id", "is_kept", "n_hit", "items", "hash", "findings", "redacted", "node", "root", "_found", "found", "row", "doc", "n_words", "spans", "sets"]
    more = docs.select("*", *[F.lit("x").alias(name) for name in clashing])
    kept = run(spark, more, folder)
    assert kept.count() == run(spark, docs, folder).count()
    if stage != "mixing":
        assert kept.columns == more.columns
        assert kept.select(clashing).distinct().collect() == [("x",) * len(clashing)]
