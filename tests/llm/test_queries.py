"""Whole-corpus jobs on small tables with odd rows, against plain Python."""

from __future__ import annotations

import os
import random
import re
from base64 import b32encode
from hashlib import sha1, sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import queries
from tessera.session import scratch_dir

LETTERS, VISIBLE = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), re.compile(r"[^\x20\x09-\x0D]+")
DRAW = random.Random(11)
WORDS = [f"word{i}" for i in range(40)] + ["Über", "日本"]
ITEMS = [(i, " ".join(DRAW.choices(WORDS, k=n))) for i, n in enumerate((25, 12, 10, 9, 3, 1))] + [(None, "lonely item"), (7, None), (8, "")]
ITEMS += [(20 + i, f"{ITEMS[0][1]} ending {i}") for i in range(5)]


def lower(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def documents() -> list[tuple]:
    texts = [None, "", " \n\t", "½ ² 12", "CC BY and the general public license", ITEMS[4][1].upper()]
    for i in range(60):
        item = DRAW.choice(ITEMS)[1] or ""
        part = item.split()[DRAW.randrange(3) :]
        texts.append(" ".join(DRAW.choices(WORDS, k=DRAW.randrange(60)) + part + DRAW.choices(WORDS, k=DRAW.randrange(60))))
    return [(i, text, "en", f"s{i % 4}" if i % 5 else None, "x", 1) for i, text in enumerate([*texts, texts[9]])]


DOCUMENTS = documents()


@pytest.fixture(scope="module")
def folder(spark) -> str:
    path = scratch_dir(spark, "jobs")
    spark.createDataFrame(DOCUMENTS, "doc_id bigint, text string, lang string, source string, n_words string, size int").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(1, "u", "<p>a"), (2, None, "<p>a"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 50000), (0, "u", "é" * 50000)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def rows(table) -> list[tuple]:
    return sorted(tuple(r) for r in table.collect())


def test_benchmark_overlap(spark, folder):
    windows = {}
    for item, text in ITEMS:
        words = LETTERS.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    want = []
    for doc, text, *_ in DOCUMENTS:
        words = LETTERS.findall(lower(text))
        hit, items = set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= of
        named = sorted(str(i) for i in items if i is not None)
        want.append((doc, len(words), len(hit), len(named), sha256(",".join(named).encode()).hexdigest(), bool(hit)))
    assert rows(queries.benchmark_overlap(spark, folder)) == want


def test_documents_without_letters_have_no_language(spark, folder):
    found = {r.doc_id: r.lang_pred for r in queries.document_languages(spark, folder).collect()}
    assert {doc for doc, lang in found.items() if lang == "und"} == {0, 1, 2, 3}


def test_mix_keeps_the_limit_on_copies(spark, folder):
    sizes = {doc: len(VISIBLE.findall(text or "")) for doc, text, *_ in DOCUMENTS}
    got = queries.source_mix(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in got} == sizes
    assert all(r.taken <= 2 * r["size"] for r in got)
    sized = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", F.lit(0).cast("bigint").alias("size"))
    full = sized.union(sized.selectExpr("doc_id + 1000", "source", "5L"))
    plan = queries.plan_mix(full, queries.turn_weights(full), share=5, max_epochs=2)
    assert queries.add_copies(full, plan).agg(F.max("copies")).first()[0] == 2


def test_page_archive(spark, folder):
    digest = lambda text: b32encode(sha1(text.encode()).digest()).decode()
    want = [(0, 100000, digest("é" * 50000), "response", None), (1, 4, digest("<p>a"), "response", None), (2, 4, digest("<p>a"), "revisit", 1)]
    want += [(3, 0, digest(""), "response", None), (4, 0, digest(""), "revisit", 3), (5, 100000, digest("é" * 50000), "revisit", 0)]
    assert rows(queries.page_archive(spark, folder)) == want


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of vocabularies")
def test_chats_with_very_long_blanks(spark):
    text = "so" + " " * 1_000_000 + "far" + "\n" * 250_000
    talks = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text)], "conv_id int, turn int, role string, text string")
    read = queries.conversation_digests(talks).first()
    assert read.turns_sha256 == sha256(f"user\n{text}\nassistant\n{text}\n".encode()).hexdigest()
    assert (read.loss_chars, read.loss_sha256) == (len(text), sha256(text.encode()).hexdigest())
