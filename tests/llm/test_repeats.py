"""Repeated passages against a comparison of all strings of the length."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from tessera.llm import repeats
from tessera.llm.queries import repeated_passages
from tessera.llm.repeats import find_repeats
from tessera.session import scratch_dir

SCHEMA = "doc_id int, text string, kept string, core int"


def expected(texts: list[str | None], length: int) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    found = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        found.append((len(t), sum(gone), spans, sha256(kept).hexdigest()))
    return found


def corpus(length: int) -> list[str | None]:
    draw = random.Random(3)
    prose = lambda n: "".join(draw.choices("abcdefgh äö日", k=n))
    shared = [prose(length * 3) for _ in range(3)]
    texts = [prose(draw.randrange(0, length * 4)) for _ in range(30)]
    for _ in range(60):  # passages that are cut out of the shared ones anywhere
        cut = sorted(draw.sample(range(length * 3), 2))
        texts.append(prose(draw.randrange(length)) + draw.choice(shared)[slice(*cut)] + prose(draw.randrange(length)))
    for _ in range(20):  # near copies
        copy = list(shared[0])
        copy[draw.randrange(len(copy))] = "X"
        texts.append("".join(copy))
    edge = prose(2000).encode()
    just = [prose(30) + edge[:n].decode(errors="ignore") + prose(30) for n in (length - 1, length - 1, length, length + 1)]
    return texts + just + [None, "", "x", "a" * (length + 5), "ab" * length, "b" * (length - 1), shared[1], shared[1], texts[0] + texts[0], " " * 3000]


@pytest.mark.parametrize("crowd", [repeats.CROWD, 3])
@pytest.mark.parametrize("length", [40, 400])
def test_equals_a_comparison_of_all_strings(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "BATCH", 50)
    texts = corpus(length)
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    want = expected(texts, length)
    if length == 400:
        path = scratch_dir(spark, "repeats")
        table.write.parquet(f"{path}/documents.parquet")
        assert [tuple(r)[1:] for r in sorted(repeated_passages(spark, path).collect())] == want
        return
    got = find_repeats(table, length)
    assert got.columns == ["doc_id", "text", "core", "removed", "kept"]
    for row, (n, gone, spans, kept) in zip(sorted(got.collect(), key=lambda r: r.doc_id), want):
        assert (sum(s.end - s.start for s in row.removed), len(row.removed), sha256(row.kept).hexdigest()) == (gone, spans, kept), row.doc_id


def test_empty_table_has_no_repeats(spark):
    assert find_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
