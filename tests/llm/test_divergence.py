"""Differences between sources against sums over all terms in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import divergence
from tessera.llm.divergence import compare_sources

SCHEMA = "text string, lang string, source string, rank string, term int"


def expected(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    counts, docs, found = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source, *_ in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 1000000000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        sources = {s: shares(c) for (g, s), c in counts.items() if g == lang}
        whole = shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        for s, p in sources.items():
            pairs = [(o, sum(abs(p[t] - q[t]) for t in kept)) for o, q in sources.items() if o != s]
            terms = [(t, p[t] - whole[t]) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                found |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ordered)}
    return found


def corpus() -> list[tuple]:
    draw, words = random.Random(5), [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)] + ["Über", "día", "日本"]
    rows = []
    for i in range(400):
        lang, source = draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", "c", "Ä", None, "z"])
        own = words[len(source or "") + ord((source or "q")[0]) % 50 :]
        rows.append((" ".join(draw.choices(own, k=draw.choice([0, 3, 40]))).title(), lang, source, "x", i))
    return rows + [(None, "en", "silent", None, None), ("12 + 3", "none", "x", None, None), ("once", "none", "y", None, None), (rows[0][0], *rows[0][1:])] + [("only one source", "fi", "f", None, 0)] * 4


@pytest.mark.parametrize("block", [divergence.BLOCK, 50])
def test_differences_equal_sums_over_all_terms(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    rows = corpus()
    got = compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), min_docs=4, top=7).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {(r.lang, r.source, r.part, r["item"], r.value, r.rank) for r in got} == expected(rows, 4, 7)


def test_empty_table_has_no_differences(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0
