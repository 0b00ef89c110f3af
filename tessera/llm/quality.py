"""Quality classifier that needs no labelled documents.

Simple heuristics vote on every document: good, bad, or no opinion. They overlap and err, and
expectation-maximisation estimates from their agreement alone how often each is right. What it then holds
likely for each document is the target on which a linear scorer over hashed trigrams is fitted; the scorer
judges every document, also those on which the heuristics have no say.
"""

from __future__ import annotations

import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.linear import features, fit, matrix, sample, sigmoid, trigrams
from tessera.llm.words import VISIBLE, texts

GOOD, BAD, SILENT = 1, 0, -1
#: Common short words of German, English, French and Spanish.
FUNCTION_WORDS = frozenset("a als an and auf be de del den der des die du el en et for in is it la las le les los mit of on por que se sur the to un und une von y zu".encode().split())
#: Documents of each predicted class that the scorer is fitted on, about.
SAMPLE_PER_CLASS = 2000
#: Bytes from which on the scorer's view of a text counts in full; that of a shorter one counts in proportion.
FULL_EVIDENCE = 1000

CAPITALS = string.ascii_uppercase.encode()
LETTERS = string.ascii_letters.encode()
SIGNS = string.punctuation.encode()
SYMBOLS = b"#*$%&|<>{}[]~^=\\!"


def votes(text: bytes) -> list[int]:
    """The opinion of each heuristic on a text; a text of fewer than five words gets none.

    The first looks for ordinary sentences, which all other kinds of text lack, so it overlaps with each
    of the others; they only speak when they see what they look for. In a language whose words it does not
    know, it goes by short words that the text repeats, and never takes their absence for a fault.
    """
    words = VISIBLE.findall(text)
    n = len(words)
    if n < 5:
        return [SILENT] * 6
    distinct = Counter(words)
    common = sum(distinct[w] for w in FUNCTION_WORDS & distinct.keys()) / n
    capitals, letters = len(text) - len(text.translate(None, CAPITALS)), len(text) - len(text.translate(None, LETTERS))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    bad = [
        capitals > 0.5 * letters,
        symbols > 0.3 * n,
        sum(map(eq, words, words[1:])) > 0.2 * n,
        len(distinct) < 0.5 * n**0.8,
        len(set(lines)) < 0.6 * len(lines),
    ]
    return [_sentences(distinct, n, common), *(BAD if b else SILENT for b in bad)]


def _sentences(distinct: Counter, n: int, common: float) -> int:
    """The first opinion of :func:`votes`, on a text of ``n`` words of which ``common`` is the share of known short ones."""
    if common > 0.12:
        return GOOD
    if n < 40:
        return SILENT
    short = ((w.decode(errors="ignore"), k) for w, k in distinct.items() if k > 1 and len(w) <= 9)
    if sum(k for w, k in short if len(w) <= 3 and w.isalpha() and w == w.lower()) > 0.12 * n:
        return GOOD
    known = sum(k for w, k in distinct.items() if w.strip(SIGNS).lower() in FUNCTION_WORDS)
    return BAD if common < 0.04 <= known / n else SILENT


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray, float]:
    """Each voter's chance to vote (silent, bad, good) given a bad or a good document; each pattern's chance
    to be good; and the share of good documents.

    ``patterns`` has one row for each distinct list of votes, seen ``counts`` times. It starts from the
    majority vote, which also settles which class is the good one.
    """
    seen = (patterns[:, :, None] == np.array([SILENT, BAD, GOOD])).astype(float)
    balance = seen[:, :, 2].sum(1) - seen[:, :, 1].sum(1)
    good = sigmoid(balance)
    for _ in range(rounds):
        share = float((counts * good).sum() / counts.sum())
        chances = []
        for weight in (counts * (1 - good), counts * good):
            hits = np.einsum("p,pvo->vo", weight, seen) + 0.5
            chances.append(hits / hits.sum(1, keepdims=True))
        odds = np.einsum("pvo,vo->p", seen, np.log(chances[1]) - np.log(chances[0]))
        good = sigmoid(odds + np.log(max(share, 1e-9)) - np.log(max(1 - share, 1e-9)))
    return np.array(chances), good, share


def score_quality(documents: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every document of ``documents`` (with ``text``) and say whether to keep it.

    The result has all rows and columns with ``label`` (the chance to be good that the heuristics give,
    from 0 to 1), ``quality`` (the chance after the scorer has seen the whole text) and ``kept`` (quality of
    at least 0.5); input columns of these names are replaced. Votes are counted over all documents; the
    scorer is fitted on about ``per_class`` of each class, which weigh alike, so its odds multiply those of
    the label. A null text is an empty one. If the votes show a single class, the label decides alone.
    """
    text = F.col("text")
    tally = documents.select(_votes(text).alias("votes")).groupBy("votes").count().collect()
    if not tally:
        patterns, good = np.empty((0, 6), int), np.empty(0)
    else:
        patterns = np.array([row["votes"] for row in tally])
        _, good, _ = estimate_accuracies(patterns, np.array([row["count"] for row in tally], float))
    labels = {tuple(p): float(g) for p, g in zip(patterns.tolist(), good)}

    spoken = documents.select("text", _votes(text).alias("votes")).where(F.exists("votes", lambda v: v != SILENT))
    judged = spoken.select("text", _label(F.col("votes"), labels).alias("label")).withColumn("good", F.col("label") >= 0.5)
    rows = sample(judged, text, "good", per_class).select("label", features(text).alias("x")).toArrow()
    target = rows.column("label").to_numpy()
    weights = None
    if len(target) and (target >= 0.5).any() and (target < 0.5).any():
        weights = fit(matrix(rows.column("x")), target, hinge=False)

    @F.arrow_udf("struct<label:double,quality:double>")
    def judge(column: pa.Array) -> pa.Array:
        out = []
        for t in texts(column):
            opinion = votes(t)
            label = labels.get(tuple(opinion), 1.0)
            held = float(np.clip(np.log(label + 1e-9) - np.log(1 - label + 1e-9), -5, 5))
            seen = 0.0 if weights is None else min(1.0, len(t) / FULL_EVIDENCE) * (weights[:-1] @ trigrams(t) + weights[-1])
            out.append({"label": label, "quality": float(sigmoid(held + seen))})
        return pa.array(out, pa.struct({"label": pa.float64(), "quality": pa.float64()}))

    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("label", "quality", "kept")]
    judged = documents.select(*rest, judge(text).alias("_judged"))
    return judged.select(*rest, "_judged.label", "_judged.quality", (F.col("_judged.quality") >= 0.5).alias("kept"))


def _votes(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([votes(t) for t in texts(column)], pa.list_(pa.int32()))

    return of(text)


def _label(opinion: Column, labels: dict[tuple[int, ...], float]) -> Column:
    @F.arrow_udf("double")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([labels.get(tuple(v), 1.0) for v in column.to_pylist()], pa.float64())

    return of(opinion)
