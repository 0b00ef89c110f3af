"""Benchmark passages in training documents, found by winnowing.

Of every ``w`` consecutive k-grams the smallest hash is kept as a fingerprint. Two texts that share
``w + k - 1`` words share that whole window of k-grams, and so the fingerprint: no shared passage of the
wanted length is missed, while about a third of the k-grams is kept. Fingerprints that documents and
benchmark have in common are extended word by word, and only runs of the full length count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import LETTERS, gram_hashes, texts, word_hashes
from tessera.session import written

#: Two to this power is the number of slots of the filter that spares documents' other fingerprints a
#: shuffle. It takes half a megabyte for a benchmark of any size; a larger one only fills it more.
FILTER_BITS = 22

PRINT = "struct<span:int,hash:bigint,start:bigint,before:int,words:array<binary>>"


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, keep: list[str] | None = None) -> DataFrame:
    """Mark the documents that contain a passage of the benchmark.

    A passage is ``window`` consecutive words of a benchmark ``text``; a text with fewer words is one
    passage, and one without words has none. Words are runs of letters, digits and characters beyond
    ASCII, with A-Z in lower case.

    The result has every row of ``documents`` with its columns (or those in ``keep``) and ``n_words``,
    ``n_hit`` (words inside any passage), ``items`` (sorted distinct item_ids, as text, whose passages
    occur) and ``spans`` (their places: start, end, in words); input columns of these names are replaced.
    A null text has no words. Repeated rows are judged each. Benchmark rows without an item_id count as
    hits but are not listed in ``items``. Without benchmark rows nothing is hit.
    """
    own = ["n_words", "n_hit", "items", "spans"]
    rest = [F.col(f"`{c}`") for c in keep or documents.columns if c not in own]
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), F.explode(_prints(F.col("text"), window, None).prints).alias("print")
    ).select("item", "print.*")
    items = written(items, "benchmark-prints")
    slots = {row.span: np.zeros(1 << FILTER_BITS, bool) for row in items.select("span").distinct().collect()}
    for span, taken in slots.items():
        column = items.where(F.col("span") == span).select(_slot(F.col("hash")).alias("slot")).distinct().toArrow().column(0)
        taken[column.to_numpy()] = True
    packed = {span: np.packbits(taken) for span, taken in slots.items()}

    marked = documents.select(F.struct(*rest).alias("doc"), F.monotonically_increasing_id().alias("row"), _prints(F.col("text"), window, packed).alias("found"))
    marked = written(marked, "document-prints")
    prints = marked.select("row", F.explode("found.prints").alias("print")).select("row", "print.*")
    # Items that share a passage are met once, as a set, however many they are.
    passages = items.groupBy("span", "hash", F.col("before").alias("item_before"), F.col("words").alias("item_words")).agg(F.array_sort(F.collect_set("item")).alias("members"))
    passages = written(passages.withColumn("set", F.xxhash64("members")), "passages")
    met = prints.join(passages.drop("members"), ["span", "hash"])
    run = _shared_run(F.col("words"), F.col("before"), F.col("item_words"), F.col("item_before"))
    runs = met.select("row", "set", "span", "start", run.alias("run")).where(F.col("run.length") >= F.col("span"))
    begin = F.col("start") - F.col("run.before")
    spans = runs.select("row", "set", F.struct(begin.alias("start"), (begin + F.col("run.length")).alias("end")).alias("span"))
    hits = written(spans.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans"), F.collect_set("set").alias("sets")), "hits")
    named = hits.select("row", F.explode("sets").alias("set")).join(passages.select("set", "members").distinct(), "set")
    named = named.groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("members")))).alias("items"))
    hits = hits.drop("sets").join(named, "row")
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.end - 1))))
    # Most documents have no fingerprint of the benchmark; they need not be shuffled for the join.
    suspect = F.size("found.prints") > 0
    clean = marked.where(~suspect).select("doc", "found", *[F.lit(None).cast(hits.schema[c].dataType).alias(c) for c in ("spans", "items")])
    return marked.where(suspect).join(hits, "row", "left").select("doc", "found", "spans", "items").union(clean).select(
        "doc.*",
        F.col("found.n_words").alias("n_words"),
        F.coalesce(F.size(covered), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
    )


def _slot(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - FILTER_BITS)


def winnow(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and hashes of the k-grams kept so that every ``span`` consecutive words keep one; and k."""
    k = span // 2 + 1
    w = span - k + 1
    grams = gram_hashes(hashes, k)
    n = len(grams) - w + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64), k
    least = grams[:n].copy()
    for i in range(1, w):
        np.minimum(least, grams[i : i + n], out=least)
    kept = np.zeros(len(grams), bool)
    for i in range(w):
        kept[i : i + n] |= grams[i : i + n] == least
    at = np.flatnonzero(kept)
    return at, grams[at], k


def _prints(text: Column, window: int, filters: dict[int, np.ndarray] | None) -> Column:
    """The number of words, and the fingerprints with the words around them that a passage may reach.

    Without ``filters`` the text is a benchmark item, whose span is its own length if that is below
    ``window``. With them it is a document, searched for each span that the benchmark has.
    """

    def one(text: bytes) -> dict:
        words = LETTERS.findall(text.lower())
        hashes = word_hashes(words)
        found = []
        for span in filters if filters is not None else [min(window, len(words))] if words else []:
            at, kept, k = winnow(hashes, span)
            if filters is not None:
                slot = (kept >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                held = (filters[span][slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
                at, kept = at[held], kept[held]
            for start, value in zip(at.tolist(), kept.view(np.int64).tolist()):
                first = max(0, start - (span - k))
                found.append({"span": span, "hash": value, "start": start, "before": start - first, "words": words[first : start + span]})
        return {"n_words": len(words), "prints": found}

    kind = f"struct<n_words:bigint,prints:array<{PRINT}>>"
    arrow = pa.struct(
        {
            "n_words": pa.int64(),
            "prints": pa.list_(pa.struct({"span": pa.int32(), "hash": pa.int64(), "start": pa.int64(), "before": pa.int32(), "words": pa.list_(pa.binary())})),
        }
    )

    @F.arrow_udf(kind)
    def of(column: pa.Array) -> pa.Array:
        return pa.array([one(t) for t in texts(column)], arrow)

    return of(text)


def _shared_run(a: Column, a_at: Column, b: Column, b_at: Column) -> Column:
    """How far two word lists agree around one place in each: words before it, and in all."""

    @F.arrow_udf("struct<before:int,length:int>")
    def of(a: pa.Array, a_at: pa.Array, b: pa.Array, b_at: pa.Array) -> pa.Array:
        out = []
        for x, i, y, j in zip(a.to_pylist(), a_at.to_pylist(), b.to_pylist(), b_at.to_pylist()):
            before = after = 0
            while before < min(i, j) and x[i - before - 1] == y[j - before - 1]:
                before += 1
            while after < min(len(x) - i, len(y) - j) and x[i + after] == y[j + after]:
                after += 1
            out.append({"before": before, "length": before + after})
        return pa.array(out, pa.struct({"before": pa.int32(), "length": pa.int32()}))

    return of(a, a_at, b, b_at)
