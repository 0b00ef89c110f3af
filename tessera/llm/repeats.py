"""Long passages that occur more than once in a corpus, found by prefix-free parsing.

Every text is cut into phrases where a rolling hash triggers: each stretch of ``length`` bytes belongs to the
smallest hash near its start, its anchor, and all neighbouring stretches with one anchor form a phrase. Phrases
overlap by a stretch, so each stretch lies in one phrase whole, and equal stretches lie at the same distance from
equal anchors. What repeats is therefore known from the dictionary of distinct phrases and their number in the
parse: a phrase that occurs twice repeats as a whole. Different phrases can share stretches too, if they have
the same text after their anchors. Those are put in order twice, by what stands before the anchor, read
backwards, and by what follows it. The two orders combined show the stretches that are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import texts
from tessera.session import written

#: Of so many sixteenths of a stretch the anchor is chosen, and as much as is left follows every anchor.
REACH = 10
#: Bytes that the rolling hash covers.
GRAM = 8
#: Phrases that one task puts in order, on average.
BATCH = 20_000
#: Phrases with more places than this after the same anchor are compared by digests of their stretches instead.
CROWD = 10_000
SPANS = "array<struct<start:bigint,end:bigint>>"


def find_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Mark every byte of ``text`` that is covered by a string of ``length`` bytes which also starts elsewhere.

    Elsewhere is any other place in any text, the same one included, and the two may overlap. The result has all
    rows and columns with ``removed``, the places of the marked runs in bytes (start, end), and ``kept``, the
    bytes that are left; input columns of these names are replaced. A null text counts as empty. Repeated rows
    repeat each other's text. ``length`` must be 32 or more.
    """
    if length < 32:
        raise ValueError("length must be at least 32")
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("removed", "kept")]
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    told = documents.select(F.struct(*rest).alias("row"), content.alias("content")).withColumn("of", F.unhex(F.md5("content")))

    phrases = written(_parse(told.select("of", "content").where(F.octet_length("content") >= length), length), "phrases")
    shared = phrases.groupBy("core").agg(F.count("*").alias("places"), (F.min("phrase") != F.max("phrase")).alias("varied"))
    # Written first, so that Spark can split the phrases of a common anchor among tasks.
    known = written(phrases.join(written(shared.where(F.col("places") > 1), "anchors"), "core"), "phrases")
    place = F.struct("of", "start", "anchor", "end")
    dictionary = known.groupBy("core", "phrase").agg(
        (F.count("*") > 1).alias("repeats"), F.min(place).alias("at"), F.first("varied").alias("varied"), (F.first("places") > CROWD).alias("crowded")
    )
    dictionary = written(dictionary, "dictionary")

    whole = dictionary.where("repeats").select("core", "phrase", F.lit(0).alias("first"), (F.col("at.end") - F.col("at.start")).alias("last"))
    spelled = written(_spell(dictionary.where("varied"), told.select("of", "content"), length), "dictionary")
    marks = whole.union(_in_order(spelled.where(~F.col("crowded")), length)).union(_by_digest(spelled.where("crowded"), length))

    span = F.struct((F.col("start") + F.col("first")).cast("bigint").alias("start"), (F.col("start") + F.col("last") + length).cast("bigint").alias("end"))
    spans = written(known.join(marks, ["core", "phrase"]).groupBy("of").agg(F.collect_set(span).alias("spans")), "spans")
    cut = told.join(spans, "of", "left").select("row", _cut_out(F.col("content"), F.col("spans")).alias("cut"))
    return cut.select("row.*", "cut.removed", "cut.kept")


def cut_phrases(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each phrase's first and last start of a stretch, and its anchor."""
    starts, reach = len(text) - length + 1, length * REACH // 16
    grams = np.ndarray(starts + reach, "<u8", text, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    keys = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    # The least of every reach + 1 keys: from its start to the end of its row, and from there on.
    width = reach + 1
    rows = np.full((-(-len(keys) // width), width), np.iinfo(np.uint64).max)
    rows.reshape(-1)[: len(keys)] = keys
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(rows, axis=1).reshape(-1)
    anchors = (np.minimum(ahead[:starts], behind[reach : reach + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    last = np.append(np.flatnonzero(np.diff(anchors)), starts - 1)
    return np.append(0, last[:-1] + 1), last, anchors[last]


def _parse(told: DataFrame, length: int) -> DataFrame:
    """All phrases of all texts: where they are, and hashes of the whole phrase and of what must follow its anchor."""
    core = length - length * REACH // 16

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for of, text in zip(batch["of"], texts(batch["content"])):
                start, end, anchor = cut_phrases(text, length)
                after = np.fromiter((digest(text[a : a + core]) for a in anchor.tolist()), np.uint64, len(anchor))
                whole = np.fromiter((digest(text[s : e + length]) for s, e in zip(start.tolist(), end.tolist())), np.uint64, len(anchor))
                columns = [start.astype(np.int32), anchor.astype(np.int32), end.astype(np.int32), after.view(np.int64), whole.view(np.int64)]
                yield pa.record_batch([pa.repeat(of, len(start)), *map(pa.array, columns)], ["of", "start", "anchor", "end", "core", "phrase"])

    return told.mapInArrow(parse, "of binary, start int, anchor int, end int, core bigint, phrase bigint")


def _spell(dictionary: DataFrame, told: DataFrame, length: int) -> DataFrame:
    """The text of every phrase, before and after its anchor."""
    places = dictionary.groupBy("at.of").agg(F.collect_list(F.struct("core", "phrase", "repeats", "crowded", "at.start", "at.anchor", "at.end")).alias("phrases"))

    def spell(p: Column) -> Column:
        before = F.substring("content", p.start + 1, p.anchor - p.start)
        after = F.substring("content", p.anchor + 1, p.end + length - p.anchor)
        return F.struct(p.core.alias("core"), p.phrase.alias("phrase"), p.repeats.alias("repeats"), p.crowded.alias("crowded"), before.alias("before"), after.alias("after"))

    found = told.join(written(places, "places"), "of").select(F.inline(F.transform("phrases", spell)))
    # Copies of one text spell the same phrases.
    first = F.first(F.struct("repeats", "crowded", "before", "after")).alias("said")
    return found.groupBy("core", "phrase").agg(first).select("core", "phrase", "said.*")


def ordered(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each string's place in order, and by place how much a string has in common with the one before, up to ``width``."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    table = np.frombuffer(b"".join(strings[i][:width].ljust(width, b"\0") for i in order), np.uint8).reshape(-1, width)
    sizes = np.array([min(len(strings[i]), width) for i in order])
    differ = table[1:] != table[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return rank, np.append(-1, np.minimum(common, np.minimum(sizes[1:], sizes[:-1])))


def _in_order(spelled: DataFrame, length: int) -> DataFrame:
    """Starts of stretches that several phrases share, from the order of what precedes and what follows the anchors."""

    def compare(rows: pa.Table) -> pa.Table:
        before, after = rows["before"].to_pylist(), rows["after"].to_pylist()
        most = np.array([len(b) for b in before])
        least = np.array([length - len(a) for a in after])
        (rank_before, common_before), (rank_after, common_after) = ordered([b[::-1] for b in before], length), ordered(after, length)
        who, where = [], []
        for distance in range(max(0, int(least.min())), int(most.max()) + 1):
            there = np.flatnonzero((least <= distance) & (distance <= most))
            same_before = np.cumsum(common_before < distance)[rank_before[there]]
            same_after = np.cumsum(common_after < length - distance)[rank_after[there]]
            _, kind, times = np.unique(same_before * (len(before) + 1) + same_after, return_inverse=True, return_counts=True)
            who.append(there[times[kind] > 1])
            where.append(most[who[-1]] - distance)
        who, where = np.concatenate(who), np.concatenate(where)
        new = ~rows["repeats"].to_numpy()[who]
        place = np.sort(who[new] * (length + 1) + where[new])
        begins = np.append(True, np.diff(place) != 1)[: len(place)]
        ends = np.append(begins[1:], True)[: len(place)]
        phrase = pa.array(place[begins] // (length + 1))
        runs = [pa.array((place[edge] % (length + 1)).astype(np.int32)) for edge in (begins, ends)]
        return pa.table([rows["core"].take(phrase), rows["phrase"].take(phrase), *runs], ["core", "phrase", "first", "last"])

    batches = spelled.count() // BATCH + 1
    together = spelled.groupBy(F.pmod("core", F.lit(batches)).alias("batch"))
    return together.applyInArrow(compare, "core bigint, phrase bigint, first int, last int")


def _by_digest(spelled: DataFrame, length: int) -> DataFrame:
    """The same for anchors whose phrases are too many for one task: equal stretches have equal digests."""
    text = F.concat("before", "after")
    stretch = lambda i: F.struct(i.alias("first"), F.unhex(F.md5(F.substring(F.col("text"), i + 1, F.lit(length)))).alias("digest"))
    starts = F.sequence(F.lit(0), F.octet_length("text") - length)
    stretches = written(spelled.withColumn("text", text).select("core", "phrase", "repeats", F.inline(F.transform(starts, stretch))), "stretches")
    several = stretches.groupBy("digest").agg(F.count("*").alias("times")).where(F.col("times") > 1)
    return stretches.where(~F.col("repeats")).join(several, "digest", "left_semi").select("core", "phrase", "first", F.col("first").alias("last"))


def _cut_out(content: Column, spans: Column) -> Column:
    """The bytes outside ``spans``, and the spans joined where they touch."""

    def one(text: bytes, spans: list[dict]) -> dict:
        runs, kept, at = [], [], 0
        for start, end in sorted((s["start"], s["end"]) for s in spans):
            if runs and start <= runs[-1]["end"]:
                runs[-1]["end"] = max(end, runs[-1]["end"])
            else:
                runs.append({"start": start, "end": end})
        for run in runs:
            kept.append(text[at : run["start"]])
            at = run["end"]
        return {"removed": runs, "kept": b"".join([*kept, text[at:]])}

    run = pa.struct({"start": pa.int64(), "end": pa.int64()})

    @F.arrow_udf(f"struct<removed:{SPANS},kept:binary>")
    def of(content: pa.Array, spans: pa.Array) -> pa.Array:
        found = [one(text, places or []) for text, places in zip(texts(content), spans.to_pylist())]
        return pa.array(found, pa.struct({"removed": pa.list_(run), "kept": pa.binary()}))

    return of(content, spans)
