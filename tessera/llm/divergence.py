"""How the sources of each language differ in the terms they use.

Every (language, source) group has a smoothed share of each term, in billionths. Two groups differ by the sum of
the differences of their shares over all terms of the language. Most groups lack most terms, so only the terms
that a group has are walked: each is looked up in an index by term, and what the peers there have is added into
one dense row of sums, one per peer. The terms that one or both lack count by the groups' shares of an unseen
term. All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import texts
from tessera.session import written

#: Runs of letters and everything beyond ASCII, in lower-cased text.
TERM = re.compile(rb"[^\x00-\x60\x7B-\x7F]+")
#: Distinct terms that a task counts before it passes them on.
TERMS_HELD = 500_000
#: Index entries that one task holds at a time: at least, and at most. Between the two, a block has as many as there
#: are pairs of sources, so that it takes in no fewer rows than it gives.
BLOCK, LARGEST_BLOCK = 50_000, 2_000_000
#: Shares are in billionths, and every term counts as often as this more.
SCALE, SMOOTHING = 1_000_000_000, 5
GROUP = ["lang", "source"]


def count_terms(documents: DataFrame) -> DataFrame:
    """How often each (lang, source) has each term, and in how many documents: columns term, count, docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, Counter] = defaultdict(Counter)
        docs: dict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                terms = pa.array(found, pa.binary()).cast(pa.string())
                of_group = [pa.array([name] * len(found), pa.string()) for name in (lang, source)]
                seen = docs[lang, source]
                yield pa.record_batch([*of_group, terms, pa.array(found.values(), pa.int64()), pa.array([seen[t] for t in found], pa.int64())], [*GROUP, "term", "count", "docs"])
            counts.clear()
            docs.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts(batch["text"])):
                terms = TERM.findall(text.lower())
                counts[lang, source].update(terms)
                docs[lang, source].update(set(terms))
            if sum(map(len, counts.values())) >= TERMS_HELD:
                yield from counted()
        yield from counted()

    partial = documents.select(*GROUP, "text").mapInArrow(count, "lang string, source string, term string, count bigint, docs bigint")
    return partial.groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, rounded down, plus one. Null if there are no terms."""
    exact = lambda c: c.cast("decimal(20,0)")
    size = F.nullif(total + SMOOTHING * terms, F.lit(0).cast("bigint"))
    up = F.lit(SCALE).cast("decimal(10,0)") * exact(count + SMOOTHING)
    return F.call_function("div", up, exact(size)) + 1


def compare_sources(documents: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """What sets each source of a language apart: columns lang, source, part, item, value, rank.

    Part ``pair`` has every other source of the language with the difference between the two, part ``term`` the
    ``top`` terms whose share in the source is furthest above that in the whole language. Larger values come
    first, and equal ones by item. Terms in fewer than ``min_docs`` documents of a language are left out of it.
    Null texts, languages and sources count as empty. Sources without terms have all shares alike; in a language
    without any terms all differences are 0. Columns other than text, lang and source are ignored.
    """
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    counts = written(count_terms(documents), "terms")
    of_term = Window.partitionBy("lang", "term")
    common = counts.select(
        "*",
        F.sum("docs").over(of_term).alias("in_docs"),
        F.sum("count").over(of_term).alias("in_lang"),
        (F.row_number().over(of_term.orderBy("source")) == 1).cast("bigint").alias("is_first"),
    )
    kept = written(common.where(F.col("in_docs") >= min_docs), "terms")

    sizes = kept.groupBy(*GROUP).agg(F.sum("count").alias("size"), F.sum("is_first").alias("terms"), F.count("*").alias("entries"))
    in_lang = lambda name: F.sum(F.coalesce(name, F.lit(0))).over(Window.partitionBy("lang"))
    groups = documents.select(*GROUP).distinct().join(sizes, GROUP, "left").select(
        *GROUP, F.coalesce("size", F.lit(0)).alias("size"), in_lang("terms").alias("terms"), in_lang("size").alias("lang_size"), in_lang("entries").alias("entries"), F.count("*").over(Window.partitionBy("lang")).alias("sources")
    )
    held = F.least(F.greatest(F.col("sources") * F.col("sources"), F.lit(BLOCK)), F.lit(LARGEST_BLOCK))
    groups = written(groups.withColumn("blocks", F.greatest(F.ceil(F.col("entries") / held), F.lit(1))).withColumn("unseen", F.coalesce(share(F.lit(0), F.col("size"), F.col("terms")), F.lit(0))), "groups")

    index = kept.join(groups.drop("entries"), GROUP).select(
        *GROUP,
        "term",
        F.pmod(F.xxhash64("term"), "blocks").alias("block"),
        share(F.col("count"), F.col("size"), F.col("terms")).alias("share"),
        share(F.col("in_lang"), F.col("lang_size"), F.col("terms")).alias("lang_share"),
    )
    ranked = lambda df: df.withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")))
    above = index.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    terms = ranked(above.where(F.col("value") > 0)).where(F.col("rank") <= top)
    return ranked(_differences(index, groups)).unionByName(terms)


def _differences(index: DataFrame, groups: DataFrame) -> DataFrame:
    """The difference between every two sources of a language, from both sides."""
    peers = groups.select(*GROUP, "unseen", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
    both = index.groupBy("lang", "block").cogroup(peers.groupBy("lang", "block"))
    parts = both.applyInArrow(_accumulate, "lang string, source string, item string, value bigint")
    whole = parts.groupBy("lang", F.least("source", "item").alias("one"), F.greatest("source", "item").alias("other")).agg(F.sum("value").alias("value"))
    sides = F.array(*[F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("one", "other"), ("other", "one"))])
    return whole.select("lang", "value", F.inline(sides)).select(*GROUP, F.lit("pair").alias("part"), "item", "value")


def _accumulate(index: pa.Table, peers: pa.Table) -> pa.Table:
    """One block of a language's terms: a row of sums for every source, which add up to the differences.

    A pair's difference is the sum of both sources' entries for each other, over all blocks. The earlier source
    of a pair accounts for what the two have in common.
    """
    names, unseen = peers["source"].combine_chunks(), peers["unseen"].to_numpy()
    who = pc.index_in(index["source"], value_set=names).to_numpy().astype(np.int64)
    what = index["term"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64) if len(index) else who
    own_share = index["share"].to_numpy()
    n_terms = int(what.max()) + 1 if len(what) else 0
    by_term, by_group = np.argsort(what, kind="stable"), np.argsort(who, kind="stable")
    term_ends, group_ends = np.cumsum(np.bincount(what, minlength=n_terms)), np.cumsum(np.bincount(who, minlength=len(names)))
    sums = []
    for group, end in enumerate(group_ends):
        row = np.zeros(len(names), np.int64)
        mine = by_group[group_ends[group - 1] if group else 0 : end]
        shares, base = own_share[mine], unseen[group]
        # Scatter: all that the peers have of this group's terms, in place of the shares of unseen terms.
        ends = term_ends[what[mine]]
        lengths = ends - np.where(what[mine] > 0, term_ends[what[mine] - 1], 0)
        entries = by_term[np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())]
        entries_of = np.repeat(shares, lengths)
        later = who[entries] > group
        peer, theirs, own = who[entries][later], own_share[entries][later], entries_of[later]
        np.add.at(row, peer, abs(own - theirs) - abs(own - unseen[peer]) - abs(theirs - base) + abs(base - unseen[peer]))
        # This group's terms against peers that lack them.
        ordered = np.sort(shares)
        total = np.concatenate([[0], np.cumsum(ordered)])
        below = np.searchsorted(ordered, unseen)
        row += total[-1] - 2 * total[below] + unseen * (2 * below - len(ordered)) - len(ordered) * abs(base - unseen)
        # Terms that both lack.
        row[group + 1 :] += n_terms * abs(base - unseen[group + 1 :])
        sums.append(row)
    value = np.concatenate(sums)
    source, item = np.divmod(np.arange(len(names) ** 2), len(names))
    others = source != item
    columns = [names.take(pa.array(source[others])), names.take(pa.array(item[others])), pa.array(value[others])]
    return pa.table([pa.array([peers["lang"][0].as_py()] * int(others.sum()), pa.string()), *columns], ["lang", "source", "item", "value"])
