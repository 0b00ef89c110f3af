"""Mix sources to target weights, each repeated a limited number of times.

A size in words is shared among the sources by weight. A source that would have to be read more than
``max_epochs`` times stops there, and what it leaves goes to the others by weight, until none is above its
limit. Whole repetitions take every document; for the rest, whole documents are taken in a seeded random
order as long as they fit, so a source never exceeds its target and misses it by less than a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import written

#: The random order has two to this power slices. Only the slice in which a source's gap is filled is sorted.
SLICE_BITS = 12
#: Times that a gap is filled: what is left is smaller than the next document, so shorter ones may still fit.
PASSES = 3


def text_size(text: Column) -> Column:
    """Number of words, runs without white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight): its share of ``total``, capped and reshared.

    Each pass shares what is left by weight and fixes the sources that come to their cap, until none does.
    Null or negative weights count as 0. If all caps together are below ``total``, every source with a
    weight stops at its cap.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        # Sources at their cap for this level; the others share the rest.
        full = (weight * F.lit(level) >= cap) | (weight == 0)
        left = sources.agg(F.sum(F.when(full & (weight > 0), cap)).alias("capped"), F.sum(F.when(~full, weight)).alias("open")).first()
        if not left.open:
            break
        raised = (total - (left.capped or 0.0)) / left.open
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    target = F.when(weight == 0, 0.0).when(weight * F.lit(level) >= cap, cap).otherwise(weight * F.lit(level))
    return sources.withColumn("target", target)


def plan_mix(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """Plan a mix of ``share`` times the words of all documents: one row per source, for :func:`add_copies`.

    ``sizes`` has doc_id, source and size (in words) of every document; it is read several times, so it should
    be a stored table. ``weights`` has source and weight, each source once. A null source is a source like
    others. One without a weight gets nothing.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("_source"), "weight")
    sources = written(totals.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "sources")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    plan = fill_targets(sources, share * words, max_epochs)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    plan = plan.select("source", "source_size", "target", whole.alias("whole"), F.array().cast("array<struct<cut:bigint,gap:double>>").alias("cuts"), (F.col("target") - whole * F.col("source_size")).alias("gap"))
    drawn = sizes.select("source", _draw(seed).alias("draw"), "size")
    for _ in range(PASSES):
        plan = written(_fill_gap(drawn, plan), "mix")
    return plan.drop("gap")


def add_copies(documents: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    ``documents`` needs doc_id, source and size, and ``seed`` is that of the plan. Repeated rows are taken
    alike. Input columns of the added names are replaced.
    """
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("source_size", "target", "copies")]
    joined = documents.select(*rest).join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    copies = F.col("whole") + _is_taken(_draw(seed)).cast("bigint")
    return joined.select(*rest, "source_size", "target", copies.alias("copies"))


def _draw(seed: int) -> Column:
    """A document's place in the random order, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)


def _is_taken(draw: Column) -> Column:
    return F.exists("cuts", lambda c: (draw <= c.cut) & (F.col("size") <= c.gap) & (c.gap > 0))


def _fill_gap(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to each source's ``cuts`` the place in the order up to which more documents fit into its gap."""
    key = F.col("source").eqNullSafe(F.col("_s"))
    gaps = plan.select(F.col("source").alias("_s"), "cuts", "gap")
    fitting = drawn.join(gaps, key).where((F.col("size") <= F.col("gap")) & ~_is_taken(F.col("draw")))
    fitting = fitting.select("source", "draw", "size", "gap", F.shiftright("draw", 63 - SLICE_BITS).alias("slice"))
    sums = fitting.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
    begun = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    last = sums.withColumn("begun", begun).where(F.col("begun") <= F.col("gap"))
    last = last.groupBy("source").agg(F.max(F.struct("slice", "begun")).alias("last")).select(F.col("source").alias("_s"), "last.*")
    split = fitting.join(last.withColumnRenamed("slice", "_slice"), key & (F.col("slice") == F.col("_slice")))
    running = F.col("begun") + F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    fits = split.withColumn("running", running).where(F.col("running") <= F.col("gap"))
    fits = fits.groupBy("source").agg(F.max(F.struct("draw", "running")).alias("fits")).select(F.col("source").alias("_f"), "fits")
    found = last.join(fits, F.col("_s").eqNullSafe(F.col("_f")), "left").select(
        "_s",
        F.coalesce("fits.draw", F.shiftleft("slice", 63 - SLICE_BITS) - 1).alias("cut"),
        F.coalesce("fits.running", "begun").alias("filled"),
    )
    cut = F.struct(F.coalesce("cut", F.lit(-1)).alias("cut"), F.col("gap").alias("gap"))
    return plan.join(found, key, "left").select(
        "source", "source_size", "target", "whole", F.array_append("cuts", cut).alias("cuts"), (F.col("gap") - F.coalesce("filled", F.lit(0))).alias("gap")
    )
