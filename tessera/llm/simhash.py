"""Near-duplicate documents by SimHash: every two fingerprints that differ in few bits are linked.

Documents with one fingerprint form a class, so copies cost one row from then on. Links between
classes come from a generalised pigeonhole search:

1. The 64 bits are cut into partitions that keep correlated bits together.
2. With ``m`` partitions and thresholds that sum to ``distance - m + 1``, every pair within
   ``distance`` bits is within its threshold in at least one partition. Dynamic programming picks the
   thresholds for which the expected number of probes and candidates is smallest.
3. Every fingerprint is listed under its bits in each partition and probes all values within the
   partition's threshold; the candidates that meet are verified on all 64 bits.

A list too long for pairs is linked through hubs instead, see :func:`_hub_links`. Connected links form
the groups.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.words import VISIBLE, texts
from tessera.session import written

SEED = 42
BITS = 64
#: Shingle hashes whose bits are counted at once, which bounds the memory for a very long text.
CHUNK = 1 << 14
#: Longest list of a partition value whose members meet in pairs. A member of a longer one costs more in
#: pairs than the 2,081 hubs that link it without any.
MAX_LIST = 2048
#: Cost of a candidate pair against that of a probe: the join verifies it in place, while probes are shuffled and sorted.
PAIR_COST = 0.1


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: a bit is set where over half of its shingle hashes have it.

    Shingles are runs of ``shingle`` words of the text in lower case (A-Z), repeats included. A text of
    fewer words is one shingle, and one without words has fingerprint 0.
    """
    words = VISIBLE.findall(text.lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts.tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i : i + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The texts' fingerprints as bigint (the same 64 bits, signed)."""

    @F.arrow_udf("bigint")
    def of(column: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in texts(column)], np.uint64).view(np.int64))

    return of(text)


def near_duplicates(
    documents: DataFrame, shingle: int = 3, distance: int = 3, keep: list[str] | None = None, max_list: int = MAX_LIST
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``distance`` bits.

    ``documents`` needs ``doc_id`` and ``text``. The result has its rows, its columns (or those in
    ``keep``, with ``doc_id`` among them, which spares copying the texts) and ``fingerprint``
    (bigint), ``component_id`` (the smallest doc_id of the group) and ``is_kept`` (true for exactly one row
    of each group, one with that id); input columns of these names are replaced. Null and blank texts
    have fingerprint 0 and are linked like any others. Repeated rows are members like any others. A null
    doc_id is never the smallest unless the group has no other.
    """
    own = ["fingerprint", "component_id", "is_kept"]
    rest = [c for c in keep or documents.columns if c not in own]
    marked = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in rest]).alias("doc"),
        fingerprints(F.col("text"), shingle).alias("fingerprint"),
        F.monotonically_increasing_id().alias("row"),
    )
    marked = written(marked, "fingerprints")
    first = F.min(F.struct(F.col("doc.doc_id").isNull().alias("none"), F.col("doc.doc_id").alias("doc_id"), "row"))
    classes = written(marked.groupBy("fingerprint").agg(first.alias("first")), "fingerprint-classes")
    links = hamming_links(classes.select("fingerprint"), distance, max_list)
    roots = components(links).withColumnRenamed("node", "fingerprint")
    rooted = classes.join(roots, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    members = rooted.select("fingerprint", "root").join(groups, "root").select("fingerprint", "first")
    return marked.join(members, "fingerprint").select(
        "doc.*", "fingerprint", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("is_kept")
    )


def hamming_links(codes: DataFrame, distance: int, max_list: int = MAX_LIST) -> DataFrame:
    """Pairs (a, b) of the distinct ``fingerprint`` values that connect all values within ``distance`` bits.

    Every pair within ``distance`` is returned, unless both meet only in lists of over ``max_list`` values;
    those are connected by other pairs within ``distance``.
    """
    n, ones = _bit_counts(codes)
    plan = plan_partitions(n, ones, distance)
    value = F.col("fingerprint")
    listed, probes = [], []
    for i, (bits, threshold) in enumerate(plan):
        if threshold < 0:
            continue
        mask = _signed(sum(1 << b for b in bits))
        key = value.bitwiseAND(F.lit(mask))
        flips = [_signed(sum(1 << b for b in some)) for k in range(threshold + 1) for some in combinations(bits, k)]
        listed.append(F.struct(F.lit(i).alias("part"), key.alias("key")))
        probes.append(F.transform(F.lit(np.array(flips, np.int64)), _probe(i, key)))
    lists = codes.select(value.alias("b"), F.inline(F.array(*listed)))
    asking = codes.select(value.alias("a"), F.inline(F.flatten(F.array(*probes))))
    long = written(lists.groupBy("part", "key").count().where(F.col("count") > max_list).select("part", "key"), "long-lists")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    if long.isEmpty():
        return asking.join(lists, ["part", "key"]).where((F.col("a") < F.col("b")) & (differing <= distance)).select("a", "b").distinct()
    short = asking.join(long, ["part", "key"], "left_anti").join(lists, ["part", "key"])
    pairs = short.where((F.col("a") < F.col("b")) & (differing <= distance)).select("a", "b")
    crowd = asking.join(long, ["part", "key"], "left_semi").select(F.col("a").alias("fingerprint")).distinct()
    return pairs.union(_hub_links(written(crowd, "crowded"), distance)).distinct()


def _probe(part: int, key: Column) -> Callable[[Column], Column]:
    return lambda flip: F.struct(F.lit(part).alias("part"), key.bitwiseXOR(flip).alias("key"))


def _hub_links(codes: DataFrame, distance: int) -> DataFrame:
    """Connect all values within ``distance`` bits without forming the pairs.

    Two values at most ``distance`` apart have a hub between them, a 64-bit value within ``distance // 2``
    bits of one and the rest of the other. Every hub links all that see it to the smallest value near it.
    A hub is seen by a bounded number of values, however many there are.
    """
    near = distance // 2

    def hubs(reach: int, name: str) -> DataFrame:
        flips = [_signed(sum(1 << b for b in some)) for k in range(reach + 1) for some in combinations(range(BITS), k)]
        flip = F.explode(F.lit(np.array(flips, np.int64)))
        return codes.select(F.col("fingerprint").alias(name), flip.alias("flip")).select(name, F.col(name).bitwiseXOR(F.col("flip")).alias("hub"))

    centres = hubs(near, "a").groupBy("hub").agg(F.min("a").alias("a"))
    linked = hubs(distance - near, "b").join(centres, "hub").where(F.col("a") != F.col("b"))
    return linked.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _bit_counts(codes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of values, and how many have both bit i and bit j set (64 x 64)."""

    def count(batches):
        both = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            for i in range(0, len(values), CHUNK):
                bits = np.unpackbits(values[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
            n += len(values)
        cells = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    sums = codes.select("fingerprint").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for row in sums.collect():
        cells[row.cell] = row.n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def plan_partitions(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The partitions, as lists of bits, and their thresholds (-1: not searched) at the least expected cost."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for m in range(1, distance + 2):
        groups = _related_groups(related, m)
        costs = [[0.0] + [_search_cost(n, differ[bits], t) for t in range(distance + 1)] for bits in groups]
        # least[s]: the cheapest thresholds so far whose sum, each counted from -1, is s
        least: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for row in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in least.items():
                for t, more in enumerate(row):
                    if total + t <= distance + 1 and cost + more < step.get(total + t, (float("inf"),))[0]:
                        step[total + t] = (cost + more, [*chosen, t - 1])
            least = step
        cost, thresholds = least[distance + 1]
        if cost < best[0]:
            best = (cost, list(zip(groups, thresholds)))
    return best[1]


def _related_groups(related: np.ndarray, m: int) -> list[list[int]]:
    """Cut the bits into ``m`` groups of near equal size, each grown by the bit most correlated with it."""
    free, groups = set(range(BITS)), []
    for i in range(m):
        group = [min(free)]
        free -= set(group)
        while len(group) < BITS * (i + 1) // m - BITS * i // m:
            nearest = max(sorted(free), key=lambda b: related[b, group].sum())
            group.append(nearest)
            free.remove(nearest)
        groups.append(sorted(group))
    return groups


def _search_cost(n: int, differ: np.ndarray, threshold: int) -> float:
    """Expected probes and weighted candidate pairs when ``n`` values search a partition within ``threshold`` bits."""
    chance = np.zeros(threshold + 1)
    chance[0] = 1.0
    for p in differ:
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    return n * sum(comb(len(differ), k) for k in range(threshold + 1)) + PAIR_COST * n * n / 2 * chance.sum()


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits
