"""Near-duplicates, their links and components, benchmark passages and source mixing on small tables."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.mixing import add_copies, fill_targets, plan_mix
from tessera.llm.simhash import hamming_links, near_duplicates
from tessera.llm.winnowing import find_passages

WORDS = [f"w{i}" for i in range(300)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def grouped(pairs, nodes):
    """Smallest member of each node's component, by plain union-find."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("max_list", [2048, 3])
def test_links_connect_what_is_close(spark, max_list):
    draw = random.Random(5)
    codes = {0, 1, -1, 7, -(1 << 63)}
    for _ in range(12):
        code = draw.getrandbits(63)
        codes |= {code ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for _ in range(6)}
    close = [(a, b) for a, b in combinations(codes, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    found = [tuple(r) for r in hamming_links(spark.createDataFrame([(c,) for c in codes], "fingerprint bigint"), 3, max_list).collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in found)
    assert grouped(found, codes) == grouped(close, codes)


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 140)]
    links = [*chain, *star, (5, 4), (7, 7), (None, 3), (200, 199)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    nodes = {n for pair in [*chain, *star, (200, 199)] for n in pair}
    expected = grouped([*chain, *star, (200, 199)], nodes)
    assert {n: found.get(n, n) for n in nodes} == expected
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_duplicates_keep_one_of_each_group(spark):
    text = prose(1, 400)
    rows = [(3, text, "x"), (1, text, None), (1, text, None), (9, text + " w1", "x"), (4, prose(2, 400), "x"), (5, None, "x"), (6, " \n", "x"), (None, text, "x")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {(3, 1), (1, 1), (9, 1), (None, 1), (4, 4), (5, 5), (6, 5)}
    assert sorted(r.component_id for r in found if r.is_kept) == [1, 4, 5]
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_passages_of_any_length_are_found(spark):
    item = prose(3, 30).split()
    benchmark = [(1, " ".join(item)), (2, "Short one"), (2, "short ONE"), (3, None), (None, "no id at all"), (4, "...")]
    docs = [
        (0, prose(4, 49) + " before " + " ".join(item[5:15]) + " after " + prose(5, 49)),
        (1, prose(4, 49) + " before " + " ".join(item[5:14])),
        (2, "a short, one! " * 3),
        (3, None),
        (4, "there is no id at all"),
        (4, "there is no id at all"),
        (5, " ".join(item * 400)),
    ]
    tables = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(benchmark, "item_id bigint, text string")
    found = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_passages(*tables).collect())
    assert found == [(0, 110, 10, ["1"]), (1, 59, 0, []), (2, 9, 6, ["2"]), (3, 0, 0, []), (4, 6, 4, []), (4, 6, 4, []), (5, 12000, 12000, ["1"])]
    assert find_passages(tables[0], tables[1].limit(0)).where("n_hit > 0").count() == 0


def test_targets_are_capped_and_reshared(spark):
    sources = spark.createDataFrame([("a", 10, 3), ("b", 100, 1), ("c", 100, 2), ("d", 50, None), (None, 0, 1)], "source string, source_size bigint, weight int")
    found = {r.source: r.target for r in fill_targets(sources, 140.0, 2.0).collect()}
    assert found == {"a": 20.0, "b": pytest.approx(40.0), "c": pytest.approx(80.0), "d": 0.0, None: 0.0}
    assert sum(r.target for r in fill_targets(sources, 1e9, 2.0).collect()) == 420.0


def test_mix_comes_near_its_targets(spark):
    sizes = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, "b").alias("source"), (F.pmod(F.hash("id"), F.lit(90)) + F.when(F.col("id") % 500 == 0, 5000).otherwise(0)).cast("bigint").alias("size")
    )
    weights = spark.createDataFrame([("hot", 3), ("b", 1), (None, 2)], "source string, weight int")
    mixed = add_copies(sizes, plan_mix(sizes, weights, share=1.1))
    assert mixed.count() == 4000 and mixed.where("copies > 2 or copies < 0").count() == 0
    for row in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert row.target - 100 < row.taken <= row.target + 1e-6
    assert mixed.exceptAll(add_copies(sizes, plan_mix(sizes, weights, share=1.1))).count() == 0


def test_only_documents_with_words_of_the_benchmark_are_joined(spark):
    documents = spark.createDataFrame([(1, "one two three four"), (2, "nothing of it"), (3, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([("a", "two three four")], "item_id string, text string")
    found = find_passages(documents, benchmark)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], len(r.spans)) for r in found.collect()) == [(1, 4, 3, ["a"], 1), (2, 3, 0, [], 0), (3, 0, 0, [], 0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    join = plan[plan.index("Join LeftOuter") :]
    assert "(size(found" in join[: join.index("Relation")]
