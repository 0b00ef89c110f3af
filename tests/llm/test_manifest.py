"""Merkle proofs against a tree built row by row in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from tessera.llm.queries import document_proofs
from tessera.session import scratch_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    said = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return digest(*map(said, (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every node what stands before and after it on each level."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
            proofs[i].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        place = [at // 16 for at in place]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))):
        groups[row[3]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(*r[:5]) for r in groups[s]]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    found = {}
    for source, up in zip(order, above):
        for row, proof in zip(groups[source], trees[source][1]):
            text, damaged = row[1], row[0] is not None and crc32(str(row[0]).encode()) % 5 == 0
            if damaged and text is not None:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            node = leaf(row[0], text, *row[2:5])
            for before, after in proof + up:
                node = digest(before, node, after)
            siblings = digest(*[before + after for before, after in proof + up])
            found[row[0], leaf(*row[:5]), siblings] = (trees[source][0], root, node, node == root)
    return found


@pytest.mark.parametrize("sizes", [{"b": 4113, "a": 1, None: 17, "": 16, "Ä": 2}, {"one": 1}, {"one": 40}, {f"s{i}": 2 for i in range(20)}])
def test_proofs_equal_a_tree_built_in_python(spark, sizes):
    rows = [(i * 7 - 50, f"Text Ä {i}", "en", source, i, "x") for source, n in sizes.items() for i in range(n)]
    first = next(iter(sizes))
    rows += [(None, None, None, first, None, None), (3, "Again", "en", first, 5, ""), (3, "Again", "en", first, 5, ""), (3, "", "en", first, 0, "")]
    path = scratch_dir(spark, "manifest")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    got = document_proofs(spark, path).collect()
    assert len(got) == len(rows)
    want = expected(rows)
    assert {(r.doc_id, r.leaf, r.proof_sha256): (r.subroot, r.root, r.folded_root, r.verified) for r in got} == want


@pytest.mark.parametrize("n", [0, 1, 3])
def test_groups_of_one_row_and_empty_tables(spark, n):
    rows = [(i, "Text", "en", f"s{i}", 4, "x") for i in range(n)]
    path = scratch_dir(spark, "manifest")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    got = document_proofs(spark, path).collect()
    assert {(r.doc_id, r.leaf, r.proof_sha256): (r.subroot, r.root, r.folded_root, r.verified) for r in got} == (expected(rows) if rows else {})
