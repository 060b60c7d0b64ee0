"""The Merkle manifest against a plain construction of the same trees."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from parcelscope.llm import merkle
from parcelscope.llm.merkle import fold_proof, leaf_digest, merkle_manifest

DDL = "id bigint, tree string, leaf string, claimed string"


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _tree(leaves):
    """The root over all leaves, and each leaf's siblings from the bottom up."""
    nodes, members, siblings = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        for i, below in enumerate(members):
            if i ^ 1 < len(nodes):
                for leaf in below:
                    siblings[leaf].append(nodes[i ^ 1])
        nodes = [_digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 5}, {None: 3, "": 1, "a": 1030, "é": 512, "z": 513},
                                   {f"{i:03}": 1 + i % 2 for i in range(600)}])
def test_manifest_equals_a_plain_construction(spark, sizes):
    rows = [(i, tree, _digest(f"{tree} {i}"), None) for tree, n in sizes.items() for i in range(n)]
    rows = [(*r[:3], _digest("changed") if r[0] % 3 == 1 else r[2]) for r in rows]
    subroots, want = {}, {}
    for tree in sizes:
        own = [r for r in rows if r[1] == tree]
        subroots[tree], siblings = _tree([r[2] for r in own])
        want |= {r[:2]: s for r, s in zip(own, siblings, strict=True)}
    names = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    root, above = _tree([subroots[x] for x in names])
    got = merkle_manifest(spark.createDataFrame(rows, DDL).repartition(7)).collect()
    assert len(got) == len(rows)
    trees = {r[2]: r[1] for r in rows}
    for r in got:
        tree = trees[r["leaf"]]
        assert (r["subroot"], r["root"]) == (subroots[tree], root)
        assert [x[1:] for x in r["proof"] if x] == want[r["id"], tree] + above[names.index(tree)]
        assert fold_proof(r["leaf"], r["proof"]) == root
        assert (r["folded_root"] == root) == (r["id"] % 3 != 1)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "a", _digest("x"), _digest("x"))] * 40 + [(None, "a", _digest("y"), _digest("y")), (None, None, _digest("z"), _digest("z"))]
    got = merkle_manifest(spark.createDataFrame(rows, DDL)).collect()
    assert len(got) == 42 and all(r["folded_root"] == r["root"] for r in got)
    assert merkle_manifest(spark.createDataFrame([], DDL)).collect() == []


def test_tables_too_large_for_a_broadcast_are_joined(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BROADCAST_ROWS", 0)
    rows = [(i, "ab"[i % 2], _digest(str(i)), _digest(str(i))) for i in range(50)]
    assert all(r["folded_root"] == r["root"] for r in merkle_manifest(spark.createDataFrame(rows, DDL)).collect())


def test_leaf_digest_tells_null_from_dash_and_counts_bytes(spark):
    table = spark.createDataFrame([(7, None, "é"), (7, "-", ""), (None, None, None)], "id bigint, a string, b string")
    got = [r[0] for r in table.select(leaf_digest(*[F.col(x) for x in table.columns])).collect()]
    assert got == [_digest(x) for x in ("1:7-2:é", "1:71:-0:", "---")]
