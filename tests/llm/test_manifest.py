"""The manifest against a tree built node by node, and altered documents found by it."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roadflow.llm import manifest

LEAVES = "tree string, doc_id long, leaf string, claimed string"


def digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top digest, and for each leaf its siblings before and after, level by level."""
    nodes, below, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        for at, members in enumerate(below):
            first = at - at % 8
            for i in members:
                paths[i].append((nodes[first:at], nodes[at + 1 : first + 8]))
        below = [sum(below[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain(rows: list[tuple]) -> list[tuple]:
    groups, found = defaultdict(list), []
    for row in rows:
        groups[row[0]].append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    trees = [plain_tree([r[2] for r in groups[name]]) for name in names]
    root, tops = plain_tree([t[0] for t in trees])
    for name, (subroot, paths), top in zip(names, trees, tops, strict=True):
        for (_, doc_id, leaf, folded), path in zip(groups[name], paths, strict=True):
            for before, after in path + top:
                folded = digest(*before, folded, *after)
            found.append((doc_id, leaf, subroot, root, digest(*(x for b, a in path + top for x in b + a)), folded, folded == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("levels", [4, 1])
def test_proofs_match_a_tree_built_node_by_node(spark, monkeypatch, levels):
    """With one level per pass, the small tree takes as many passes as a very large one."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    ids = [*range(-40, 60), *range(65_500, 65_600), 2**40, 2**40 + 1, -(2**62), 2**63 - 1]
    rows = [("en", i) for i in ids] + [("", 5), (None, 7), (None, 8), ("é", 1), ("z", None), ("z", None), ("z", 3), ("z", 3), ("z", 3)]
    rows = [(tree, i, digest(str(n)), digest(str(n) + "x" * (n % 3 == 0))) for n, (tree, i) in enumerate(rows)]
    rows.append(rows[-1])
    table = spark.createDataFrame(rows, LEAVES).withColumns({"total": F.lit(1), "range": F.lit("x")})
    found = manifest.verified_leaves(table)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows)
    assert manifest.verified_leaves(table.limit(0)).count() == 0
    alone = manifest.verified_leaves(table.limit(1)).first()
    assert alone.leaf == alone.subroot == alone.root


def test_crowded_range_takes_a_bitmap(spark):
    rows = [("en", 2 * i, digest(str(i)), digest(str(i))) for i in range(6000)]
    found = manifest.verified_leaves(spark.createDataFrame(rows, LEAVES)).collect()
    assert sorted(map(tuple, found), key=str) == plain(rows)


def test_fields_that_run_together_differ(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("-", "abc"), ("", "é")], "a string, b string")
    found = [r[0] for r in rows.select(manifest.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert len(set(found)) == 5 and found[4] == digest("0:", "2:é") and found[2] == digest("-", "3:abc")
