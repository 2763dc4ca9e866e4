"""The Merkle manifest against a plain recursive one, on rows made up here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from brigade.llm import merkle

SCHEMA = "doc_id long, source string, text string, leaf string, root string"  # the last two clash with names used inside


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(digests):
    """The root, and what stands beside each leaf's path, level by level."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[k : k + 3] for k in range(0, len(digests), 3)]
    root, above = plain_tree([digest(*run) for run in runs])
    return root, [[("".join(run[:k]), "".join(run[k + 1 :])), *above[at]] for at, run in enumerate(runs) for k in range(len(run))]


def plain_manifest(rows):
    """For every (group, at, leaf): the root and the siblings, as a set of rows."""
    groups = {}
    for group, at, own in rows:
        groups.setdefault(group, []).append(((at is not None, at or 0), own))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([own for _, own in sorted(groups[g])]) for g in order]
    root, above = plain_tree([top for top, _ in trees])
    return root, sorted((own, *ways, *above[k]) for k, g in enumerate(order) for (_, own), ways in zip(sorted(groups[g]), trees[k][1], strict=True))


def manifest_of(frame):
    rows = frame.select(F.col("source").alias("group"), F.col("doc_id").alias("at"), merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"), F.struct("doc_id", "text").alias("row"))
    return merkle.manifest(rows)


@pytest.mark.parametrize(
    "rows",
    [
        [(k, f"s{k % 4}" if k % 5 else "hot", f"text {k}") for k in range(130)] + [(200 + k, None, "ünï\n") for k in range(4)] + [(300, "", None), (301, "é", "")],
        [(k, "one", str(k)) for k in range(28)],  # a last run of one at two levels
        [(k, f"own {k}", str(k)) for k in range(5)],  # every row is its group's root
        [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "x"), (None, None, None)],  # repeated rows and rows without an id
        [(1, "a", "x")],
    ],
)
def test_roots_and_siblings_match_a_plain_tree(spark, rows):
    found = manifest_of(spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)).collect()
    root, ways = plain_manifest([(g, at, leaf(at, g, text)) for at, g, text in rows])
    assert {r["root"] for r in found} == {root}
    assert sorted((r["leaf"], *((s["left"], s["right"]) for s in r["siblings"])) for r in found) == ways


def test_folding_shows_a_changed_row(spark):
    rows = manifest_of(spark.createDataFrame([(k, f"s{k % 3}", f"t{k}", "", "") for k in range(40)], SCHEMA))
    changed = F.when(F.col("row.doc_id") == 7, F.lit(leaf(7, "s1", "other"))).otherwise(F.col("leaf"))
    folded = rows.select("row.doc_id", (merkle.fold(changed, F.col("siblings")) == F.col("root")).alias("same")).collect()
    assert {r["doc_id"] for r in folded if not r["same"]} == {7}


def test_an_empty_table_has_no_proofs(spark):
    assert manifest_of(spark.createDataFrame([], SCHEMA)).count() == 0
