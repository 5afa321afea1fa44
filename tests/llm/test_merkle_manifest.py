"""Manifests of small made-up tables against trees built whole in plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from headway.llm.merkle_manifest import build_manifest, folded, row_digest, witness_digest

SCHEMA = "doc_id long, source string, text string, leaf string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, text):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text)])


def tree(leaves, arity):
    """The root, and each leaf's siblings from the leaf up."""
    level, siblings, below = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = range(0, len(level), arity)
        for start in runs:
            run = level[start:start + arity]
            for place in range(len(run)):
                for leaf in below[start + place]:
                    siblings[leaf] += run[:place] + run[place + 1:]
        below = [[leaf for node in below[s:s + arity] for leaf in node] for s in runs]
        level = [h(*level[s:s + arity]) for s in runs]
    return level[0], siblings


def expected(rows, arity):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {}
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:3])))
        leaves = [leaf_of(*r[:3]) for r in ordered]
        built[name] = (leaves, *tree(leaves, arity), ordered)
    root, above = tree([built[name][1] for name in names], arity)
    return sorted((row[0] or -1, leaf, subroot, root, h(*siblings[i], *above[number]))
                  for number, name in enumerate(names) for leaves, subroot, siblings, ordered in [built[name]]
                  for i, (row, leaf) in enumerate(zip(ordered, leaves)))


def manifest(frame, arity, levels):
    return build_manifest(frame, "source", "doc_id", row_digest("doc_id", "source", "text"), {
        "altered": row_digest("doc_id", "source", F.lower("text"))}, arity, levels)


def test_witnesses_equal_those_of_whole_trees(table):
    sizes = {"hot": 130, "b": 16, "a": 17, "": 1, None: 5, "é": 64, "c": 2, "d": 3, "e": 4}
    rows = [(7 * n + i, source, None if n % 6 == 0 else f"Text {n}" * (n % 4), "clash")
            for i, (source, size) in enumerate(sizes.items()) for n in range(size)]
    rows += [(7, "hot", "again", ""), (7, "hot", "again", ""), (None, "hot", "no id", ""), (5000, "a", "word " * 50_000, "")]
    for arity, levels in ((4, 1), (4, 2), (16, 3)):
        found = manifest(table(rows, SCHEMA), arity, levels).select(
            "*", witness_digest(F.col("witness")).alias("proof"), folded(F.col("leaf"), F.col("witness")).alias("own"),
            folded(F.col("altered"), F.col("witness")).alias("other")).collect()
        assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows, arity)
        for row in found:
            assert row.own == row.root and (row.other == row.root) == (row.altered == row.leaf)


def test_one_row_and_no_rows(table):
    row, = manifest(table([(3, "a", "only", "")], SCHEMA), 16, 3).collect()
    assert row.leaf == row.subroot == row.root and row.witness == []
    assert manifest(table([], SCHEMA), 16, 3).collect() == []
