"""A Merkle manifest of a dataset: one root hash, and a witness for every row that proves it belongs to it.

Rows are hashed to leaves.  The leaves of each group form a tree in key order, and the
groups' roots form the tree above them.  A tree grows by appending at its right edge:
subtrees that are still open hold the witnesses of their leaves so far, and each
completed run of siblings extends them.  Tasks grow aligned blocks of a tree, and the
blocks' roots are appended to the next tree in the same way, so no task holds a whole
tree however many rows a group has.

A witness lists, from the leaf up, the siblings before and after the row's own node.
All hashes are SHA-256 over the concatenated inputs, as lowercase hex text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from headway.session import new_work_dir

ARITY = 16
#: Levels of the tree that one task grows as a block.
BLOCK_LEVELS = 3
#: Rows that a task hands back at once: witnesses are long.
_BATCH_ROWS = 512

STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])
WITNESS = T.ArrayType(STEP)
#: What a tree's node is known by: its tree, its number there, its hash and how many nodes its level has.
NODE = "grp string, place long, leaf string, nodes long"


def row_digest(*values: Column | str) -> Column:
    """A row's leaf: the hash of its values, each as byte count, ``:`` and text, or ``-`` for null."""
    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to; it is the manifest's root if the leaf is unchanged."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def witness_digest(witness: Column) -> Column:
    """The hash of all siblings in a witness, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)


class GrowingTree:
    """A tree that takes leaves one by one; each leaf comes with a list that collects its witness."""

    def __init__(self, arity: int):
        self.arity = arity
        #: For each level, the nodes of its open run with the witnesses of all leaves below each.
        self.open: list[list[tuple[str, list[list]]]] = []

    def append(self, digest: str, witnesses: list[list], level: int = 0) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, witnesses))
        if len(self.open[level]) == self.arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for place, (_, witnesses) in enumerate(run):
            step = {"before": "".join(digests[:place]), "after": "".join(digests[place + 1:])}
            for witness in witnesses:
                witness.append(step)
        self.append(sha256("".join(digests).encode()).hexdigest(), list(chain.from_iterable(w for _, w in run)), level + 1)

    def close(self, height: int | None) -> str:
        """End the tree at ``height``, or where one node is left, and return that node."""
        level = 0
        while level < (len(self.open) - 1 if height is None else height) or len(self.open[level]) > 1:
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def _numbered(leaves: DataFrame, work: str) -> DataFrame:
    """Store ``leaves (grp, key, leaf, ...)`` with ``place``, their number from 0 in their group by key.

    The rows are sorted by ranges and counted in each range, so that a group of any size
    is numbered in parallel.
    """
    spark = leaves.sparkSession
    ordered = leaves.repartitionByRange("grp", "key", "leaf").sortWithinPartitions("grp", "key", "leaf")
    ordered.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id()).write.parquet(f"{work}/ordered")
    stored = spark.read.parquet(f"{work}/ordered")
    parts = stored.groupBy("grp", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    earlier = F.sum("_size").over(Window.partitionBy("grp").orderBy("_part")) - F.col("_size")
    total = F.sum("_size").over(Window.partitionBy("grp"))
    starts = parts.select("grp", "_part", (earlier - F.col("_first")).alias("_shift"), total.alias("nodes"))
    return stored.join(starts, ["grp", "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Deal nodes to tasks by ``block``, in order; a block's header has no place and comes first."""
    return nodes.repartition("grp", "block").sortWithinPartitions("grp", "block", F.col("place").asc_nulls_first())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each block in turn."""
    for _, rows in groupby(chain.from_iterable(batch.to_pylist() for batch in batches), key=lambda row: (row["grp"], row["block"])):
        yield list(rows)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(held, schema)


def _grown(rows: list[dict], arity: int, levels: int) -> tuple[str, list[list]]:
    """A block's root and its rows' witnesses within it.  A tree of one block ends where one node is left."""
    tree, witnesses = GrowingTree(arity), [[] for _ in rows]
    for row, witness in zip(rows, witnesses):
        tree.append(row["leaf"], [witness])
    return tree.close(None if rows[0]["nodes"] <= arity ** levels else levels), witnesses


def _block_of(place: str, arity: int, levels: int) -> Column:
    return F.floor(F.col(place) / arity ** levels).cast("long").alias("block")


def _block_roots(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """The roots of all blocks of ``nodes``, as the nodes of the next round."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = ({"grp": rows[0]["grp"], "place": rows[0]["block"], "leaf": _grown(rows, arity, levels)[0],
                  "nodes": -(-rows[0]["nodes"] // arity ** levels)} for rows in _blocks(batches))
        return _batches(roots, pa.schema([("grp", pa.string()), ("place", pa.int64()), ("leaf", pa.string()), ("nodes", pa.int64())]))

    return _in_blocks(nodes.select("grp", "place", "leaf", "nodes", _block_of("place", arity, levels))).mapInArrow(grow, NODE)


def _grow_trees(nodes: DataFrame, work: str, arity: int, levels: int) -> list[DataFrame]:
    """The nodes of each round: the given ones, the roots of their blocks, and so on to one root for each ``grp``."""
    rounds = [nodes]
    while len(rounds) == 1 or rounds[-1].where("nodes > 1").limit(1).count():
        path = f"{work}/roots-{len(rounds)}"
        _block_roots(rounds[-1], arity, levels).write.parquet(path)
        rounds.append(nodes.sparkSession.read.schema(NODE).parquet(path))
    return rounds


def _witnessed(nodes: DataFrame, headers: DataFrame, arity: int, levels: int) -> DataFrame:
    """``nodes`` with ``witness``, their siblings up to the root, and ``subroot``.

    ``headers (grp, block, above, subroot)`` hold the witness of each block's root.
    """
    plain = nodes.drop("nodes")
    result = T.StructType([*plain.schema.fields, T.StructField("witness", WITNESS), T.StructField("subroot", T.StringType())])
    columns = plain.columns

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict]:
            for header, *rows in _blocks(batches):
                for row, witness in zip(rows, _grown(rows, arity, levels)[1]):
                    yield {name: row[name] for name in columns} | {"witness": witness + header["above"], "subroot": header["subroot"]}

        return _batches(found(), to_arrow_schema(result))

    rows = nodes.withColumn("block", _block_of("place", arity, levels))
    return _in_blocks(rows.unionByName(headers, allowMissingColumns=True)).mapInArrow(extend, result)


def _all_witnessed(rounds: list[DataFrame], headers: DataFrame, arity: int, levels: int) -> DataFrame:
    """The first round's nodes with their whole witnesses, from those of the trees' roots in ``headers``."""
    for nodes in rounds[-2:0:-1]:
        headers = _witnessed(nodes, headers, arity, levels).select("grp", F.col("place").alias("block"), F.col("witness").alias("above"), "subroot")
    return _witnessed(rounds[0], headers, arity, levels)


def build_manifest(rows: DataFrame, group: str, key: str, leaf: Column, keep: dict[str, Column] | None = None,
                   arity: int = ARITY, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Hash all ``rows`` to one root and give each its witness.

    Rows of one ``group`` form a tree in the order of ``key``, nulls first; the groups'
    roots form the top tree in the order of the groups' UTF-8 bytes, the null group first.
    While a level has several nodes, every ``arity`` consecutive ones become their hash; the
    last run may be shorter, even one node.

    Returns ``key``, ``leaf``, ``subroot`` (the group's root), ``root``, ``witness`` and the
    columns that ``keep`` names.  Rows that share a key are ordered by their leaves, and
    equal rows have a leaf each.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    work = new_work_dir(spark, "manifest")
    keep = keep or {}
    # A sign in front tells the empty group from the null one, which sorts first.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows.select(name.alias("grp"), F.col(key).alias("key"), leaf.alias("leaf"),
                *[column.alias(f"keep_{i}") for i, column in enumerate(keep.values())]).write.parquet(f"{work}/leaves")
    leaves = _numbered(spark.read.parquet(f"{work}/leaves"), f"{work}/numbered")
    rounds = _grow_trees(leaves, work, arity, levels)
    subroots = _numbered(rounds[-1].select(F.lit("").alias("grp"), F.col("grp").alias("key"), "leaf"), f"{work}/groups")
    top = _grow_trees(subroots, f"{work}/top", arity, levels)
    root = top[-1].first()
    whole = top[-1].select("grp", F.col("place").alias("block"), F.array().cast(WITNESS).alias("above"), F.lit(None).cast("string").alias("subroot"))
    groups = _all_witnessed(top, whole, arity, levels).select(
        F.col("key").alias("grp"), F.lit(0).cast("long").alias("block"), F.col("witness").alias("above"), F.col("leaf").alias("subroot"))
    return _all_witnessed(rounds, groups, arity, levels).select(
        F.col("key").alias(key), "leaf", "subroot", F.lit(root.leaf if root else None).cast("string").alias("root"), "witness",
        *[F.col(f"keep_{i}").alias(kept) for i, kept in enumerate(keep)])
