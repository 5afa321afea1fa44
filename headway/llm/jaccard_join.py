"""Exact near-duplicate join: documents whose word-shingle sets are similar enough, by T-occurrence search.

Two sets linked at a similarity of p percent share at least p percent of
either set.  So a document can only have a partner when that share of its
shingles occurs in some other document, and the pair must then meet in one of
its few rarest shingles.  The join uses this in four steps, each of which
handles the whole table:

1. every document gets its set's size and digest; equal sets are one class,
   and only the first of them takes part further on;
2. shingles are dealt out by hash and counted; those that no other document
   has are dropped, and with them every document that keeps too few;
3. what is left meets through its rarest shingles in candidate groups, which
   are packed into blocks of bounded size; a larger group is cut into blocks
   that are searched pair by pair;
4. each block has an inverted index, and every document is a DivideSkip query
   against it: the short lists are heap-merged to find candidates, the long
   lists are only probed by binary search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.components import connected_components
from headway.llm.text_arrays import chunks, shingle_sets
from headway.session import new_work_dir

#: Shingles held by one search block, at eight bytes each.
BLOCK_SHINGLES = 500_000
#: Shingles that one hash bucket holds on average at most, so that buckets don't grow with the corpus.
BUCKET_SHINGLES = 1_500_000
#: Most list entries probed in one vectorised step.
PROBES_AT_ONCE = 1 << 20


def _digest(shingles: np.ndarray) -> bytes | None:
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _set_sizes(docs: DataFrame, width: int) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_digest(s) for s in sets], pa.binary())],
                    ["doc_id", "n_shingles", "set_key"])

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, set_key binary")


def _dealt_shingles(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """Shingles of each text chunk, packed into one row per hash bucket; equal sets of a chunk are sent once.

    ``owners`` are places in the chunk's ``ids`` and ``sizes``, which its first row holds.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serial = 0
        for batch in batches:
            for part in chunks(batch):
                first: dict[bytes, tuple[int, np.ndarray]] = {}
                for doc_id, shingles in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), width)):
                    key = _digest(shingles)
                    if key and doc_id is not None and (key not in first or doc_id < first[key][0]):
                        first[key] = (doc_id, shingles)
                if not first:
                    continue
                serial += 1
                ids = np.array([doc_id for doc_id, _ in first.values()], dtype=np.int64)
                sizes = np.array([len(s) for _, s in first.values()], dtype=np.int32)
                tokens = np.concatenate([s for _, s in first.values()])
                owners = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
                bucket = (tokens % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                tokens, owners = tokens[order], owners[order]
                present, begins = np.unique(bucket[order], return_index=True)
                rows = []
                about = ids.tobytes(), sizes.tobytes()
                for number, a, b in zip(present.tolist(), begins.tolist(), [*begins[1:].tolist(), len(tokens)]):
                    own, counts = np.unique(owners[a:b], return_counts=True)
                    rows.append((f"{TaskContext.get().partitionId()}-{serial}", number, *about, own.tobytes(),
                                 counts.astype(np.int32).tobytes(), tokens[a:b].tobytes()))
                    about = b"", b""
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)],
                                                 schema=pa.schema([("chunk", pa.string()), ("bucket", pa.int32()), ("ids", pa.binary()),
                                                                   ("sizes", pa.binary()), ("owners", pa.binary()), ("counts", pa.binary()),
                                                                   ("tokens", pa.binary())]))

    return docs.mapInArrow(deal, "chunk string, bucket int, ids binary, sizes binary, owners binary, counts binary, tokens binary")


def _occurrences(tokens: np.ndarray) -> np.ndarray:
    """How often each entry's value occurs among all."""
    order = np.argsort(tokens)
    ends = np.flatnonzero(np.diff(tokens[order])) + 1
    counts = np.diff(ends, prepend=0, append=len(tokens)).astype(np.int32)
    spread = np.empty(len(tokens), np.int32)
    spread[order] = np.repeat(counts, counts)
    return spread


def _shared_only(rows: pd.DataFrame) -> pd.DataFrame:
    """Keep a bucket's shingles that occur in two documents or more, with that number."""
    tokens = np.frombuffer(b"".join(rows["tokens"]), dtype=np.uint64)
    spread = _occurrences(tokens)
    kept, end = [], 0
    for row in rows.itertuples(index=False):
        counts = np.frombuffer(row.counts, dtype=np.int32)
        begin, end = end, end + int(counts.sum())
        shared = spread[begin:end] > 1
        left = np.add.reduceat(shared, np.concatenate(([0], np.cumsum(counts[:-1]))), dtype=np.int32)
        kept.append((row.chunk, row.ids, row.sizes, row.owners, left.tobytes(), tokens[begin:end][shared].tobytes(),
                     spread[begin:end][shared].tobytes()))
    return pd.DataFrame(kept, columns=["chunk", "ids", "sizes", "owners", "counts", "tokens", "spread"])


def _with_possible_partners(percent: int):
    """For a chunk's documents: keep those that may have a partner, with their shared shingles, rarest first."""

    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        read = lambda name, kind: np.frombuffer(b"".join(rows[name]), dtype=kind)
        counts = read("counts", np.int32)
        owner = np.repeat(read("owners", np.int32), counts)
        tokens, spread = read("tokens", np.uint64), read("spread", np.int32)
        order = np.lexsort((tokens, spread, owner))
        owner, tokens = owner[order], tokens[order]
        ids, sizes = read("ids", np.int64).tolist(), read("sizes", np.int32).tolist()
        present, begins = np.unique(owner, return_index=True)
        kept = []
        for place, a, b in zip(present.tolist(), begins.tolist(), [*begins[1:].tolist(), len(owner)]):
            size = sizes[place]
            spare = b - a - (percent * size + 99) // 100
            if spare >= 0:
                kept.append((ids[place], size, tokens[a:a + spare + 1].view(np.int64).tolist(), np.sort(tokens[a:b]).tobytes()))
        return pd.DataFrame(kept, columns=["doc_id", "n_shingles", "rarest", "shared"])

    return keep


class InvertedIndex:
    """Lists of documents by shingle, searched for those that share enough shingles with a query."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int):
        self.sizes, self.percent = sizes, percent
        tokens = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        owners = np.repeat(np.arange(len(sets), dtype=np.int64), [len(s) for s in sets])
        order = np.argsort(tokens, kind="stable")
        self.owners = owners[order]
        self.tokens, self.begins, self.lengths = np.unique(tokens[order], return_index=True, return_counts=True)
        self.entries = np.repeat(np.arange(len(self.tokens)), self.lengths) * max(1, len(sets)) + self.owners

    def partners(self, query: np.ndarray, size: int, wanted) -> Iterator[int]:
        """Documents similar enough to a query of ``size`` shingles; ``wanted`` filters candidates and is asked again as partners are found."""
        if not len(self.tokens):
            return
        place = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        lists = place[self.tokens[place] == query]
        least = (self.percent * size + 99) // 100
        if len(lists) < least:
            return
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        short, long = lists[:len(lists) - least + 1], lists[len(lists) - least + 1:]
        merged = heapq.merge(*(self.owners[b:b + n].tolist() for b, n in zip(self.begins[short].tolist(), self.lengths[short].tolist())))
        seen = [(doc, sum(1 for _ in same)) for doc, same in groupby(merged)]
        found = np.array(seen, dtype=np.int64).reshape(-1, 2)
        other = self.sizes[found[:, 0]]
        found = found[(100 * other >= self.percent * size) & (100 * size >= self.percent * other)]
        step = 16
        while len(found := found[wanted(found[:, 0])] if len(found) else found):
            part, found = found[:step], found[step:]
            step = min(4 * step, max(1, PROBES_AT_ONCE // max(1, len(long))))
            keys = long[:, None] * len(self.sizes) + part[:, 0]
            at = np.minimum(np.searchsorted(self.entries, keys), len(self.entries) - 1)
            overlap = part[:, 1] + (self.entries[at] == keys).sum(axis=0)
            enough = (100 + self.percent) * overlap >= self.percent * (size + self.sizes[part[:, 0]])
            yield from part[enough, 0].tolist()


def _search_block(percent: int):
    """Links within a block, or between its two halves: each document with the first one it is connected to."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sizes = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shared"]]
        halves = rows["half"].to_numpy()
        two = halves.min() != halves.max()
        indexed = np.flatnonzero(halves == halves.min())
        index = InvertedIndex([sets[i] for i in indexed], sizes[indexed], percent)
        root = np.arange(len(ids))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i in np.flatnonzero(halves == halves.max()).tolist():
            def wanted(found: np.ndarray) -> np.ndarray:
                mine = find(i)
                return np.fromiter(((two or j < i) and find(j) != mine for j in indexed[found].tolist()), bool, len(found))

            for partner in index.partners(sets[i], int(sizes[i]), wanted):
                a, b = find(i), find(int(indexed[partner]))
                root[max(a, b)] = min(a, b)
        joined = [(ids[find(i)], ids[i]) for i in range(len(ids)) if find(i) != i]
        return pd.DataFrame(joined, columns=["a", "b"])

    return search


def _candidate_groups(suspects: DataFrame) -> DataFrame:
    """Documents that meet in a rarest shingle, directly or through others, share a ``meet`` number."""
    lists = suspects.select("doc_id", F.explode("rarest").alias("token"))
    heads = lists.groupBy("token").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    met = connected_components(lists.join(heads, "token").select("a", F.col("doc_id").alias("b")))
    return suspects.drop("rarest").join(met.select(F.col("node").alias("doc_id"), F.col("component").alias("meet")), "doc_id")


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs (doc_id, text)`` by links of ``percent`` or more shingle similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct
    ``width``-word shingles) and ``component_id``, the smallest ``doc_id``
    reachable over links.  Null, empty and wordless texts have no shingles and
    link with nothing.  Rows that share a ``doc_id`` count as one document, so
    they are linked.  A row without ``doc_id`` links with nothing and has a null
    component.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    work = new_work_dir(spark, "jaccard")
    _set_sizes(docs, width).write.parquet(f"{work}/sizes")
    sizes = spark.read.schema("doc_id long, n_shingles long, set_key binary").parquet(f"{work}/sizes")
    classes = sizes.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))

    in_all = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-in_all // BUCKET_SHINGLES))
    shared = _dealt_shingles(docs, width, buckets).groupBy("bucket").applyInPandas(
        _shared_only, "chunk string, ids binary, sizes binary, owners binary, counts binary, tokens binary, spread binary")
    possible = shared.groupBy("chunk").applyInPandas(
        _with_possible_partners(percent), "doc_id long, n_shingles long, rarest array<long>, shared binary")
    possible.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").write.parquet(f"{work}/possible")
    suspects = spark.read.schema(possible.schema).parquet(f"{work}/possible")

    _candidate_groups(suspects).write.parquet(f"{work}/grouped")
    grouped = spark.read.schema("doc_id long, n_shingles long, shared binary, meet long").parquet(f"{work}/grouped")
    weights = grouped.groupBy("meet").agg(F.sum(F.length("shared") / 8).alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    packs = int(total // BLOCK_SHINGLES) + 1
    parts = F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int")
    blocks = grouped.join(weights, "meet").withColumn("parts", parts).withColumn(
        "half", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    ).withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("meet"), F.lit(packs))).otherwise(F.col("meet")).alias("pack"),
        (F.col("parts") == 1).alias("packed"), F.least("half", other).alias("low"), F.greatest("half", other).alias("high")))))
    links = blocks.select("doc_id", "n_shingles", "shared", "half", "pair").groupBy("pair").applyInPandas(
        _search_block(percent), "a long, b long")
    same_id = sizes.where("set_key is not null").select(F.col("doc_id").alias("b"), "set_key").join(
        classes.where("first_id < last_id"), "set_key").groupBy("b").agg(
        F.min("first_id").alias("a"), F.max("first_id").alias("z")).where("a < z").select("a", F.col("z").alias("b"))
    found = connected_components(links.union(same_id))

    copies = classes.where("first_id < last_id").select("set_key", "first_id")
    first = F.coalesce("first_id", "doc_id")
    return (
        sizes.join(copies, "set_key", "left").withColumn("first_id", first)
        .join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id")).alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each linked group, the one with the smallest ``doc_id``, with all its columns.

    Rows without ``doc_id`` stay.  Rows repeated under one ``doc_id`` stay together.
    """
    grouped = jaccard_components(docs, width, percent)
    later = grouped.where("component_id <> doc_id").select(F.col("doc_id").alias("_later_id")).distinct()
    return docs.join(later, docs["doc_id"] == later["_later_id"], "left_anti")
