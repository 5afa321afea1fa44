"""Deal documents to shards on a consistent-hash ring whose shards have bounded loads.

Every shard owns many points of a ring, and a document belongs to the next point
clockwise from its own place.  A shard takes no more than its share; documents that
find it full continue to the next shard with room.  Another shard therefore takes
over parts of the ring from all others, and most documents stay where they were.

The ring has a fixed number of places, so the driver deals places, not documents:
it needs only the number of documents at each.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.columns import text_of

#: Places of the ring, as bits of a hash.
PLACE_BITS = 16
#: Points that each shard owns.
POINTS = 128
#: Bytes that a stored document needs besides its text.
ROW_BYTES = 16


def _hashed(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big")


def ring_points(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """All points of the ring in clockwise order: place and shard."""
    return sorted((_hashed(f"shard {s} point {n}") >> (64 - PLACE_BITS), s) for s in range(shards) for n in range(points))


def deal_places(counts: dict[int, int], shards: int, slack: float = 0.0, points: int = POINTS) -> list[tuple[int, int, int, int, int]]:
    """Deal the documents counted at each place: place, shard, first and last of them (from 1), and slots filled before.

    A shard takes its even share, or with ``slack`` so much more.  Without slack the
    shards' counts differ by one at most.  Places come in a fixed shuffled order, so that
    no part of the ring always finds its shard full.  At most one place is split for
    each shard that fills up.
    """
    share, rest = divmod(sum(counts.values()), shards)
    most = [int((share + (s < rest)) * (1 + slack)) for s in range(shards)]
    held, ring, dealt = [0] * shards, [p for p in ring_points(shards, points) if most[p[1]]], []
    for place in sorted(counts, key=lambda p: _hashed(f"place {p}")):
        done = 0
        while done < counts[place]:
            shard = ring[bisect_left(ring, (place, 0)) % len(ring)][1]
            taken = min(counts[place] - done, most[shard] - held[shard])
            dealt.append((place, shard, done + 1, done + taken, held[shard]))
            held[shard] += taken
            done += taken
            if held[shard] == most[shard]:
                ring = [p for p in ring if p[1] != shard]
    return dealt


def _place(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string")), 64 - PLACE_BITS).cast("int")


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """The shard of each row of ``docs (doc_id, text)`` and its slot there, counted from 0 without gaps.

    Returns ``doc_id``, ``size`` (bytes to store it), ``text_crc32`` (of the UTF-8 text),
    ``shard`` and ``slot``.  A null text counts as empty.  Rows without ``doc_id`` share a
    place of the ring, as do rows that repeat one; they overflow like all others.  Other
    columns are ignored.  An empty table gives no rows.
    """
    counts = {row.place: row["count"] for row in docs.groupBy(_place("doc_id").alias("place")).count().collect()}
    dealt = docs.sparkSession.createDataFrame(
        deal_places(counts, shards, slack), "place int, shard int, first long, last long, before long")
    text = text_of().cast("binary")
    measured = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                           _place("doc_id").alias("_place"))
    number = F.row_number().over(Window.partitionBy("_place").orderBy("doc_id", "text_crc32", "size"))
    # One row for each place and full shard at most, whatever the number of documents.
    return measured.withColumn("_number", number).join(
        F.broadcast(dealt), (F.col("_place") == F.col("place")) & F.col("_number").between(F.col("first"), F.col("last"))).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("_number") - F.col("first")).alias("slot"))
