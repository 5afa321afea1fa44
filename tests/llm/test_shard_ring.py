"""Shards of small made-up tables: even counts, gapless slots, and few moves when a shard is added."""

from collections import Counter
from zlib import crc32

from headway.llm.shard_ring import assign_shards, deal_places, ring_points

SCHEMA = "doc_id long, text string, shard string"


def test_every_row_gets_its_own_slot_and_counts_are_even(table):
    rows = [(i, None if i % 9 == 0 else "é" * (i % 50), "clash") for i in range(500)]
    rows += [(7, "again", ""), (7, "again", ""), (None, "no id", ""), (None, None, ""), (600, "long " * 100_000, "")]
    found = assign_shards(table(rows, SCHEMA), 7).collect()
    texts = Counter((i, len((t or "").encode()) + 16, crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == texts
    held = Counter(r.shard for r in found)
    assert set(held) == set(range(7)) and max(held.values()) - min(held.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, n) for s in held for n in range(held[s])}


def test_fewer_rows_than_shards_and_no_rows(table):
    found = assign_shards(table([(1, "a", ""), (2, "b", "")], SCHEMA), 5).collect()
    assert len({r.shard for r in found}) == 2 and {r.slot for r in found} == {0}
    assert assign_shards(table([], SCHEMA), 5).collect() == []


def shards_by_key(counts, shards, slack=0.0):
    return {(place, n): s for place, s, first, last, _ in deal_places(counts, shards, slack) for n in range(first, last + 1)}


def test_dealing_places_equals_dealing_keys_one_by_one():
    counts = {place: 1 + place % 3 for place in range(0, 1 << 16, 701)}
    found = shards_by_key(counts, 6)
    order = list(dict.fromkeys(place for place, *_ in deal_places(counts, 6)))
    share, rest = divmod(sum(counts.values()), 6)
    room, ring = [share + (s < rest) for s in range(6)], ring_points(6)
    for place in order:
        clockwise = [s for p, s in ring if p >= place] + [s for _, s in ring]
        for number in range(1, counts[place] + 1):
            shard = next(s for s in clockwise if room[s])
            room[shard] -= 1
            assert found[place, number] == shard


def test_another_shard_moves_few_keys():
    counts = {place: 20 for place in range(1 << 16)}
    for slack, most in ((0.0, 0.05), (0.1, 0.03)):
        before, after = shards_by_key(counts, 40, slack), shards_by_key(counts, 41, slack)
        moved = sum(before[key] != after[key] for key in before) / len(before)
        assert moved < most
