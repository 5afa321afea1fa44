"""Adaptive context-mixing range coder for token ids, in blocks that stand for themselves.

For each id, an order-2 and an order-1 context predict the id that followed them
last.  How often each was right, given how sure it was, is learned as the block
goes and decides how the code range is shared between the two predictions and the
order-0 distribution of all ids.  Every block starts from the same state, so one
can be decoded without the others.  All blocks of a segment advance together, one
id each per step, as NumPy arrays.

Inside this module an id stands as ``id + 1``; 0 means that nothing was seen yet.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 1024
#: Contexts that a block remembers for each order; a power of two.
SLOTS = 512
#: The code range has at most WINDOW bits. Below LEAST, its 16 top bits are settled and move to the output.
WINDOW = 56
LEAST, UNIT = 1 << (WINDOW - 16), 16
#: Shares of the three events are counted in parts of 2**SHARE_BITS, and move by 1 / 2**RATE towards what happened.
SHARE_BITS, RATE = 16, 4
_ALL, _MIN = 1 << SHARE_BITS, 64
#: Where the first and the second share end after one event happened for ever.
_FIRST_GOAL = np.array([_ALL - 2 * _MIN, _MIN, _MIN])
_SECOND_GOAL = np.array([_ALL - _MIN, _ALL - _MIN, 2 * _MIN])


def _first_shares() -> tuple[np.ndarray, np.ndarray]:
    """Where the two predictions' shares end at a block's start, by how often in a row each was right (0 to 3)."""
    far, near = np.repeat([0.1, 0.5, 0.7, 0.85], 4), np.tile([0.1, 0.3, 0.5, 0.7], 4)
    return (far * _ALL).astype(np.int64), ((far + (1 - far) * near) * _ALL).astype(np.int64)


class _Predictions:
    """The contexts and event shares of all blocks."""

    def __init__(self, blocks: int):
        # The id that last followed a context, times 4, plus how often in a row it did.
        self.far, self.near = np.zeros(blocks * SLOTS, np.int32), np.zeros(blocks * SLOTS, np.int32)
        self.first, self.second = (np.tile(share, blocks) for share in _first_shares())
        self.slot, self.share = np.arange(blocks) * SLOTS, np.arange(blocks) * 16
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def look(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The order-2 and order-1 predictions, and where their shares end."""
        self.far_at = self.slot + ((self.last * 37 + self.before) & (SLOTS - 1))
        self.near_at = self.slot + (self.last & (SLOTS - 1))
        self.far_now, self.near_now = self.far.take(self.far_at), self.near.take(self.near_at)
        self.at = self.share + (((self.far_now & 3) << 2) | (self.near_now & 3))
        self.ends = self.first.take(self.at), self.second.take(self.at)
        return self.far_now >> 2, self.near_now >> 2, *self.ends

    def learn(self, ids: np.ndarray, far_right: np.ndarray, near_right: np.ndarray, event: np.ndarray) -> None:
        first, second = self.ends
        self.first[self.at] = first + ((_FIRST_GOAL.take(event) - first) >> RATE)
        self.second[self.at] = second + ((_SECOND_GOAL.take(event) - second) >> RATE)
        fresh = ids << 2
        most = fresh | 3
        self.far[self.far_at] = np.where(far_right, np.minimum(self.far_now + 1, most), fresh)
        self.near[self.near_at] = np.where(near_right, np.minimum(self.near_now + 1, most), fresh)
        self.before, self.last = self.last, ids.astype(np.int64)


class _Frequencies:
    """The order-0 distribution: every id that occurs has a share of ``2**bits``, at least 1."""

    def __init__(self, counts: np.ndarray):
        used = np.flatnonzero(counts)
        self.bits = max(18, len(used).bit_length() + 2)
        spare = (1 << self.bits) - len(used)
        reached = np.cumsum(counts[used].astype(np.int64))
        ends = reached * spare // reached[-1] + np.arange(1, len(used) + 1)
        sizes = np.diff(ends, prepend=0)
        self.size, self.start = np.zeros(len(counts) + 1, np.int64), np.zeros(len(counts) + 1, np.int64)
        self.size[used + 1], self.start[used + 1] = sizes, ends - sizes
        self.owner = np.repeat((used + 1).astype(np.int32), sizes)


def encode(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Code ``ids`` in blocks of ``BLOCK_IDS``; ``counts`` says how often each id occurs, for the order-0 distribution."""
    if not len(ids):
        return []
    blocks, steps = -(-len(ids) // BLOCK_IDS), min(BLOCK_IDS, len(ids))
    table = np.full(blocks * steps, ids[-1] + 1, np.int32)  # the last block is filled up with its last id
    table[:len(ids)] = ids + 1
    table = np.ascontiguousarray(table.reshape(blocks, steps).T)
    model, all_ids = _Predictions(blocks), _Frequencies(counts)
    low, width = np.zeros(blocks, np.int64), np.full(blocks, 1 << WINDOW, np.int64)
    units, used = np.zeros((4 * steps + 2, blocks), np.uint32), np.zeros(blocks, np.int64)
    for now in table:
        far, near, first, second = model.look()
        far_right, near_right = far == now, near == now
        event = np.where(far_right, 0, 2 - near_right)
        part = width >> SHARE_BITS
        start = np.where(far_right, 0, np.where(near_right, first, second))
        end = np.where(far_right, first, np.where(near_right, second, _ALL))
        low += part * start
        width = part * (end - start)
        rest = np.flatnonzero(event == 2)
        some = now[rest]
        part = width[rest] >> all_ids.bits
        low[rest] += part * all_ids.start.take(some)
        width[rest] = part * all_ids.size.take(some)
        while len(ready := np.flatnonzero(width < LEAST)):
            settled = low[ready]
            units[used[ready], ready] = settled >> (WINDOW - UNIT)
            used[ready] += 1
            low[ready] = (settled & (LEAST - 1)) << UNIT
            width[ready] <<= UNIT
        model.learn(now, far_right, near_right, event)
    # The range is at least LEAST wide, so one more unit names a number inside it; the decoder reads zeros behind it.
    units[used, np.arange(blocks)] = (low + LEAST - 1) >> (WINDOW - UNIT)
    used += 1
    for row in range(int(used.max()) - 1, 0, -1):  # a sum that outgrew its unit carries into the one before
        units[row - 1] += units[row] >> UNIT
    rows = np.ascontiguousarray(units[:int(used.max())].T.astype(">u2"))
    return [row[:n].tobytes() for row, n in zip(rows, used.tolist())]


def decode(coded: list[bytes], length: int, counts: np.ndarray) -> np.ndarray:
    """The ``length`` ids that ``encode`` got."""
    if not length:
        return np.zeros(0, np.int64)
    blocks, steps, head = len(coded), min(BLOCK_IDS, length), WINDOW // 8
    longest = head + 2 * (max(map(len, coded)) // 2 + 4)
    padded = np.frombuffer(b"".join(block.ljust(longest, b"\0") for block in coded), np.uint8).reshape(blocks, longest)
    units = np.ascontiguousarray(padded[:, head:]).view(">u2").astype(np.int64).T.copy()
    # How far into the code range each block's number lies.
    inside = np.array([int.from_bytes(row[:head].tobytes()) for row in padded], np.int64)
    width, used = np.full(blocks, 1 << WINDOW, np.int64), np.zeros(blocks, np.int64)
    model, all_ids = _Predictions(blocks), _Frequencies(counts)
    table = np.zeros((steps, blocks), np.int32)
    for now in table:
        far, near, first, second = model.look()
        part = width >> SHARE_BITS
        first, second = part * first, part * second
        past_first, past_second = inside >= first, inside >= second
        start = np.where(past_second, second, np.where(past_first, first, 0))
        width = np.where(past_second, part << SHARE_BITS, np.where(past_first, second, first)) - start
        inside -= start
        now[:] = np.where(past_first, near, far)
        rest = np.flatnonzero(past_second)
        part, place = width[rest] >> all_ids.bits, inside[rest]
        found = all_ids.owner.take(place // part)
        inside[rest] = place - part * all_ids.start.take(found)
        width[rest] = part * all_ids.size.take(found)
        now[rest] = found
        while len(ready := np.flatnonzero(width < LEAST)):
            inside[ready] = (inside[ready] << UNIT) | units[used[ready], ready]
            used[ready] += 1
            width[ready] <<= UNIT
        model.learn(now, far == now, near == now, past_first.astype(np.int64) + past_second)
    return table.T.ravel()[:length] - 1
