"""Vector codes against a plain Python version of the same codebooks; all vectors are made up."""

import math
import random
from hashlib import sha256

import numpy as np

from headway.llm.vector_codes import compress_vectors, nearest_entries, sequency_transform

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def compressed(rows):
    """Codes, errors and the digest, component by component and with Python's own whole numbers."""
    usable = [(i, v, label) for i, v, label, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = -(-max(len(v) for _, v, _ in usable) // 4)
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] + [0] * (4 * width - len(v)) for i, v, _ in usable}
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(whole[i], p) for i in sorted(whole)[:256]] for p in range(4)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min((distance(v, e), k) for k, e in enumerate(book))
    for _ in range(4):
        for p in range(4):
            taken = {}
            for v in whole.values():
                taken.setdefault(nearest(cut(v, p), books[p])[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(taken[k]) for c in zip(*taken[k])] if k in taken else e for k, e in enumerate(books[p])]
    final = {i: [nearest(cut(v, p), books[p]) for p in range(4)] for i, v in whole.items()}
    digest = sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in final.items()}, digest


def test_codes_equal_plain_python(table):
    chance = random.Random(5)
    vectors = [[chance.gauss(0, 0.4) for _ in range(12)] for _ in range(330)]
    vectors[40:60] = [vectors[3]] * 20
    rows = [(1000 - i, v, None if i % 5 == 0 else i % 3, "clash") for i, v in enumerate(vectors)]
    rows += [(2000, None, 1, ""), (2001, [1.0, None] * 6, 1, ""), (2002, [math.nan] * 12, None, ""), (2003, [math.inf] * 12, 2, ""),
             (2004, [0.5] * 7, 2, ""), (2005, [3e5, -2e5] * 6, 2, "")]
    want, digest = compressed(rows)
    found = compress_vectors(table(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == want and len(found) == len(want)
    assert {r.codebooks_sha256 for r in found} == {digest}
    labels = {i: label for i, _, label, _ in rows}
    for row in found:
        assert row.label_error == sum(e for i, (_, e) in want.items() if labels[i] == labels[row.vec_id])


def test_few_and_no_vectors(table):
    assert compress_vectors(table([], SCHEMA)).collect() == []
    row, = compress_vectors(table([(None, [0.25], None, "")], SCHEMA)).collect()
    assert (row.vec_id, row.code, row.error, row.label_error) == (None, "00000000", 0, 0)


def test_transform_keeps_distances_and_ties_take_the_lower_entry():
    rows = np.random.default_rng(1).integers(-50, 50, (40, 11))
    spread = sequency_transform(rows)
    assert (((spread[0] - spread) ** 2).sum(axis=1) == 16 * ((rows[0] - rows) ** 2).sum(axis=1)).all()
    entry, distance = nearest_entries(np.array([[1], [4]]), np.array([[0], [2], [2], [6]]))
    assert entry.tolist() == [0, 1] and distance.tolist() == [1, 4]
