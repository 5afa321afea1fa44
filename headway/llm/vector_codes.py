"""Compress vectors to one byte a part with learned codebooks, in whole numbers only.

A vector is cut into consecutive parts, and each part is replaced by the number of
its nearest codebook entry.  Parts and entries are compared through their
Walsh-Hadamard transforms: these keep squared distances up to a known factor and
gather most of a difference in the first coefficients, so most entries are ruled
out after a few of them.  Codebooks are learned in passes over all vectors; tasks
send sums only, whose number depends on the codebooks and not on the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import new_work_dir

PARTS = 4
ENTRIES = 256
PASSES = 4
#: Vector components are rounded down to multiples of 1 / SCALE.
SCALE = 1024
#: Coefficients on which all entries are compared before any is ruled out.
_FIRST = 4
#: Vectors compared at once, which bounds a task's memory.
_ROWS = 4096
#: Whole numbers up to this size have squared differences that fit 64 bits in sums of up to 2^11 coefficients.
_SMALL = 1 << 20

Codebooks = list[np.ndarray]


def _transformed(rows: np.ndarray) -> np.ndarray:
    """Sums and differences of each row's values: its products with all rows of a Hadamard matrix."""
    size, step = rows.shape[1], 1
    while step < size:
        pairs = rows.reshape(len(rows), size // (2 * step), 2, step)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(rows), size)
        step *= 2
    return rows


@lru_cache
def _by_sign_changes(size: int) -> np.ndarray:
    """The order of the transform's coefficients from slowly to quickly changing patterns."""
    patterns = _transformed(np.eye(size, dtype=np.int64)).T
    return np.argsort((patterns[:, 1:] != patterns[:, :-1]).sum(axis=1), kind="stable")


def sequency_transform(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, zero-padded to a power of two, slow patterns first.

    The squared distance of two transforms is that of the rows times their padded length.
    """
    size = 1 << max(rows.shape[1] - 1, 0).bit_length()
    padded = np.zeros((len(rows), size), rows.dtype)
    padded[:, :rows.shape[1]] = rows
    return _transformed(padded)[:, _by_sign_changes(size)]


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each row; the lower index where distances are equal.

    An entry is dropped once its partial distance exceeds the whole distance of the
    entry that looked best on the first coefficients, so the result is exact.
    """
    x, e = sequency_transform(rows), sequency_transform(entries)
    size = x.shape[1]
    partial = sum((x[:, k, None] - e[None, :, k]) ** 2 for k in range(min(_FIRST, size)))
    limit = ((x - e[partial.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero((partial <= limit[:, None]).astype(bool))
    distance = partial[row, entry]
    for k in range(_FIRST, size):
        distance = distance + (x[row, k] - e[entry, k]) ** 2
        near = (distance <= limit[row]).astype(bool)
        row, entry, distance = row[near], entry[near], distance[near]
    starts = np.searchsorted(row, np.arange(len(rows)))
    least = np.minimum.reduceat(distance, starts)
    best = np.flatnonzero((distance == least[row]).astype(bool))
    first = best[np.searchsorted(row[best], np.arange(len(rows)))]
    return entry[first], least // size


def _whole_numbers(column: pa.Array, length: int) -> np.ndarray:
    """A list column as rows of ``length`` scaled whole numbers; shorter vectors end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False) * SCALE)
    large = bool(len(scaled)) and np.abs(scaled).max() > _SMALL
    rows = np.zeros((len(column), length), object if large else np.int64)
    rows[np.arange(length) < sizes[:, None]] = [int(v) for v in scaled] if large else scaled.astype(np.int64)
    return rows


def _coded(column: pa.Array, books: Codebooks) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part its number, its values in all rows, their nearest entries and the squared distances."""
    width = books[0].shape[1]
    rows = _whole_numbers(column, width * len(books))
    for part, book in enumerate(books):
        values = rows[:, part * width:(part + 1) * width]
        yield part, values, *nearest_entries(values, book)


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has only finite components, as doubles."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & finite).withColumn(column, F.col(column).cast("array<double>"))


def _first_entries(vectors: DataFrame) -> Codebooks:
    """The parts of the vectors with the smallest ids."""
    by_id = F.col("vec_id").asc_nulls_last()
    # Ids alone come first, so that no task and not the driver gets whole vectors of every partition.
    last, found = vectors.select("vec_id").orderBy(by_id).limit(ENTRIES).agg(F.max("vec_id"), F.count("vec_id")).first()
    first = vectors.where(F.col("vec_id") <= last) if found == ENTRIES else vectors
    rows = [row.embedding for row in first.orderBy(by_id, "embedding").limit(ENTRIES).collect()]
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // PARTS))
    whole = _whole_numbers(pa.array(rows, pa.list_(pa.float64())), width * PARTS)
    return [whole[:, part * width:(part + 1) * width] for part in range(PARTS)]


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Replace each entry by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    width = books[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(book.shape, object) for book in books]
        counts = [np.zeros(len(book), np.int64) for book in books]
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                for part, values, entry, _ in _coded(batch.column(0).slice(at, _ROWS), books):
                    order = np.argsort(entry, kind="stable")
                    used, starts = np.unique(entry[order], return_index=True)
                    sums[part][used] += np.add.reduceat(values[order], starts, axis=0).astype(object)
                    counts[part] += np.bincount(entry, minlength=len(counts[part]))
        for part, (total, count) in enumerate(zip(sums, counts)):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(used) * width, part), pa.int32()), pa.array(np.repeat(used, width), pa.int32()),
                pa.array(np.tile(np.arange(width), len(used)), pa.int32()), pa.array(np.repeat(count[used], width)),
                pa.array([Decimal(int(v)) for v in total[used].ravel()], pa.decimal128(38))],
                ["part", "entry", "place", "used", "total"])

    sums = vectors.select("embedding").mapInArrow(add_up, "part int, entry int, place int, used long, total decimal(38,0)")
    moved = [book.astype(object) for book in books]
    for row in sums.groupBy("part", "entry", "place").agg(F.sum("used").alias("used"), F.sum("total").alias("total")).collect():
        moved[row.part][row.entry, row.place] = int(row.total) // row.used
    small = all(abs(v) <= _SMALL for book in moved for v in book.ravel())
    return [book.astype(np.int64) for book in moved] if small else moved


def learn_codebooks(vectors: DataFrame, passes: int = PASSES) -> Codebooks:
    """Learn one codebook for each part from all of ``vectors (vec_id, embedding)``.

    The first entries are the vectors with the smallest ids, those without an id last.
    Fewer vectors than entries make smaller codebooks, no vectors empty ones.  Vectors
    that are shorter than the longest, or don't divide into equal parts, end in zeros.
    """
    vectors = usable_vectors(vectors)
    books = _first_entries(vectors)
    for _ in range(passes if len(books[0]) else 0):
        books = _moved(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error`` (squared distance) of each usable vector.

    Rows whose vector is null or holds null or non-finite components are left out.
    Repeated rows each stay.  An error too large for a long is null.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                parts = list(_coded(rows.column("embedding"), books))
                digits = np.stack([entry for _, _, entry, _ in parts], axis=1).astype(np.uint8).tobytes().hex()
                size = 2 * len(books)
                error = sum(distance.astype(object) for *_, distance in parts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("label"), pa.array([digits[i:i + size] for i in range(0, len(digits), size)]),
                     pa.array([e if e < 1 << 63 else None for e in error], pa.int64())], ["vec_id", "label", "code", "error"])

    chosen = usable_vectors(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    return chosen.mapInArrow(code, "vec_id long, label string, code string, error long")


def codebooks_digest(books: Codebooks) -> str:
    """SHA-256 of all components, as decimal numbers between commas, by part, entry and place."""
    return sha256(",".join(str(v) for book in books for v in book.ravel()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Learn codebooks from ``vectors (vec_id, embedding, label)`` and encode all of them.

    Adds to the columns of ``encode_vectors`` the ``label_error``, the sum of errors over
    equal labels (rows without a label together), and the codebooks' digest.  Other
    columns are ignored.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    books = learn_codebooks(vectors)
    path = new_work_dir(spark, "vector-codes")
    encode_vectors(vectors, books).write.parquet(path)
    coded = spark.read.schema("vec_id long, label string, code string, error long").parquet(path)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")), "left").drop("_label").withColumn(
        "codebooks_sha256", F.lit(codebooks_digest(books)))
