"""Token-id files: texts tokenized in ``doc_id`` order and stored in checksummed, range-coded segments.

A file is a row of segments.  Each has a header with its sizes and a checksum, the
documents' ids and lengths, how often each token id occurs, and independently coded
blocks with a checksum each.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headway.llm.files import shared_folder
from headway.llm.range_coder import decode, encode
from headway.llm.text_arrays import NOT_SPACE, chunks, span_hashes, text_buffers, word_spans

MAGIC = b"TIDS"
#: A segment ends with the document that brings it to so many ids.
SEGMENT_IDS = 1 << 20
#: Words whose ids a Python process remembers.  Beyond them the later half is forgotten: frequent words come early.
REMEMBERED_WORDS = 1_000_000
#: Bytes of text that are tokenized at once.
TEXT_BYTES = 1 << 20
#: Letters whose lower case and composed form are single characters.
_SIMPLE = re.compile("[A-Za-zÀ-ÖØ-öø-į]+")
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: How byte-level vocabularies spell bytes: printable ones as themselves, the others from U+0100 on.
_SPELLED = {b: b for b in _PRINTED} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}
_STOPS = np.zeros(256, dtype=bool)
_STOPS[[0x2C, 0x2E]] = True


class TextEncoder:
    """Token ids of whole texts, the same as the tokenizer's own.

    A tokenizer that drops white space and case, and never joins words, is asked once
    for each distinct word.  Any other is given the whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        whole = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = (whole("One two.\n\tthree") == whole("one") + whole("two") + whole(".") + whole("three")
                        and all(self._simple(w) == whole(w) for w in ("word", "Élève", "straße", "ÄÖ")))
        #: Hashes of all known words, in order, and each one's number among the words in ``ids``.
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.bounds, self.ids = array("q", [0]), array("i")

    def _simple(self, word: str) -> list[int]:
        word = word.lower()
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_SPELLED)
        return [token.id for token in self.model.tokenize(spelled)]

    def _forget(self) -> None:
        kept = REMEMBERED_WORDS // 2
        early = self.number < kept
        self.known, self.number = self.known[early], self.number[early]
        del self.bounds[kept + 1:]
        del self.ids[self.bounds[-1]:]

    def _learn(self, words: list[str]) -> None:
        simple = [_SIMPLE.fullmatch(word) is not None for word in words]
        other = [word for word, plain in zip(words, simple) if not plain]
        encoded = iter(self.tokenizer.encode_batch_fast(other, add_special_tokens=False))
        for word, plain in zip(words, simple):
            self.ids.extend(self._simple(word) if plain else next(encoded).ids)
            self.bounds.append(len(self.ids))

    def _numbers(self, hashes: np.ndarray, spell: Callable[[int], str]) -> np.ndarray:
        """The words' numbers in ``ids``, by their sorted hashes; ``spell`` gives the text of one still unknown."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != hashes) if len(self.known) else np.arange(len(hashes))
        first = len(self.bounds) - 1
        self._learn([spell(i) for i in new.tolist()])
        self.number = np.insert(self.number, at[new], np.arange(first, first + len(new), dtype=np.int32))
        self.known = np.insert(self.known, at[new], hashes[new])
        return self.number[np.searchsorted(self.known, hashes)]

    def __call__(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by ``end_id``, and their number for each text."""
        if not self.by_word:
            rows = self.tokenizer.encode_batch_fast([t.as_py() or "" for t in column], add_special_tokens=False)
            lists = [np.array([*row.ids, end_id], np.int32) for row in rows]
            return np.concatenate(lists), np.array([len(x) for x in lists])
        data, offsets = text_buffers(column)
        starts, ends, first = word_spans(data, offsets, NOT_SPACE)
        # A comma or full stop behind an ASCII letter is a word of its own.
        before = data[np.maximum(ends - 2, 0)] | 0x20
        cuts = ends[(ends - starts > 1) & _STOPS[data[ends - 1]] & (before >= 0x61) & (before <= 0x7A)] - 1
        starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
        first = np.searchsorted(starts, offsets)
        keys, example, spread = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        place = self._numbers(keys, lambda i: raw[starts[example[i]]:ends[example[i]]].decode())

        bounds, known = np.frombuffer(self.bounds, np.int64), np.frombuffer(self.ids, np.int32)
        begin, size = bounds[place][spread], (bounds[place + 1] - bounds[place])[spread]
        reached = np.concatenate(([0], np.cumsum(size)))
        lengths = reached[first[1:]] - reached[first[:-1]] + 1
        ids = np.full(int(lengths.sum()), end_id, np.int32)
        number = np.arange(reached[-1])
        ids[number + np.repeat(np.arange(len(column)), lengths - 1)] = known[np.repeat(begin - reached[:-1], size) + number]
        return ids, lengths


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    """One encoder per Python process, so that tasks share the words it has learned."""
    return TextEncoder(path)


class BrokenFile(ValueError):
    """A token file that ends early or fails a checksum."""


_HEAD = "<4sIQIIII"


def segment_bytes(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment: the given documents and all their ids."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    blocks = encode(ids, counts)
    about = zlib.compress(b"".join((
        np.array([d if d is not None else 0 for d in doc_ids], "<i8").tobytes(), np.array([d is None for d in doc_ids], "u1").tobytes(),
        lengths.astype("<i8").tobytes(), used.astype("<u4").tobytes(), counts[used].astype("<i8").tobytes(),
        np.array([len(b) for b in blocks], "<u4").tobytes(), np.array([zlib.crc32(b) for b in blocks], "<u4").tobytes())))
    return b"".join((struct.pack(_HEAD, MAGIC, len(doc_ids), len(ids), len(used), len(blocks), len(about), zlib.crc32(about)), about, *blocks))


def _exactly(source: BinaryIO, size: int) -> bytes:
    data = source.read(size)
    if len(data) != size:
        raise BrokenFile("the file ends inside a segment")
    return data


def read_segments(source: BinaryIO) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, lengths and token ids of each segment in turn; raises ``BrokenFile`` at the first fault."""
    while head := source.read(struct.calcsize(_HEAD)):
        if len(head) != struct.calcsize(_HEAD) or not head.startswith(MAGIC):
            raise BrokenFile("a segment does not start with its header")
        _, docs, length, used, blocks, size, check = struct.unpack(_HEAD, head)
        about = _exactly(source, size)
        if zlib.crc32(about) != check:
            raise BrokenFile("a segment's description fails its checksum")
        about, parts, at = zlib.decompress(about), [], 0
        for kind, number in (("<i8", docs), ("u1", docs), ("<i8", docs), ("<u4", used), ("<i8", used), ("<u4", blocks), ("<u4", blocks)):
            parts.append(np.frombuffer(about, kind, number, at))
            at += parts[-1].nbytes
        doc_ids, missing, lengths, known, times, sizes, checks = parts
        coded = [_exactly(source, n) for n in sizes.tolist()]
        for number, block in enumerate(coded):
            if zlib.crc32(block) != checks[number]:
                raise BrokenFile(f"block {number} of a segment fails its checksum")
        counts = np.zeros(int(known.max()) + 1 if used else 0, np.int64)
        counts[known] = times
        yield [None if gone else d for d, gone in zip(doc_ids.tolist(), missing.tolist())], lengths, decode(coded, length, counts)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, order: Column | None = None) -> DataFrame:
    """Tokenize ``docs (doc_id, text)`` and write the ids in ascending ``order``, one file per range of it.

    Returns the stored list of files: ``path``, ``part`` (their order) and ``ids`` (how
    many).  A repeated or lost task leaves a file that is not on the list.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, output, total = None, None, 0
        names, lengths, ids, held = [], [], [], 0

        def flush() -> None:
            output.write(segment_bytes(names, np.concatenate(lengths), np.concatenate(ids)))

        for batch in batches:
            for part in chunks(batch, size=TEXT_BYTES):
                if output is None:
                    encoder = _encoder(tokenizer_path)
                    system, place = fs.FileSystem.from_uri(folder)
                    system.create_dir(place, recursive=True)
                    name = f"tokens-{uuid.uuid4().hex}.bin"
                    output = system.open_output_stream(f"{place}/{name}", compression=None)
                found, sizes = encoder(part.column("text"), end_id)
                names += part.column("doc_id").to_pylist()
                lengths.append(sizes)
                ids.append(found)
                held, total = held + len(found), total + len(found)
                if held >= SEGMENT_IDS:
                    flush()
                    names, lengths, ids, held = [], [], [], 0
        if output is not None:
            if names:
                flush()
            output.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{name}"]), pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([total], pa.int64())],
                ["path", "part", "ids"])

    listed = f"{folder}-list"
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    docs.select(doc_id, F.col("text").cast("string").alias("text"), (doc_id if order is None else order).alias("_order")).repartitionByRange(
        "_order").sortWithinPartitions("_order", "doc_id", "text").drop("_order").mapInArrow(write, "path string, part int, ids long").write.parquet(listed)
    return spark.read.schema("path string, part int, ids long").parquet(listed)


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                system, place = fs.FileSystem.from_uri(file["path"])
                start = file["start"]
                with system.open_input_stream(place, compression=None) as source:
                    for doc_ids, lengths, ids in read_segments(source):
                        ends = np.cumsum(lengths)
                        ids = ids.astype("<u4")
                        checks = [zlib.crc32(ids[end - n:end]) for end, n in zip(ends.tolist(), lengths.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths), pa.array(checks, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"])
                        start += int(ends[-1])

    # One row per file, so the running sum over the list is small however large the files are.
    placed = files.select("path", "part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("start"))
    return placed.repartitionByRange(max(1, files.count()), "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int = 1, order: Column | None = None) -> DataFrame:
    """Write all of ``docs`` as token files in the shared folder and describe what they hold, read back from them.

    The files follow ``doc_id``, or the expression ``order``.
    Null and empty texts have the end id only.  Rows without ``doc_id`` come first;
    rows that share one keep their own entries.  Other columns are ignored.
    """
    folder = shared_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_path, folder, end_id, order))
