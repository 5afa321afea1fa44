"""Language identification in two steps: the language family first, then the language within it.

Texts become normalised counts of hashed byte groups.  One linear support vector
machine per family picks the family; within it, one machine for each pair of
languages votes.  Related languages are thus told apart by machines that have
seen nothing but the two of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.text_arrays import chunks, text_buffers

FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
}
UNKNOWN = "und"
#: A text with a lower score lies so near a border between languages that it belongs to neither side.
#: Nearly all clean texts that the model has not seen score higher, texts in other languages and scripts lower.
LEAST_SCORE = 0.65
DIMENSIONS = 2048
#: Longest run of bytes that is counted as one feature.
LONGEST_GROUP = 3


def family_of(language: str) -> str:
    """The family of a language code; a language outside the table is a family of its own."""
    return next((family for family, members in FAMILIES.items() if language in members), language)


def features(column: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed byte groups, with A-Z as a-z."""
    data, offsets = text_buffers(column)
    data = data.astype(np.uint32)
    data += np.uint32(32) * ((data >= 0x41) & (data <= 0x5A))
    owner = np.repeat(np.arange(len(column), dtype=np.int64) * DIMENSIONS, np.diff(offsets))
    counts = np.zeros(len(column) * DIMENSIONS)
    group = np.zeros(len(data), dtype=np.uint32)
    for length in range(1, LONGEST_GROUP + 1):
        group = group[:len(data) - length + 1] * np.uint32(0x9E3779B1) + data[length - 1:] + np.uint32(1)
        if not len(group):
            break
        inside = owner[:len(group)] == owner[length - 1:]
        slots = owner[:len(group)] + ((group * np.uint32(0x85EBCA6B)) >> np.uint32(21))
        counts += np.bincount(slots[inside], minlength=len(counts))
    counts = counts.reshape(len(column), DIMENSIONS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


@dataclass
class Machine:
    """A linear separator whose output is a probability for its positive side."""

    weights: np.ndarray
    bias: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-4 * np.clip(rows @ self.weights + self.bias, -20, 20)))


def train_machine(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> Machine:
    """Fit a support vector machine by accelerated descent on the squared hinge loss; both sides weigh the same."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    rate = np.float32(1 / (2 * float((share * (rows**2).sum(axis=1)).sum()) + penalty))
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (rows @ ahead))
        following = ahead + rate * (2 * (share * sign * short) @ rows - np.float32(penalty) * ahead)
        ahead, weights = following + np.float32(step / (step + 3)) * (following - weights), following
    return Machine(weights[:-1].astype(np.float32), float(weights[-1]))


class LanguageModel:
    """Machines for families and for each pair of languages within a family."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        names = np.array(languages, dtype=object)
        own_family = np.array([family_of(x) for x in languages], dtype=object)
        self.members = {f: sorted(set(names[own_family == f])) for f in sorted(set(own_family))}
        self.family = {f: train_machine(rows, own_family == f) for f in self.members} if len(self.members) > 1 else {}
        self.pairs = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                both = (names == a) | (names == b)
                self.pairs[a, b] = train_machine(rows[both], names[both] == a)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and the probability of the weakest decision that led to it."""
        families = list(self.members)
        sure = np.stack([self.family[f](rows) for f in families]) if self.family else np.ones((1, len(rows)))
        chosen, score = sure.argmax(axis=0), sure.max(axis=0)
        named = np.empty(len(rows), dtype=object)
        for number, family in enumerate(families):
            at = np.flatnonzero(chosen == number)
            members = self.members[family]
            won = np.ones((len(members), len(at)))
            votes = np.zeros((len(members), len(at)))
            for (i, a), (j, b) in combinations(enumerate(members), 2):
                first = self.pairs[a, b](rows[at])
                votes[i] += first >= 0.5
                votes[j] += first < 0.5
                won[i], won[j] = np.minimum(won[i], first), np.minimum(won[j], 1 - first)
            best = (votes + won / 2).argmax(axis=0)
            named[at] = np.array(members, dtype=object)[best]
            score[at] = np.minimum(score[at], won[best, np.arange(len(at))])
        return named, score


def train_language_model(labelled: DataFrame, per_language: int = 500) -> LanguageModel | None:
    """Fit on about ``per_language`` whole texts of each language of ``labelled (doc_id, text, lang)``.

    The sample is a hashed share of each language's rows, so it is the same on
    every run.  Rows without id, text or language are ignored; None if none is left.
    """
    rows = labelled.select("doc_id", "lang", "text").where("doc_id is not null and text is not null and lang is not null")
    counts = rows.groupBy("lang").count().select(F.col("lang").alias("_lang"), "count")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count")
    chosen = rows.select("doc_id", "lang").join(counts, F.col("lang") == F.col("_lang")).where(
        place < per_language * 1_000_000).select(F.col("doc_id").alias("_id")).distinct()
    # The sample is bounded by per_language, so its ids can go to every task and no text is shuffled.
    sample = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("lang", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                values = [x.tobytes() for x in features(part.column("text")).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(values, pa.binary())], ["lang", "features"])

    known = sample.mapInArrow(measure, "lang string, features binary").collect()
    if not known:
        return None
    known.sort(key=lambda row: (row["lang"], bytes(row["features"])))
    return LanguageModel(np.stack([np.frombuffer(row["features"], np.float16) for row in known]).astype(np.float32),
                         [row["lang"] for row in known])


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def judge_texts(column: pa.Array, model: LanguageModel | None) -> tuple[np.ndarray, np.ndarray]:
    """The language and score of each text; ``und`` and 0 for one that is null or has no letter, or without a model."""
    letters = np.fromiter((has_letter(text.as_py()) for text in column), bool, len(column))
    if model is None:
        letters[:] = False
        return np.full(len(column), UNKNOWN, object), np.zeros(len(column))
    named, score = model.predict(features(column))
    return np.where(letters, named, UNKNOWN), np.where(letters, score, 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Rows ``(doc_id, lang_pred, score)`` for each row of ``docs (doc_id, text)``; other columns are ignored."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                named, score = judge_texts(part.column("text"), model)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(named, pa.string()), pa.array(score, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: LanguageModel | None, least_score: float = LEAST_SCORE) -> DataFrame:
    """Keep the rows of ``docs`` whose text is in a language that ``model`` knows, with all their columns.

    A text without letters goes, and so does one whose score is below
    ``least_score``.  Without a model nothing is known against a text with letters, so it stays.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                if model is None:
                    known = [has_letter(text.as_py()) for text in part.column("text")]
                else:
                    named, score = judge_texts(part.column("text"), model)
                    known = (named != UNKNOWN) & (score >= least_score)
                yield part.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
