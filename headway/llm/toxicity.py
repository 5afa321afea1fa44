"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models back off to the same distribution, which counts how many different
words come before a word anywhere in the corpus.  An expression that is too rare
to tell the classes apart gets that shared probability in both, so it says
nothing.  A text's evidence is the difference of its two log-likelihoods,
normalised by its length, and a logistic curve turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.text_arrays import LETTERS, chunks, mix, span_hashes, text_buffers, word_spans, WORD_STEP

DISCOUNT = 0.75
#: Word pairs are counted in parts that stand for about this many bytes of text.
PART_BYTES = 1 << 25
#: Pairs that a task gathers before it passes them on.
MOST_HELD = 1 << 22
#: How many standard deviations apart the class counts must lie to overrule the shared distribution.
CLEAR = 4.0
#: The least log-likelihood ratio that counts.  Smaller ones come from topics or languages being unevenly toxic.
TELLING = 2.3


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts, the word before each (0 at a text's start), and each text's first word."""
    data, offsets = text_buffers(column)
    starts, ends, first = word_spans(data, offsets, LETTERS)
    words = span_hashes(data, starts, ends)
    before = np.concatenate((np.zeros(1, np.uint64), words[:-1]))[:len(words)]
    before[first[:-1][first[:-1] < len(words)]] = 0
    return words, before, first


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * WORD_STEP + words)


def shared_backoff(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """For each of ``words``, the share of all distinct (previous word, word) pairs of ``docs`` that end in it.

    The pairs are told apart over the whole corpus, so a word has as many
    previous words as the corpus holds.  A pair travels as one 64-bit code: the
    place of its word in ``words`` in the lowest bits, its hash in the others.
    Codes are dealt out by range, into more parts the more text there is.
    """
    if not len(words):
        return np.zeros(0)
    order = np.argsort(words)
    known = words[order]
    place_bits = np.uint64((1 << len(words).bit_length()) - 1)  # the place len(words) stands for all other words
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    borders = np.array([(i << 64) // (size // PART_BYTES + 1) for i in range(1, size // PART_BYTES + 1)], np.uint64)

    def packed(codes: np.ndarray) -> pa.RecordBatch:
        # Sorted codes share their highest bytes, so they compress well when equal bytes stand together.
        parts = [part.view(np.uint8).reshape(-1, 8).T.tobytes() for part in np.split(codes, np.searchsorted(codes, borders))]
        return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())], ["part", "codes"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            for part in chunks(batch):
                found, before, _ = _words(part.column("text"))
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                place = np.where(known[at] == found, order[at], len(known)).astype(np.uint64)
                held.append(np.unique((_pair(before, found) & ~place_bits) | place))
                waiting += len(held[-1])
                if waiting > MOST_HELD:
                    yield packed(np.unique(np.concatenate(held)))
                    held, waiting = [], 0
        if held:
            yield packed(np.unique(np.concatenate(held)))

    def count(rows: pa.Table) -> pa.Table:
        codes = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for x in rows["codes"]]))
        place, contexts = np.unique(codes & place_bits, return_counts=True)
        return pa.table({"place": place.astype(np.int64), "contexts": contexts.astype(np.int64)})

    found = docs.select("text").mapInArrow(pairs, "part long, codes binary").groupBy("part").applyInArrow(
        count, "place long, contexts long").groupBy("place").agg(F.sum("contexts").alias("contexts")).toArrow()
    contexts = np.zeros(len(words) + 1)
    contexts[found["place"].to_numpy()] = found["contexts"].to_numpy()
    return contexts[:-1] / max(1, contexts.sum())


def _counts(sample: DataFrame) -> pd.DataFrame:
    """How many ordinary and toxic texts of ``sample (text, toxic)`` hold each (previous word, word).

    A text counts once however often it repeats itself, and so do equal texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words, before, first = _words(part.column("text"))
                toxic = np.repeat(part.column("toxic").to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
                text = np.repeat(np.arange(len(part)), np.diff(first))
                frame = pd.DataFrame({"text": text, "before": before.view(np.int64), "word": words.view(np.int64), "ordinary": ~toxic,
                                      "toxic": toxic}).drop_duplicates(["text", "before", "word"]).drop(columns="text")
                yield pa.RecordBatch.from_pandas(frame.groupby(["before", "word"], as_index=False).sum().astype("int64"), preserve_index=False)

    return sample.select("text", "toxic").distinct().mapInArrow(count, "before long, word long, ordinary long, toxic long").groupBy(
        "before", "word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of the expressions that tell the classes apart, and the curve from evidence to score."""

    words: np.ndarray
    word_ratio: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray
    slope: float = 1.0
    middle: float = 0.0

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of each text, over the square root of its number of words.

        Scattered evidence adds up with a text's length while chance adds up with
        the root of it, so this keeps texts of all lengths comparable.
        """
        words, before, first = _words(column)

        def ratio(keys: np.ndarray, known: np.ndarray, values: np.ndarray, rest: np.ndarray) -> np.ndarray:
            if not len(known):
                return rest
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            return np.where(known[at] == keys, values[at], rest)

        each = ratio(words, self.words, self.word_ratio, np.zeros(len(words)))
        each = ratio(_pair(before, words), self.pairs, self.pair_ratio, each)
        total = np.concatenate(([0.0], np.cumsum(each)))
        return (total[first[1:]] - total[first[:-1]]) / np.sqrt(np.maximum(1, np.diff(first)))

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.evidence(column) - self.middle), -30, 30)))


def _clear(toxic: np.ndarray, ordinary: np.ndarray, share: float) -> np.ndarray:
    """Whether counts differ from a toxic share of ``share`` by more than chance."""
    total = toxic + ordinary
    return np.abs(toxic - share * total) > CLEAR * np.sqrt(share * (1 - share) * total + 0.25)


def _fit(counts: pd.DataFrame, docs: DataFrame) -> ToxicityModel:
    words = counts.groupby("word", as_index=False)[["ordinary", "toxic"]].sum()
    size = words[["ordinary", "toxic"]].sum()
    share = float(size["toxic"] / max(1, size.sum()))
    hashes = words["word"].to_numpy().view(np.uint64)
    shared = shared_backoff(docs, hashes)
    chance = {}
    for name in ("ordinary", "toxic"):
        seen = words[name].to_numpy()
        chance[name] = (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * (seen > 0).sum() * shared + 1e-12) / max(1, size[name])
    clear = _clear(words["toxic"].to_numpy(), words["ordinary"].to_numpy(), share)
    ratio = np.log(chance["toxic"] / chance["ordinary"])
    clear &= np.abs(ratio) > TELLING

    place = pd.Series(np.arange(len(words)), index=words["word"])
    at = place.loc[counts["word"]].to_numpy()
    context = counts.groupby("before")
    pair_chance = {}
    for name in ("ordinary", "toxic"):
        seen, total = counts[name].to_numpy(), context[name].transform("sum").to_numpy()
        followers = (counts[name] > 0).groupby(counts["before"]).transform("sum").to_numpy()
        lower = np.where(clear, chance[name], shared)[at]
        pair_chance[name] = np.where(total > 0, (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * followers * lower) / np.maximum(1, total), lower)
    expected = np.where(clear[at], words["toxic"].to_numpy()[at] / (words["toxic"] + words["ordinary"]).to_numpy()[at], share)
    distinct = _clear(counts["toxic"].to_numpy(), counts["ordinary"].to_numpy(), expected) & (at >= 0)
    pair_ratio = np.log((pair_chance["toxic"] + 1e-12) / (pair_chance["ordinary"] + 1e-12))
    distinct &= np.abs(pair_ratio) > TELLING
    pairs = _pair(counts["before"].to_numpy().view(np.uint64), counts["word"].to_numpy().view(np.uint64))[distinct]
    pair_ratio = pair_ratio[distinct]
    by_word, by_pair = np.argsort(hashes[clear]), np.argsort(pairs)
    return ToxicityModel(hashes[clear][by_word], ratio[clear][by_word], pairs[by_pair], pair_ratio[by_pair])


def _calibrate(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray) -> None:
    """Put the middle of the curve where both classes are told apart best, a little on the ordinary side's account."""
    low = np.quantile(evidence[~toxic], 0.995)
    above = evidence[toxic & (evidence > low)] if toxic.any() else evidence[:0]
    high = np.quantile(above, 0.02) if len(above) else low + 1.0
    gap = max(float(high - low), 1e-3)
    model.middle, model.slope = float(low + 0.4 * gap), 4.0 / gap


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel | None:
    """Fit on about ``per_class`` whole texts of each class of ``labels (doc_id, toxic)``; the backoff covers all of ``docs``.

    The sample is a hashed share of each class, the same on every run.  Labels
    that are null or neither 0 nor 1 are ignored; None if a class is missing.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    sizes = dict(known.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return None
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    limit = F.when(F.col("toxic") == 1, per_class * 1_000_000 / sizes[1]).otherwise(per_class * 1_000_000 / sizes[0])
    chosen = known.where(place < limit).select(F.col("doc_id").alias("_id"), "toxic")
    # The sample is bounded by per_class, so its ids can go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    model = _fit(_counts(sample).toArrow().to_pandas(), docs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield pa.RecordBatch.from_arrays([pa.array(model.evidence(part.column("text"))), part.column("toxic")], ["evidence", "toxic"])

    seen = sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(measure, "evidence double, toxic int").toArrow().to_pandas()
    if seen["toxic"].nunique() < 2:
        return None
    _calibrate(model, seen["evidence"].to_numpy(), seen["toxic"].to_numpy() == 1)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Rows ``(doc_id, score)`` for each row of ``docs (doc_id, text)``, from 0 (ordinary) to 1 (toxic).

    Null, empty and wordless texts hold no evidence and get the low score that
    goes with it; without a model every score is 0.  Other columns are ignored.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                score = model.score(part.column("text")) if model else np.zeros(len(part))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double")
