"""Secrets in texts: fixed patterns, and credential values that would take many guesses.

A value behind a credential word is cut into the parts a guesser would try: common
words, dates, repeats, keyboard walks and, for the rest, single characters.  Dynamic
programming finds the cheapest cut.  A value that stays expensive is a real secret;
"changeme" or "12345678" is not.  Which words are common is counted over the corpus,
so "the password is somewhere" names no secret while random letters do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.spans import Span, apart, digest, in_order, joined, matches
from headway.llm.text_arrays import LETTERS, WORD_STEP, chunks, mix, span_hashes, text_buffers, word_spans

KINDS = ["assign", "access", "hex", "password"]
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Credential words whose value follows a sign or "is".
CREDENTIAL = re.compile(
    r"""(?ai:\b(?:password|passphrase|passwort|kennwort|passcode|passwd|pwd|mot de passe|contraseña|secret|credential|api[ _-]?key|auth[ _-]?token))"""
    r"""["']?(?: {0,8}[:=]| {1,8}(?:is|ist|est|es)\b) {0,8}["']?([^\s"']+)""")

#: The most common passwords and parts of them, most common first.
COMMON = """password admin welcome login letmein monkey dragon master sunshine princess football baseball shadow superman
michael jordan hunter summer winter spring autumn secret test guest user root changeme default hello love money freedom
whatever trustno computer internet flower cookie soccer qwerty abc pass access example""".split()
#: What texts say about a credential instead of naming it; a small corpus may hold these words nowhere else.
SPOKEN = """required incorrect invalid missing expired correct stored encrypted hashed hidden protected optional changed
reset needed unknown wrong secure stolen shared falsch richtig erforderlich abgelaufen geheim incorrecto incorrecta obligatorio
obligatoria caducado obligatoire expiré invalide""".split()
_RANK = {word: rank + 1 for rank, word in enumerate(COMMON + SPOKEN)}
#: A corpus adds its MOST_WORDS most frequent words, as far as LEAST_TEXTS texts hold them outside credential values.
MOST_WORDS, LEAST_TEXTS = 100_000, 3
#: Letters of the longest word that is looked up.
_LONGEST = 24
_PLAIN = str.maketrans("013457@$!", "oleastasi")
KEY_ROWS = ["`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz"]
_NEXT = {(a, b) for row in KEY_ROWS for a, b in zip(row, row[1:])} | {(b, a) for row in KEY_ROWS for a, b in zip(row, row[1:])}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")


def _character_cost(character: str) -> float:
    sizes = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26))
    return log10(next((size for test, size in sizes if test(character)), 33))


def _without_values(text: str) -> str:
    for pattern in (CREDENTIAL, ASSIGN):
        text = pattern.sub(lambda m: m[0][:m.start(1) - m.start()], text)
    return text


def word_ranks(docs: DataFrame) -> dict[str, int]:
    """Ranks of common words: the fixed lists first, then the words that most texts of ``docs`` hold.

    Credential values are left out, or a password that is copied often would pass for a word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                data, offsets = text_buffers(pa.array([_without_values(text.as_py() or "") for text in part.column("text")], pa.string()))
                starts, ends, first = word_spans(data, offsets, LETTERS)
                words = span_hashes(data, starts, ends)
                text = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(first))
                once = np.unique(mix(text * WORD_STEP + words), return_index=True)[1]
                _, at, texts = np.unique(words[once], return_index=True, return_counts=True)
                raw, at = data.tobytes(), once[at]
                spelled = [raw[a:b].decode().lower() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(spelled, pa.string()), pa.array(texts, pa.int64())], ["word", "texts"])

    frequent = docs.select("text").mapInArrow(count, "word string, texts long").where(
        F.length("word").between(3, _LONGEST)).groupBy("word").agg(F.sum("texts").alias("texts")).where(
        F.col("texts") >= LEAST_TEXTS).orderBy(F.desc("texts"), "word").limit(MOST_WORDS)
    return {row["word"]: len(_RANK) + rank + 1 for rank, row in enumerate(frequent.collect())} | _RANK


def guess_cost(value: str, ranks: dict[str, int] = _RANK) -> float:
    """Decimal logarithm of the guesses that the cheapest way to build ``value`` takes; ``ranks`` has the common words.

    Each part also costs one factor of two for having been chosen.  The time is in
    proportion to the length: words and dates are short, and walks and repeats
    are extended from the part before.
    """
    lower, choice = value.lower(), log10(2)
    plain = lower.translate(_PLAIN)
    best = [0.0] + [float("inf")] * len(value)
    walk = same = 0
    for end in range(1, len(value) + 1):
        best[end] = min(best[end], best[end - 1] + _character_cost(value[end - 1]))
        walk = walk + 1 if end > 1 and (lower[end - 2], lower[end - 1]) in _NEXT else 0
        same = same + 1 if end > 1 and value[end - 2] == value[end - 1] else 0
        for run in (walk, same):
            if run >= 2:
                best[end] = min(best[end], best[end - run - 1] + log10(50 * (run + 1)) + choice)
        for start in range(max(0, end - _LONGEST), end - 2):
            rank = ranks.get(lower[start:end]) or 4 * ranks.get(plain[start:end], 0)
            if rank:
                capitals = 1 if value[start:end].islower() else 2
                best[end] = min(best[end], best[start] + log10(rank * capitals + 1) + choice)
        date = DATE.match(value, end - 1)
        if date:
            best[date.end()] = min(best[date.end()], best[end - 1] + log10(365 * 100) + choice)
    return best[-1]


def base_spans(text: str) -> list[Span]:
    """Assignments to credential names, cloud access keys and long hexadecimal runs, in order."""
    return in_order([
        *matches("assign", ASSIGN, text, lambda m: len(m[1]) >= 6),
        *(matches("access", ACCESS, text, lambda m: len(m[0]) >= 20) if "AKIA" in text else []),
        *matches("hex", HEX, text),
    ], KINDS)


def costly_values(text: str, least_cost: float, ranks: dict[str, int] = _RANK) -> list[Span]:
    """Values in a credential context that take at least 10 to the ``least_cost`` guesses."""
    return [("password", m.start(1), m.end(1)) for m in CREDENTIAL.finditer(text)
            if len(m[1]) >= 6 and guess_cost(m[1].rstrip(".,;:!?)"), ranks) >= least_cost]


def find_secrets(docs: DataFrame, least_cost: float = 8.0) -> DataFrame:
    """Find secrets in each text of ``docs (doc_id, text)``.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access`` and ``n_hex``
    (base spans), ``base_sha256`` of the base spans, and ``spans``: these and the
    costly values beside them, as ``kind:start:end`` by start and joined by commas.  A
    null or empty text has none.  Other columns are ignored.
    """
    ranks = word_ranks(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                base = base_spans(text)
                more = apart(costly_values(text, least_cost, ranks), base)
                rows.append((*(sum(s[0] == k for s in base) for k in KINDS[:3]), digest(base), joined(in_order(base + more, KINDS))))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
