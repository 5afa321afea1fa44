"""Personal data found by several weak labelers whose reliability is learned from the texts themselves.

Fixed patterns give the base spans.  Looser patterns propose more, for instance a
phone number that runs into another number.  Regular expressions, word lists and
context each vote on every proposal or abstain.  Expectation-maximisation
estimates how reliable each labeler is from the counts of vote patterns over all
texts, and a logistic classifier trained on the result decides about proposals.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.spans import Span, apart, digest, in_order, matches
from headway.session import new_work_dir

KINDS = ["email", "ip", "card", "phone"]
# Behind "(?<!...)" a run of its first characters starts once, which keeps long runs from being searched again and again.
MAIL_TAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*\Z")
ADDRESS = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{1,63}(?: ?[(\[] ?dot ?[)\]] ?|\.)[A-Za-z]{2,24}"),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
}
#: Words that go with each kind, and words that speak for another number.
CUES = {
    "email": r"mail|contact|write|schreib|courriel|correo",
    "ip": r"\bip\b|host|server|address|adresse|dirección",
    "card": r"card|visa|master|credit|karte|carte|tarjeta",
    "phone": r"phone|call|tel\b|mobile|fax|anruf|appel|teléfono",
}
COUNTER_CUES = re.compile(r"isbn|version|order|invoice|serial|article|bestell|facture|pedido", re.IGNORECASE)
#: Leading digits of payment card issuers.
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
LABELERS = ["shape", "checksum", "word list", "context"]
_CUE_PATTERNS = {kind: re.compile(cues, re.IGNORECASE) for kind, cues in CUES.items()}


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> list[Span]:
    """Mail addresses, found from each @ outwards so that long runs of name characters cost no repeated search."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        first = at
        while first > end and MAIL_NAME.match(text[first - 1]) and text[first - 1] != "@":
            first -= 1
        tail = MAIL_TAIL.match(text, at) if first < at else None
        if tail:
            end = tail.end()
            found.append(("email", first, end))
        at = text.find("@", max(at + 1, end))
    return found


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, in order."""
    spans = _emails(text) if "@" in text else []
    if re.search("[0-9]", text):
        spans += matches("ip", ADDRESS, text, lambda m: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or "0") <= 255 for p in m.groups()))
        spans += matches("card", DIGITS, text, lambda m: 14 <= len(d := _digits(m[0])) <= 19 and luhn(d))
        if "+" in text:
            spans += matches("phone", PHONE, text, lambda m: 10 <= len(_digits(m[0])) <= 15)
    return in_order(spans, KINDS)


def votes(text: str, span: Span, fixed: bool) -> str:
    """One character per labeler: + for personal data, - against it, 0 for no opinion."""
    kind, start, end = span
    found, around = text[start:end], text[max(0, start - 40):start] + " " + text[end:end + 20]
    numbers = _digits(found)
    shape = {"email": fixed, "ip": True, "card": len(numbers) in (15, 16), "phone": found[0] == "+"}[kind]
    check = {"email": None, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".") if len(p) < 9),
             "card": kind == "card" and luhn(numbers), "phone": None}[kind]
    listed = {"email": bool(re.search(r"(com|org|net|edu|gov|info|de|fr|es|uk)\Z", found)), "ip": None,
              "card": numbers.startswith(ISSUERS), "phone": None}[kind]
    context = True if _CUE_PATTERNS[kind].search(around) else False if COUNTER_CUES.search(around) else None
    return "".join("0" if vote is None else "+" if vote else "-" for vote in (shape, check, listed, context))


def proposals(text: str, taken: list[Span]) -> list[Span]:
    """Spans of the loose patterns that touch no base span; of two that overlap, the first kind's stays."""
    if not re.search(r"[0-9]{3}|[(\[] ?at ?[)\]]", text):
        return []
    return apart((span for kind in KINDS for span in matches(kind, LOOSE[kind], text)), taken)


def estimate_reliability(patterns: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of personal data for each vote pattern, by expectation-maximisation.

    Starts from the majority of the votes.  Labelers are taken to err
    independently of each other given the truth.
    """
    table = np.array([[{"-": 0, "0": 1, "+": 2}[v] for v in p] for p in patterns])
    belief = np.clip(0.5 + 0.2 * (table - 1).sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.log((counts @ belief + 1) / (counts @ (1 - belief) + 1))
        score = np.full(len(patterns), odds)
        for labeler in range(table.shape[1]):
            for vote in (0, 2):
                said = table[:, labeler] == vote
                given_true = (counts[said] @ belief[said] + (2 if vote else 0.5)) / (counts @ belief + 2.5)
                given_false = (counts[said] @ (1 - belief[said]) + (0.5 if vote else 2)) / (counts @ (1 - belief) + 2.5)
                score[said] += np.log(given_true / given_false)
        belief = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return belief


def train_span_classifier(patterns: list[tuple[str, str]], counts: np.ndarray) -> set[tuple[str, str]]:
    """Vote patterns ``(kind, votes)`` that a logistic classifier, trained on the estimated truth, takes for personal data."""
    if not patterns:
        return set()
    belief = estimate_reliability([votes for _, votes in patterns], counts)
    rows = np.array([[kind == k for k in KINDS] + [v == s for v in votes for s in "+-"] for kind, votes in patterns], dtype=float)
    weights = np.zeros(rows.shape[1])
    share = np.sqrt(counts) / np.sqrt(counts).sum()
    for _ in range(2000):
        sure = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        weights += 2.0 * (rows.T @ (share * (belief - sure))) - 1e-4 * weights
    return {pattern for pattern, value in zip(patterns, rows @ weights) if value > 0}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find mail and network addresses, card and phone numbers in ``docs (doc_id, text)``.

    Returns one row per input row: ``doc_id``, ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` (base spans), ``base_sha256`` of the base spans and ``spans``, all
    spans as ``kind:start:end`` by start and joined by commas.  A null or empty
    text has none.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'personal-data')}/found"
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("place", pa.int32()), ("end", pa.int64()), ("votes", pa.string()), ("fixed", pa.bool_())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bases, digests, found = [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                base = base_spans(text)
                more = proposals(text, base)
                digests.append(digest(base))
                bases.append([sum(s[0] == k for s in base) for k in KINDS])
                found.append([{"start": s[1], "place": KINDS.index(s[0]), "end": s[2], "votes": votes(text, s, fixed), "fixed": fixed}
                              for fixed, spans in ((True, base), (False, more)) for s in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(bases, pa.list_(pa.int64())), pa.array(digests, pa.string()), pa.array(found, pa.list_(span))],
                ["doc_id", "counts", "base_sha256", "found"])

    schema = (f"doc_id {kind}, counts array<long>, base_sha256 string, "
              "found array<struct<start: long, place: int, end: long, votes: string, fixed: boolean>>")
    docs.select("doc_id", "text").mapInArrow(scan, schema).write.parquet(path)
    scanned = spark.read.schema(schema).parquet(path)
    # At most one row for each kind and vote pattern, however large the table.
    seen = scanned.select(F.explode("found").alias("s")).groupBy("s.place", "s.votes").count().orderBy("place", "votes").collect()
    accepted = train_span_classifier([(KINDS[row["place"]], row["votes"]) for row in seen], np.array([row["count"] for row in seen], dtype=float))
    codes = [f"{KINDS.index(k)}{v}" for k, v in sorted(accepted)]
    kept = F.filter("found", lambda s: s["fixed"] | F.concat(s["place"].cast("string"), s["votes"]).isin(codes))
    names = F.array(*map(F.lit, KINDS))
    return scanned.select(
        "doc_id", *[F.col("counts")[i].alias(f"n_{k}") for i, k in enumerate(KINDS)], "base_sha256",
        F.array_join(F.transform(F.sort_array(kept), lambda s: F.concat_ws(":", names[s["place"]], s["start"], s["end"])), ",").alias("spans"))
