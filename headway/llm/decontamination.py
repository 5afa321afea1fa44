"""Find benchmark passages in documents by winnowed fingerprints.

A window is ten consecutive words of a benchmark text, or the whole text when
it is shorter.  Within every window of words, the word group with the smallest
hash is kept as a fingerprint.  A document that holds a window holds the same
words there, so it keeps the same fingerprint: joining fingerprints finds every
shared window.  Each hit is then extended to the windows around it by comparing
the word groups at both ends of each, which removes chance matches.  Documents
are never shuffled, only their hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.columns import bound, covered, positions, text_of, words_between
from headway.session import new_work_dir

#: Everything that is neither a digit, a letter a-z nor a character beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of one fingerprint, where the window is long enough.
GROUP_WORDS = 5


def plain_words(text: Column) -> Column:
    """Words of a text with A-Z as a-z; case beyond ASCII is kept."""
    # A text without other letters is lowered in one pass over its bytes.
    folded = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return words_between(folded, NOT_WORD)


def _group_size(window: int) -> int:
    return min(GROUP_WORDS, window)


def group_hashes(words: Column, window: int) -> Column:
    """The hash of the word group at each place; a window's first and last group together hold all its words."""
    size = _group_size(window)
    return bound(words, lambda all_words: F.transform(
        positions(1, F.size(all_words) - size + 1), lambda i: F.xxhash64(F.slice(all_words, i, size), F.lit(window))))


def fingerprint_places(hashes: Column, window: int) -> Column:
    """Where the smallest group of each window lies, counted from one.

    Any two texts that share ``window`` consecutive words keep the same group of them.
    """
    groups = window - _group_size(window) + 1
    return F.array_distinct(F.transform(
        positions(1, F.size(hashes) - groups + 1),
        lambda i: bound(F.slice(hashes, i, groups), lambda s: (i + F.array_position(s, F.array_min(s)) - 1).cast("int"))))


def _matched_windows(docs: DataFrame, passages: DataFrame, marks: DataFrame, window: int) -> DataFrame:
    """``(doc_id, row_hash, passage, start, window)`` of each passage window that a document holds."""
    reach = window - _group_size(window)
    edge = F.array_repeat(F.lit(None).cast("long"), reach)

    def marked(h: Column) -> Column:
        return bound(F.concat(edge, h, edge), lambda padded: F.transform(fingerprint_places(h, window), lambda at: F.struct(
            h[at - 1].alias("hash"), at.alias("at"), F.slice(padded, at, 2 * reach + 1).alias("around"))))

    own = bound(group_hashes(plain_words(F.col("text")), window), marked)
    hits = docs.select("doc_id", "row_hash", F.explode(own).alias("own")).select(
        "doc_id", "row_hash", "own.*").join(marks, "hash").join(passages.select("passage", "groups"), "passage")
    same = lambda mine, its: (its >= 0) & F.coalesce(
        (F.get("around", mine) == F.get("groups", its)) & (F.get("around", mine + reach) == F.get("groups", its + reach)), F.lit(False))
    starts = F.transform(F.filter(F.sequence(F.lit(0), F.lit(reach)), lambda back: same(reach - back, F.col("place") - 1 - back)),
                         lambda back: F.col("at") - back)
    return hits.select("doc_id", "row_hash", "passage", F.explode(starts).alias("start"), F.lit(window).alias("window"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Mark the words of ``docs (doc_id, text)`` that lie in a window of ``benchmark (item_id, text)``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any window), ``n_items`` (benchmark items with a window in the text),
    ``items_sha256`` (of their ids, sorted as strings and joined by commas) and
    ``contaminated``.  Null and wordless texts have no words and no hits.
    Benchmark items without words match nothing; an item without an id marks
    words but is not counted.  Repeated rows are judged each on its own.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "decontamination")
    docs = docs.select("doc_id", text_of().alias("text"), F.xxhash64(text_of()).alias("row_hash"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    named = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(text_of()).alias("words")).where(
        F.size("words") > 0).select("item", "words", F.xxhash64("words").alias("passage"),
                                    F.least(F.size("words"), F.lit(window_words)).alias("window")), "items")
    lengths = sorted(row[0] for row in named.select("window").distinct().collect())
    found = None
    for window in lengths or [window_words]:
        passages = stored(named.where(F.col("window") == window).select("passage", "words").distinct().select(
            "passage", group_hashes(F.col("words"), window).alias("groups")), f"passages-{window}")
        marks = stored(passages.select("passage", "groups", F.explode(fingerprint_places(F.col("groups"), window)).alias("place")).select(
            F.col("groups")[F.col("place") - 1].alias("hash"), "passage", "place"), f"marks-{window}")
        part = _matched_windows(docs, passages, marks, window)
        found = part if found is None else found.union(part)
    found = stored(found, "found")

    key = ["doc_id", "row_hash"]
    # A document has no more windows than words, so its lists are bounded by its own length.
    if len(lengths) < 2:
        n_hit = bound(F.sort_array(F.collect_set("start")), lambda s: covered(s, lengths[0] if lengths else window_words))
    else:
        n_hit = F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("window") - 1))))).cast("long")
    hits = found.groupBy(*key).agg(n_hit.alias("n_hit"))
    items = found.select(*key, "passage").distinct().join(named.where("item is not null").select("passage", "item"), "passage").groupBy(
        *key).agg(F.sort_array(F.collect_set("item")).alias("items"))
    results = hits.alias("h").join(items.alias("i"), F.col("h.doc_id").eqNullSafe(F.col("i.doc_id")) & (F.col("h.row_hash") == F.col("i.row_hash")), "left")
    results = results.select(F.col("h.doc_id").alias("_doc_id"), F.col("h.row_hash").alias("_row_hash"), "n_hit", "items")
    held = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        docs.select("doc_id", "row_hash", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
        .join(results, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("row_hash") == F.col("_row_hash")), "left")
        .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(held).cast("long").alias("n_items"),
                F.sha2(F.array_join(held, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Keep the rows of ``docs`` without a benchmark window, with all their columns; rows without ``doc_id`` stay."""
    found = find_contamination(docs, benchmark, window_words).where("contaminated").select(
        F.col("doc_id").alias("_found_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["_found_id"], "left_anti")
