"""Quality filter whose limits follow the data: quantile sketches per language and source replace fixed cutoffs.

Each text is measured once.  Every (language, source) group summarises its
measures in mergeable quantile sketches; a group with too few texts borrows the
merged sketch of its language.  A text is an outlier
when a measure lies far outside the middle half of its group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.columns import SPACE, bound, covered, positions, text_of, words_between
from headway.session import new_work_dir


@dataclass(frozen=True)
class Measure:
    """A rate per thousand and the least spread that its group is taken to have."""

    name: str
    rate: Column
    least_spread: int
    both_sides: bool = False


def _per_thousand(part: str, whole: str) -> Column:
    return F.coalesce(F.floor(F.try_divide(F.col(part) * 1000, F.col(whole))), F.lit(0)).cast("long")


def measures() -> list[Measure]:
    """What limits are learned for."""
    return [
        Measure("word_length", _per_thousand("word_chars", "n_words"), 1000, both_sides=True),
        Measure("symbols", _per_thousand("n_symbols", "n_words"), 60),
        Measure("capitals", _per_thousand("n_capitals", "word_chars"), 60),
        Measure("repeats", _per_thousand("n_repeat_words", "n_words"), 110),
    ]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice."""
    windows = F.sort_array(F.transform(
        positions(1, F.size(words) - 2), lambda i: F.struct(F.xxhash64(F.slice(words, i, 3)).alias("h"), i.alias("at"))))
    same = lambda w, i, x: F.coalesce(F.get(w, i)["h"] == x["h"], F.lit(False))
    starts = bound(windows, lambda w: F.sort_array(F.transform(
        F.filter(w, lambda x, i: same(w, i - 1, x) | same(w, i + 1, x)), lambda x: x["at"])))
    return bound(starts, lambda s: covered(s, 3))


def text_measures(docs: DataFrame) -> DataFrame:
    """Base counts of each text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_capitals``."""
    text = text_of()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = bound(words_between(text, SPACE), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    return docs.select(
        "doc_id", "lang", "source", counted.alias("counted"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        bound(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "counted.*", "n_symbols", "n_capitals", "n_dup_lines")


def learned_limits(measured: DataFrame, fence: float, prior_rows: int) -> DataFrame:
    """For each (lang, source): the lowest and highest accepted value of every measure.

    They lie between those of the group and of its whole language, as if the language
    had given the group ``prior_rows`` more texts, so small groups lean on their language.
    """
    parts = measures()
    groups = measured.groupBy("lang", "source").agg(*[F.kll_sketch_agg_bigint(m.rate).alias(m.name) for m in parts])
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_bigint(m.name).alias(m.name) for m in parts])

    def with_limits(frame: DataFrame) -> DataFrame:
        columns = [F.kll_sketch_get_n_bigint(parts[0].name).alias("n")]
        for m in parts:
            quarter, most = (F.kll_sketch_get_quantile_bigint(m.name, F.lit(q)) for q in (0.25, 0.75))
            spread = F.greatest(most - quarter, F.lit(m.least_spread)) * fence
            low = (quarter - spread) if m.both_sides else F.lit(-1.0)
            columns.append(F.struct(low.cast("double").alias("low"), (most + spread).cast("double").alias("high")).alias(m.name))
        keys = [c for c in ("lang", "source") if c in frame.columns]
        return frame.select(*keys, *columns)

    own, shared = with_limits(groups).alias("own"), with_limits(languages).alias("shared")
    between = lambda limit: ((F.col("own.n") * F.col(f"own.{limit}") + prior_rows * F.col(f"shared.{limit}")) / (F.col("own.n") + prior_rows))
    chosen = lambda name: F.struct(between(f"{name}.low").alias("low"), between(f"{name}.high").alias("high"))
    return own.join(shared, F.col("own.lang").eqNullSafe(F.col("shared.lang")), "left").select(F.col("own.lang").alias("_lang"), F.col("own.source").alias("_source"),
                         *[chosen(m.name).alias(f"_{m.name}") for m in parts])


def judge_quality(docs: DataFrame, fence: float = 4.0, prior_rows: int = 200) -> DataFrame:
    """Judge each text of ``docs (doc_id, text, lang, source)``.

    Returns one row per input row with its base counts, ``base_failed`` (fewer
    than 50 words, or more than half of them in repeated three-word windows),
    ``outlier`` (the first measure outside its group's limits, else null) and
    ``kept`` (neither).  ``fence`` is how many middle-half widths beyond that half
    are still accepted; ``prior_rows`` is how strongly small groups lean on their language.
    A null text has no words and fails; null languages and sources form groups
    of their own.  Other columns are ignored.
    """
    spark = docs.sparkSession
    measured = text_measures(docs)
    path = f"{new_work_dir(spark, 'quality')}/measured"
    measured.write.parquet(path)
    measured = spark.read.schema(measured.schema).parquet(path)
    limits = learned_limits(measured, fence, prior_rows)
    outside = [F.when((m.rate < F.col(f"_{m.name}.low")) | (m.rate > F.col(f"_{m.name}.high")), F.lit(m.name)) for m in measures()]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("outlier", F.coalesce(*outside)).withColumn("base_failed", failed)
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & F.col("outlier").isNull()).alias("kept"), "outlier", "n_capitals")
    )
