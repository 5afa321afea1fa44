"""Mix sources to target weights: tempered token shares, realised as budgeted passes over shuffled blocks.

A source's share of the tokens is raised to an exponent between 0 (all sources
equal) and 1 (as they are).  The exponent is bisected until the mix reaches the
wanted evenness, or raised further where small sources would be repeated too
often.  Each source is then used in whole passes and one part of a pass.  A pass
takes its documents in hashed order, cut into blocks of bounded size, so finding
where the budget ends needs the blocks' sums and the rows of one block only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.columns import SPACE, bound, text_of, words_between
from headway.session import new_work_dir

#: Rows that one block holds on average.
BLOCK_ROWS = 20_000
_HALVINGS = 60


def _bisected(test: Callable[[Column], Column]) -> Column:
    """The point of [0, 1] where ``test(point)`` turns from true to false, after repeated halving."""
    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))

    def halve(span: Column, _: Column) -> Column:
        return bound((span["low"] + span["high"]) / 2, lambda mid: F.when(
            test(mid), F.struct(mid.alias("low"), span["high"].alias("high"))).otherwise(
            F.struct(span["low"].alias("low"), mid.alias("high"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), start, halve)


def tempered_exponent(tokens: Column, evenness: float, most_repeats: float) -> Column:
    """The exponent for an array of source token counts, all above zero.

    ``evenness`` is the least entropy of the mix as a share of the highest one;
    the largest exponent that reaches it is taken, or a larger one if a source
    would otherwise be used more than ``most_repeats`` times as often as another.
    """
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    shares = F.transform(tokens, lambda n: n / F.array_max(tokens))

    def entropy(part: Column, exponent: Column) -> Column:
        return bound(F.transform(part, lambda s: F.pow(s, exponent)), lambda powers: bound(total(powers), lambda z: F.log(z) - total(
            F.zip_with(powers, part, lambda p, s: p * exponent * F.log(s))) / z))

    even = bound(shares, lambda part: _bisected(lambda mid: entropy(part, mid) >= evenness * F.log(F.size(part).cast("double")))["high"])
    few_repeats = 1 - F.log(F.lit(float(most_repeats))) / F.log(F.array_max(tokens) / F.array_min(tokens))
    return F.greatest(even, F.coalesce(few_repeats, F.lit(0.0)), F.lit(0.0))


def mix_sources(docs: DataFrame, evenness: float = 0.95, most_repeats: float = 2.0, budget_tokens: int | None = None) -> DataFrame:
    """Repeat or cut the sources of ``docs (doc_id, text, source)`` so that their tokens follow the tempered weights.

    Returns the columns of ``docs`` with ``mix_copy`` (1, 2, ...: the pass over
    the source), ``mix_block`` and ``mix_order`` (the place in the shuffled pass),
    ``mix_tokens`` and ``mix_weight``.  Without ``budget_tokens`` the mix is the
    smallest that uses every document at least once.  With it, a source may give
    only a part of its documents.  Tokens are words between white space.  A null
    source is a source of its own.  Texts without words weigh nothing and come
    with every whole pass.  Rows equal in id and text keep together.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "mixing")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    tokens = F.size(words_between(text_of(), SPACE)).cast("long")
    identity = F.xxhash64("doc_id", "text")
    measured = stored(docs.select(F.col("source").alias("_source"), tokens.alias("tokens"), identity.alias("row_hash")), "measured")
    sources = stored(measured.groupBy("_source").agg(
        F.sum("tokens").alias("tokens"), (F.ceil(F.count("*") / BLOCK_ROWS)).cast("long").alias("blocks")), "sources")
    exponent = sources.where("tokens > 0").agg(F.collect_list(F.col("tokens").cast("double")).alias("all")).select(
        tempered_exponent(F.col("all"), evenness, most_repeats)).first()[0] or 0.0
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    scale = sources.where("tokens > 0").agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    budget = float(budget_tokens) if budget_tokens is not None else (scale[0] or 0.0) * (scale[1] or 0.0)
    weight = F.when(F.col("tokens") > 0, power / F.lit(scale[0] or 1.0)).otherwise(0.0)
    # Rounding must not take a document from a source that is used exactly once.
    uses = F.round(F.when(F.col("tokens") > 0, weight * budget / F.col("tokens")).otherwise(1.0), 9)
    quotas = sources.withColumn("weight", weight).withColumn("passes", F.floor(uses).cast("int")).withColumn(
        "rest", F.floor((uses - F.floor(uses)) * F.col("tokens")).cast("long"))

    key = lambda row_hash, copy: F.xxhash64(row_hash, copy)
    block_of = lambda key, blocks: F.floor((key / F.lit(2.0**64) + 0.5) * blocks).cast("long")
    quotas = stored(quotas, "quotas")
    placed = measured.join(quotas.drop("tokens").withColumnRenamed("_source", "_quota"),
                           F.col("_source").eqNullSafe(F.col("_quota"))).select(
        "_source", "tokens", "blocks", "rest", key("row_hash", F.col("passes") + 1).alias("key")
    ).withColumn("block", block_of(F.col("key"), F.col("blocks")))
    in_order = Window.partitionBy("_source").orderBy("block")
    cut_blocks = placed.groupBy("_source", "block", "rest").agg(F.sum("tokens").alias("held")).withColumn(
        "before", F.sum("held").over(in_order) - F.col("held")).where("before <= rest and rest < before + held").select(
        F.col("_source").alias("_cut"), F.col("block").alias("cut_block"), "before")
    in_block = Window.partitionBy("_source").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = placed.join(cut_blocks, F.col("_source").eqNullSafe(F.col("_cut")) & (F.col("block") == F.col("cut_block"))).withColumn(
        "used", F.col("before") + F.sum("tokens").over(in_block)).groupBy("_cut", "cut_block").agg(
        F.max(F.when(F.col("used") <= F.col("rest"), F.col("key"))).alias("cut_key"))
    limits = stored(quotas.join(cuts, F.col("_source").eqNullSafe(F.col("_cut")), "left").select(
        F.struct("_source", "passes", "blocks", "weight", "cut_block", "cut_key").alias("_mix")), "limits")

    last_key = key(F.col("_row_hash"), F.col("_mix.passes") + 1)
    last_block = block_of(last_key, F.col("_mix.blocks"))
    in_part = (last_block < F.col("_mix.cut_block")) | ((last_block == F.col("_mix.cut_block")) & (last_key <= F.col("_mix.cut_key")))
    copies = F.col("_mix.passes") + F.coalesce(in_part, F.lit(False)).cast("int")
    return (
        docs.withColumn("_row_hash", identity).join(limits, F.col("source").eqNullSafe(F.col("_mix._source")))
        .withColumn("mix_copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
        .withColumn("mix_order", key("_row_hash", "mix_copy"))
        .withColumn("mix_block", block_of(F.col("mix_order"), F.col("_mix.blocks")))
        .withColumn("mix_tokens", tokens).withColumn("mix_weight", F.col("_mix.weight"))
        .drop("_row_hash", "_mix")
    )
