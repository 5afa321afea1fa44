"""From crawled documents to token files: the corpus pipeline.

Each stage takes all documents that the one before kept, and its result is stored
before the next one reads it.  Null and empty texts have no language, so the first
stage drops them; repeated rows are near duplicates, of which one stays.  Without
documents every stage gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.decontamination import drop_contaminated
from headway.llm.jaccard_join import drop_near_duplicates
from headway.llm.language_id import keep_known_languages, train_language_model
from headway.llm.queries import tokenizer_file
from headway.llm.source_mixing import mix_sources
from headway.llm.token_files import store_token_ids
from headway.session import new_work_dir


#: Documents that a task hands to Python at once; they may be long, and executors run several tasks.
BATCH_DOCUMENTS = 1000


def _in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    _in_small_batches(spark)
    return keep_known_languages(docs, train_language_model(docs))


def first_of_each_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _in_small_batches(spark)
    return drop_near_duplicates(docs, width=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources until the mix has its target weights."""
    return mix_sources(docs).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files and list what they hold.

    Documents come in a shuffled order, so that the copies which the mix makes of one
    don't lie next to each other.
    """
    _in_small_batches(spark)
    return store_token_ids(docs, tokenizer_file(), order=F.xxhash64(F.monotonically_increasing_id()))


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", first_of_each_text),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("token files", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; returns the last one's result."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
