"""From crawled documents to shuffled training shards.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables, and returns a DataFrame. `run` writes every stage's
result as a table and hands it to the next. All stages but the last return the
columns of `documents`; the last adds each row's shard and place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm import contamination, mixing, near_duplicates, quality, sharding
from slotcast.llm.staging import staged
from slotcast.sources.tables import read_table

SHARDS = 8


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled ones.

    Without a label for a good text there is nothing to learn, and all stay.
    """
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    if labels.filter("quality = 1").join(docs, "doc_id", "left_semi").isEmpty():
        return docs
    classifier = quality.fit(docs, labels)
    return docs.filter(quality.quality_score(classifier, F.col("text")) >= quality.GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest id.

    A row that repeats an id goes too; rows without an id are kept.
    """
    dropped = near_duplicates.near_duplicates(docs).filter("not kept").select(F.col("id").alias("doc_id")).distinct()
    named = docs.filter("doc_id is not null").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.filter("doc_id is null"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth or more of.

    Only the text decides, so documents go by a hash of it, also those without an id.
    """
    by_text = docs.withColumn("_text", F.xxhash64("text"))
    found = contamination.contamination(by_text.select(F.col("_text").alias("doc_id"), "text"),
                                        read_table(spark, sf_dir, "benchmark"))
    dropped = found.filter("contaminated").select(F.col("doc_id").alias("_text")).distinct()
    return by_text.join(dropped, "_text", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target weights: documents left out go, others come once or twice."""
    mixed = mixing.mixed(docs, F.col("source"), mixing.word_count(F.col("text")))
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(docs.columns)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard and its slot there, in a uniform shuffle with equal shard sizes."""
    return sharding.shard_rows(docs, SHARDS)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
