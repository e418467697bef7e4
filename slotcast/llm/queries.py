"""Every operator over its whole table: functions of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm import (contamination, extraction, language_model, mixing, near_duplicates, packing, pseudonyms,
                          quality, repeats, search, sharding, tokens, vectors)
from slotcast.sources.tables import read_table

SHARDS = 8
CONTEXT_TOKENS = 2048


def _default_vocabulary() -> str:
    """The lower-casing vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and which are longer than the context window."""
    vocabulary = vocabulary or _default_vocabulary()
    docs = read_table(spark, base_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        tokens.token_count(spark, text, vocabulary).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot in a uniform shuffle with exact shard sizes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    return (sharding.shard_rows(docs, SHARDS)
            .withColumn("grown_shard", F.lit(None).cast("int")))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes, in all and for each shard."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.mixed(docs.select("doc_id", "source", "text"), F.col("source"),
                        mixing.word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", "taken", "shard_words")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near duplicates and whether it stands for the group."""
    return (near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))
            .withColumnRenamed("id", "doc_id"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    return contamination.contamination(read_table(spark, base_dir, "documents"),
                                       read_table(spark, base_dir, "benchmark"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learnt without a fifth of them.

    Rows whose id has a CRC-32 divisible by five are held out: neither their
    labels nor their texts are learnt from.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    classifier = quality.fit(docs.filter(~held_out),
                             read_table(spark, base_dir, "labels").filter(~held_out).select("doc_id", "quality"))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        quality.quality_score(classifier, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int")))


def document_language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a bigram model of six sevenths of them."""
    def held_out(id_column: str) -> Column:
        return F.crc32(F.col(id_column).cast("string")) % 7 == 2

    scores = language_model.score_texts(read_table(spark, base_dir, "documents"), ~held_out("doc_id"))
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's links to others of its label, its group, and whether it stands for the group."""
    return (vectors.near_vectors(read_table(spark, base_dir, "embeddings"))
            .withColumnRenamed("id", "vec_id"))


def _documents_with_key(spark: SparkSession, base_dir: str, key_file: str | None) -> DataFrame:
    key = pseudonyms.secret_key(spark, key_file or os.environ.get("PSEUDONYM_KEY_FILE"))
    return read_table(spark, base_dir, "documents").select("doc_id", "text", key.alias("key"))


def document_personal_numbers(spark: SparkSession, base_dir: str, key_file: str | None = None) -> DataFrame:
    """Every document's whole text with personal numbers, dates and addresses replaced in their own format.

    The key is read from `key_file`, or else from the file that the environment
    variable PSEUDONYM_KEY_FILE names. Without either, each run draws its own.
    """
    docs = _documents_with_key(spark, base_dir, key_file)
    return docs.select("doc_id", pseudonyms.pseudonymised(F.col("text"), F.col("key")).alias("done")).select(
        "doc_id", F.size("done.old").alias("n_replaced"), "done.text")


def document_pseudonyms(spark: SparkSession, base_dir: str, key_file: str | None = None) -> DataFrame:
    """Every document without contact data and card numbers, to analyse and link texts without exposing people.

    Takes its key like `document_personal_numbers`. Counts what was replaced of each kind.
    """
    docs = _documents_with_key(spark, base_dir, key_file)

    def found(kind: str) -> Column:
        return F.size(F.filter("done.old", lambda old: old.rlike(f"^(?:{pseudonyms.CONTACTS[kind]})$"))).cast("long")

    done = docs.select("doc_id", pseudonyms.without_contacts(F.col("text"), F.col("key")).alias("done"))
    return done.select("doc_id", "done.text", *(found(kind).alias(kind) for kind in pseudonyms.CONTACTS))


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, base_dir, "pages")
    return (pages.select("page_id", "url", extraction.main_text(spark, F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def document_packing(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document stands in the training sequences, with a checksum of its tokens."""
    pieces = packing.packed_texts(read_table(spark, base_dir, "documents"), vocabulary or _default_vocabulary())
    return pieces.select(F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), F.col("text_tokens").alias("doc_tokens"),
                         "sequence_id", "offset")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, to look into likely leaks by hand."""
    found = search.best_matches(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in every document, its longest one, and checksums of all runs and of what is left."""
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    # The longest run; of equally long ones the first, then the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"),
                                                                 (-r.period).alias("shorter"))))
    return (repeats.periodic_runs(docs).withColumn("longest", longest)
            .select(F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("longest.before")).alias("start"), "longest.length",
                    (-F.col("longest.shorter")).alias("period"),
                    F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
                    F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
