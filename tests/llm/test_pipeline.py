"""The corpus pipeline on small made-up tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P


@pytest.fixture
def tables(spark, docs, prose, tmp_path):
    """Good, bad, copied and benchmark texts, with a null in every column."""
    question = prose("question", 40)
    texts = ([prose(i, 40 + i) + "." for i in range(80)] + ["BUY!! NOW!! " * (9 + i) for i in range(20)]
             + [prose(3, 43) + ". new end"] * 3 + [f"{question} {prose(200, 30)}"])
    rows = docs(texts).drop("size")
    rows = rows.union(rows.filter("doc_id = 5")).union(spark.createDataFrame([(None, None, None, None, None)], rows.schema))
    rows.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(i, int(i < 80)) for i in range(0, 100, 2)] + [(1, None)], "doc_id long, quality int").write.parquet(
        os.path.join(tmp_path, "labels.parquet"))
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(
        os.path.join(tmp_path, "benchmark.parquet"))
    return str(tmp_path), rows


def test_stages_drop_what_they_should_and_nothing_else(spark, tables):
    folder, rows = tables

    def ids(docs):
        assert docs.columns == rows.columns
        return {r.doc_id for r in docs.select("doc_id").collect()} - {None}
    everything = set(range(104))
    assert ids(P.keep_good_texts(spark, rows, folder)) == everything - set(range(80, 100))
    assert ids(P.drop_near_duplicates(spark, rows.filter("doc_id not between 80 and 99"), folder)) == (
        everything - set(range(80, 100)) - {100, 101, 102})
    assert ids(P.drop_benchmark_texts(spark, rows, folder)) == everything - {103}
    assert P.drop_benchmark_texts(spark, rows.filter("doc_id = 103").withColumn("doc_id", F.lit(None).cast("long")), folder).isEmpty()
    assert P.drop_near_duplicates(spark, rows.filter("doc_id is null or doc_id = 5"), folder).count() == 2


def test_the_whole_run(spark, tables):
    folder, rows = tables
    out = P.run(spark, folder)
    assert out.columns == [*rows.columns, "shard", "slot"]
    got = out.filter("doc_id is not null").collect()
    assert {r.doc_id for r in got} <= set(range(80)) and len(got) > 80
    sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1
