import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_texts_in_a_language_not_learned_are_dropped(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unlabelled = docs.withColumn("known", F.col("lang")).withColumn("lang", F.when(F.col("lang") != "en", F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, folder)
    count = lambda df: {r.english: r["count"] for r in df.groupBy((F.col("known") == "en").alias("english")).count().collect()}
    before, after = count(unlabelled), count(kept)
    assert after[False] > 0.98 * before[False]
    assert after.get(True, 0) < 0.3 * before[True]


def test_all_stages_keep_the_columns_and_take_rows_away(spark, folder):
    docs, sizes = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns[: len(columns)] == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[-1] > 0
    assert docs.columns == [*columns, "piece_ids"]
    assert docs.where("text != '' AND size(piece_ids) = 0").count() == 0
