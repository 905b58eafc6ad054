import os

import numpy as np
from pyspark.sql import functions as F

from linesmith.llm.language_id import document_languages, fit_languages, held_out, with_language


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    tried = document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    right, total = tried.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100
    assert right / total > 0.95


def test_held_out_is_a_fixed_fifth(spark):
    share = spark.range(5000).select(held_out("id").cast("int").alias("h")).agg(F.avg("h")).first()[0]
    assert 0.17 < share < 0.23


def test_odd_rows_and_no_labels(spark, odd_docs, no_docs):
    net = fit_languages(odd_docs, per_language=3)
    assert net.languages == ["de", "en"]
    rows = with_language(odd_docs, net).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.lang_pred == "und" and r.score == 0 for r in rows if not any(map(str.isalpha, r.text or "")))
    assert all(r.lang_pred in net.languages and 0 <= r.score <= 1 for r in rows if any(map(str.isalpha, r.text or "")))
    assert fit_languages(no_docs) is None
    assert {r.lang_pred for r in with_language(odd_docs, None).collect()} == {"und"}
    assert with_language(no_docs, net).count() == 0


def test_training_is_reproducible(odd_docs):
    a, b = fit_languages(odd_docs), fit_languages(odd_docs)
    assert all(np.array_equal(x, y) for x, y in zip(a[1:], b[1:], strict=True))
