"""A model of lookup failures: which queries the service will not answer.

Features are cheap properties of the query text (UTF-8 size, length, words,
characters that need encoding, case and digits). A logistic regression from
Spark ML learns from recorded replies whether a query fails (any status
other than 200, or no response) and scores queries before they are sent.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["bytes", "chars", "words", "encoded_bytes", "non_ascii", "upper", "digits", "over_256"]


def query_features(df: DataFrame, query_col: str = "query") -> DataFrame:
    q = F.coalesce(F.col(query_col), F.lit(""))
    return df.select(
        "*",
        F.octet_length(q).cast("double").alias("bytes"),
        F.char_length(q).cast("double").alias("chars"),
        F.size(F.split(F.trim(q), " +")).cast("double").alias("words"),
        (F.octet_length(F.url_encode(q)) - F.octet_length(q)).cast("double").alias("encoded_bytes"),
        F.char_length(F.regexp_replace(q, "[\\x00-\\x7F]", "")).cast("double").alias("non_ascii"),
        F.char_length(F.regexp_replace(q, "[^A-Z]", "")).cast("double").alias("upper"),
        F.char_length(F.regexp_replace(q, "[^0-9]", "")).cast("double").alias("digits"),
        (F.octet_length(q) > 256).cast("double").alias("over_256"),
    )


def failure_label(replies: DataFrame) -> DataFrame:
    return replies.withColumn("failed", F.when(F.col("status") == 200, 0.0).otherwise(1.0))


def train(replies: DataFrame) -> PipelineModel:
    """Fit the failure model on recorded replies (``query, status``)."""
    data = query_features(failure_label(replies))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="failed", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(data)


def score(model: PipelineModel, queries: DataFrame) -> DataFrame:
    """``query, failure_probability, predicted_failure`` for each query."""
    scored = model.transform(query_features(queries))
    return scored.select(
        "query",
        vector_to_array("probability").getItem(1).alias("failure_probability"),
        (F.col("prediction") == 1.0).alias("predicted_failure"),
    )
