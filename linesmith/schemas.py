"""Fixed, positional record layouts and header lines."""

from __future__ import annotations

from pyspark.sql import types as T

# Header line of request files and of enrichment results.
REQUEST_HEADER = "name,query"
RESULT_HEADER = "name,results"

# Columns of an order file, in file order, and its header line.
ORDER_COLUMNS = [
    "basket_id",
    "quantity",
    "tpnb",
    "regular_product_price",
    "total_price_with_discount",
    "ad_id",
    "order_timestamp",
]
ORDER_HEADER = ",".join(ORDER_COLUMNS)

# File suffixes that mark the two sides of an order delivery.
BASELINE_SUFFIX = ".baseline.csv.gz"
CANDIDATE_SUFFIX = ".candidate.csv.gz"

# Column layout of a topic record, as a Kafka source delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BASKET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
