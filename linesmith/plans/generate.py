"""The request generator job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.config import run_dir, stored
from linesmith.operators import generate as gen
from linesmith.schemas import REQUEST_HEADER
from linesmith.sinks.text import write_lines
from linesmith.sources import tables


def generate_requests(
    spark: SparkSession, tables_dir: str, n: int = 10000, seed: int = 42, output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """``n`` reproducible requests from the tables' name and word vocabularies.

    They are written to ``output`` (a run folder by default) as ``name,query`` lines under the header.
    """
    names = gen.indexed_vocabulary(tables.name_list(spark, tables_dir), "name")
    words = gen.indexed_vocabulary(tables.word_list(spark, tables_dir), "word")
    rows = stored(gen.generate_requests(spark.range(0, n), names, words, seed), "generated-rows")
    output = output or f"{run_dir(spark, 'generated')}/requests"
    write_lines(rows.select(F.concat_ws(",", "name", "query").alias("line")), output, REQUEST_HEADER,
                single_file=single_file)
    return rows
