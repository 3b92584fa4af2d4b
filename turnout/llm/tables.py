"""Readers for the text tables in a data folder, each a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from turnout.schemas import require_columns


def _read_table(
    spark: SparkSession, data_dir: str, table: str, *required_columns: str
) -> DataFrame:
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    require_columns(df, required_columns, table)
    return df


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, one row per document."""
    return _read_table(spark, data_dir, "documents", "doc_id", "text")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawled web pages."""
    return _read_table(spark, data_dir, "pages", "page_id", "url", "html")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items, which must not leak into the training data."""
    return _read_table(spark, data_dir, "benchmark", "item_id", "text")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, which cover a subset of the documents."""
    return _read_table(spark, data_dir, "labels", "doc_id", "toxic")
