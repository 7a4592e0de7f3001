"""Readers for the corpus tables. Each table is a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read `doc_id` and the given column, aliased to `label`, from the labels table."""
    return spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", F.col(label_col).alias("label")
    )


def read_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings table as `id` and `vector` columns."""
    return spark.read.parquet(f"{folder}/embeddings.parquet").selectExpr(
        "vec_id AS id", "embedding AS vector"
    )
