"""Training corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.folders import as_struct

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema. Extra columns are dropped and missing ones are null."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").to(
        as_struct(CORPUS_TABLES[name])
    )


def is_held_out(doc_id_col: str) -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate classifiers."""
    return F.crc32(F.col(doc_id_col).cast("string").cast("binary")) % _NUM_FOLDS == 0


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~is_held_out("doc_id")).select(
        "doc_id"
    )
