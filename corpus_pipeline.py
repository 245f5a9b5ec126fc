"""Curation pipeline that turns raw documents into an ordered training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. Each result is materialized as Parquet, so losing an executor recomputes at most part of one stage.

Null and empty texts may pass the quality classifier, but are excluded from the mix because they have no words. The
second stage keeps one row per id. Long texts are not truncated, extra columns are passed through, and empty input
produces an empty mix.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.columns import temp_column_name
from feedmill.llm.decontamination import drop_contaminated
from feedmill.llm.jaccard_join import drop_near_duplicates
from feedmill.llm.mixing import plan_mix, cyclic_weights
from feedmill.llm.plans import SOURCE_WEIGHTS
from feedmill.llm.quality_classifier import drop_low_quality
from feedmill.llm.sanitisation import sanitise
from feedmill.llm.tables import read_corpus_table, read_trusted_doc_ids
from feedmill.scratch import materialize, release, scratch_scope
from feedmill.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no trusted documents, keep all rows."""
    return drop_low_quality(docs, read_trusted_doc_ids(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and terms that reveal them, and recompute ``n_chars`` where the text changed."""
    spans_col = temp_column_name("spans")
    sanitised_col = temp_column_name("sanitised")
    n_chars = F.when(
        F.size(spans_col) > 0, F.length(sanitised_col).cast("long")
    ).otherwise(F.col("n_chars"))
    masked_df = sanitise(docs, spans=spans_col, sanitised=sanitised_col)
    return masked_df.withColumns(
        {"text": F.col(sanitised_col), "n_chars": n_chars}
    ).drop(spans_col, sanitised_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, adding ``position`` and ``epoch`` to each row."""
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


CURATION_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in a data directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in CURATION_STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn the documents of a data folder into a training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds each table as <name>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the mix as Parquet"
    )
    options = parser.parse_args()
    with scratch_scope():
        run(build_session(), options.data).orderBy("position").write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()
