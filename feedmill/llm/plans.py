"""Predefined pipelines that run the training-data operators on a data directory with production settings.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.chat_formatting import format_conversations
from feedmill.llm.content_parts import parse_markdown_parts
from feedmill.llm.decontamination import with_benchmark_matches
from feedmill.llm.identifiers import DIRECT_IDENTIFIERS
from feedmill.llm.jaccard_join import find_near_duplicate_groups
from feedmill.llm.mixing import plan_mix, cyclic_weights
from feedmill.llm.quality_classifier import (
    MIN_SCORE,
    quality_score,
    train_quality_model,
)
from feedmill.llm.quality_rules import apply_quality_rules
from feedmill.llm.sanitisation import REVEALING_TERM_KIND, sanitise
from feedmill.llm.style_tree import extract_main_text
from feedmill.llm.tables import is_held_out, read_corpus_table, read_trusted_doc_ids
from feedmill.llm.token_lengths import length_histogram
from feedmill.llm.tokenizer import TokenCounter
from feedmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    build_host_block_rules,
    apply_url_rules,
)

SOURCE_WEIGHTS = (5, 2, 1)
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate adult, gambling, drug, spam and advertising sites.
BLOCKED_HOST_WORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "casino",
    "poker",
    "pills",
    "viagra",
    "spam",
    "ads",
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII counts and spans for each document."""
    spans = F.col("spans")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    identifiers = F.filter(spans, lambda span: span["kind"] != REVEALING_TERM_KIND)
    return sanitise(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DIRECT_IDENTIFIERS),
        F.sha2(format_spans(identifiers), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        count_spans(REVEALING_TERM_KIND),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on trusted documents, excluding the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_trusted_doc_ids(spark, data_dir))
    scored = docs.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        quality_score("text", model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("representative_id")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, and the tokens retained at each context limit."""
    return length_histogram(
        read_corpus_table(spark, data_dir, "documents"), TokenCounter(spark)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, formatted as ``item_id:distance``."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    formatted_matches = F.transform(
        "matches", lambda match: F.concat_ws(":", match["item_id"], match["distance"])
    )
    return with_benchmark_matches(docs, items).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_matches"),
        F.array_join(formatted_matches, ",").alias("matches"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document, accepting those that pass the fixed rules and are not outliers."""
    verdicts = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    return verdicts.drop("n_lines", "n_capitals")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the source mix."""
    mix = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each web page based on its URL."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts = apply_url_rules(
        pages, SITE_RULES, build_host_block_rules(BLOCKED_HOST_WORDS)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "decided_by")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, with its loss mask, attachments and token count."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(
        turns.withColumn("parts", parse_markdown_parts("text")), TokenCounter(spark)
    )
