"""Test the corpus pipeline on synthetic documents with injected defects, and every plan on empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedmill.llm import plans
from feedmill.llm.__main__ import main
from feedmill.llm.tables import read_corpus_table
from feedmill.scratch import materialize
from tests.llm.corpus import junk, prose, write_corpus
from tests.support import collect_sorted_rows

CLEAN_DOC_IDS = set(range(200))
JUNK = set(range(200, 240))
COPIES = {240, 241}
LEAKS = {242}
PRIVATE = 243


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    rng = random.Random(17)
    item = prose(rng, 30)
    texts = [prose(rng, rng.randint(80, 300)) for _ in CLEAN_DOC_IDS] + [
        junk(rng, 100) for _ in JUNK
    ]
    texts[2] = prose(rng, 20_000)
    texts += [texts[0], f"{texts[1]} More.", f"{prose(rng, 90)} {item}"]
    texts += [f"{prose(rng, 200)} {texts[4][-200:]} Okonkwo, ada@mail.example"]
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), len(text))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[3], (-1, None), (-2, "")]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(i, 1) for i in range(0, 200, 2)],
        benchmark=[(0, item)],
    )

    docs_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "spans", F.lit("mine")
    )
    columns, remaining_ids = docs_df.columns, set(range(len(texts)))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.CURATION_STAGES, [JUNK, COPIES, LEAKS, set()]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        remaining_ids -= dropped_ids
        assert docs_df.columns == columns
        assert {
            doc_id
            for doc_id, in collect_sorted_rows(docs_df.filter("doc_id >= 0"), "doc_id")
        } == remaining_ids

    texts[PRIVATE] = texts[PRIVATE].replace(
        "Okonkwo, ada@mail.example", "[REMOVED], [EMAIL]"
    )
    expected = [
        (doc_id, texts[doc_id], len(texts[doc_id]), "mine")
        for doc_id in sorted(remaining_ids)
    ]
    assert (
        collect_sorted_rows(
            docs_df.filter("doc_id >= 0"), "doc_id", "text", "n_chars", "spans"
        )
        == expected
    )
    mixed_rows = collect_sorted_rows(
        corpus_pipeline.CURATION_STAGES[-1][1](spark, docs_df, data_dir),
        "doc_id",
        "text",
        "n_chars",
        "spans",
    )
    assert set(mixed_rows) < set(expected) and len(mixed_rows) > len(set(mixed_rows))


@pytest.mark.parametrize(
    "plan",
    [
        plans.personal_data,
        plans.chat_examples,
        plans.quality_scores,
        plans.near_duplicates,
        plans.token_length_histogram,
        plans.benchmark_contamination,
        plans.quality_verdicts,
        plans.source_mix,
        plans.main_texts,
        plans.url_verdicts,
        corpus_pipeline.run,
    ],
)
def test_plan_returns_no_rows_for_empty_tables(spark, tmp_path, plan):
    assert plan(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_plan_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=[(1, "http://shop.example.net/de/")])
    output = str(tmp_path / "result")
    main(["url_verdicts", "--data", data_dir, "--output", output], spark)
    assert collect_sorted_rows(spark.read.parquet(output), "page_id", "verdict") == [
        (1, "block")
    ]
