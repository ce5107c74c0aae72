"""Test all operators and stages on empty input, edge-case rows and conflicting column names."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import create_edge_case_documents
from tripwatch.llm import recipe
from tripwatch.llm.byte_bpe import decode_documents, encode_documents
from tripwatch.llm.exact_dedup import exact_duplicates
from tripwatch.llm.html_text import extract_main_text
from tripwatch.llm.language_model import score_documents
from tripwatch.llm.mixing import plan_mix
from tripwatch.llm.quality import apply_cutoffs, calibrate_cutoffs, measure_quality
from tripwatch.llm.simhash import near_duplicates
from tripwatch.llm.span_dedup import remove_repeated_spans
from tripwatch.llm.token_counts import count_tokens
from tripwatch.llm.toxicity import SeverityModel, score_toxicity
from tripwatch.session import run_in_parallel

CONFLICTING_COLUMNS = (
    "whole row_key place cell lot size copies Target start count block content spans cuts owner"
    " score toxic grade fingerprint root kept stratum shares limits N_WORDS n_tokens token_ids"
    " decoded input_0 a.b"
).split()


def judge_quality(docs: DataFrame) -> DataFrame:
    labels_df = docs.selectExpr("doc_id", "1 AS quality")
    return apply_cutoffs(
        measure_quality(docs), calibrate_cutoffs(measure_quality(docs), labels_df)
    )


def round_trip(docs: DataFrame) -> DataFrame:
    model = recipe.load_bpe_model()
    return decode_documents(encode_documents(docs, model), model)


OPERATORS = {
    "language model": score_documents,
    "mixing": lambda docs: plan_mix(docs, recipe.SOURCE_WEIGHTS),
    "token counts": lambda docs: count_tokens(docs, recipe.load_unigram_model()),
    "toxicity": lambda docs: score_toxicity(
        docs, SeverityModel({"one": 3}, (1, 2), (0, 1, 2))
    ),
    "exact copies": exact_duplicates,
    "repeated spans": remove_repeated_spans,
    "byte pairs": round_trip,
    "quality": judge_quality,
    "main text": lambda docs: extract_main_text(docs, "text"),
    "near copies": near_duplicates,
}


def run_on_edge_cases(spark, operator) -> list[tuple[list[str], list]]:
    """Run ``operator`` on edge-case rows, the same rows with conflicting columns, and empty input.

    Assert that the results are consistent and return ``(columns, rows)`` for each.
    """
    base_df = create_edge_case_documents(spark)
    conflicting_df = base_df.select(
        "*",
        *(F.create_map(F.lit(1), F.lit(2)).alias(name) for name in CONFLICTING_COLUMNS),
    )

    def run_operator(docs: DataFrame) -> tuple[list[str], list]:
        result_df = operator(docs)
        return result_df.columns, result_df.collect()

    results = run_in_parallel(
        spark, run_operator, [base_df, conflicting_df, base_df.limit(0)]
    )
    (columns, rows), (_, rows_with_conflicts), empty_result = results
    assert empty_result == (columns, [])
    projected_rows = (
        repr(tuple(row[name] for name in columns)) for row in rows_with_conflicts
    )
    assert Counter(projected_rows) == Counter(repr(tuple(row)) for row in rows)
    return results


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_all_edge_case_rows(spark, name):
    (_, rows), _, _ = run_on_edge_cases(spark, OPERATORS[name])
    expected = create_edge_case_documents(spark).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_does_not_modify_edge_case_rows(spark, sample_dir, name, stage):
    (columns, rows), (columns_with_conflicts, _), _ = run_on_edge_cases(
        spark, lambda docs: stage(spark, docs, sample_dir)
    )
    if name == "byte_bpe":
        assert [row.round_trip for row in rows] == [True] * create_edge_case_documents(
            spark
        ).count()
    else:
        assert columns_with_conflicts == columns + CONFLICTING_COLUMNS
        assert rows and set(rows) <= set(create_edge_case_documents(spark).collect())
