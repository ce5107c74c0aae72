from __future__ import annotations

import random

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_text, create_text_df
from tripwatch.llm import recipe
from tripwatch.llm.ordinal import SparseExamples, fit_ordinal
from tripwatch.llm.toxicity import drop_toxic, fit_severity, score_toxicity

LABELS_SCHEMA = "doc_id long, grade int"
# Synthetic toxic words, ordered from mild to severe.
TOXIC_WORDS_BY_GRADE = [[], ["blurp", "snorf"], ["grawk", "zilch"], ["vexor", "quagg"]]


def generate_graded_texts(seed: int, count: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        grade = rng.choice([0, 0, 0, 1, 2, 3])
        toxic_word = (
            f"{rng.choice(TOXIC_WORDS_BY_GRADE[grade]).title()}!" if grade else ""
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 30)} {toxic_word} {generate_text(rng, 10)}",
                grade,
            )
        )
    return rows


def fit(spark, rows: list[tuple], **options):
    labels_df = spark.createDataFrame(
        [(doc_id, grade) for doc_id, _, grade in rows], LABELS_SCHEMA
    )
    return fit_severity(
        create_text_df(spark, (row[:2] for row in rows)), labels_df, **options
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(13)
    features = rng.random((6_000, 3)) < 0.4
    levels = np.searchsorted(
        [0.5, 2.0, 3.0], features @ [0.5, 1.5, 2.5] + rng.logistic(size=6_000)
    )
    examples = SparseExamples(*features.nonzero(), 3, np.ones(6_000))
    weights, thresholds = fit_ordinal(examples, levels, 0, 0)
    assert [*weights, *thresholds] == pytest.approx(
        [0.5, 1.5, 2.5, 0.5, 2.0, 3.0], abs=0.15
    )


def test_predicts_grades_for_held_out_documents(spark):
    model = fit(spark, generate_graded_texts(14, 900), max_examples=600)
    held_out_rows = generate_graded_texts(15, 300)
    assert model.grades == (0, 1, 2, 3) and list(model.thresholds) == sorted(
        model.thresholds
    )
    predictions = sorted(
        score_toxicity(
            create_text_df(spark, (row[:2] for row in held_out_rows)), model
        ).collect()
    )
    true_grades = np.array([grade for _, _, grade in held_out_rows])
    assert np.mean([row.grade for row in predictions] == true_grades) > 0.97
    assert (
        np.abs([row.expected_severity for row in predictions] - true_grades).mean()
        < 0.1
    )

    edge_cases = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "kind words " * 50_000 + "vexor"),
    ]
    assert (
        collect_sorted_rows(drop_toxic(create_text_df(spark, edge_cases), model))
        == edge_cases[:3]
    )


def test_split_top_grade_infers_severity_from_binary_labels(spark):
    rng = random.Random(16)
    toxic_words = [f"rude{letter}" for letter in "abcdefgh"]
    counts = [rng.choice([0, 0, 0, 1, 1, 5]) for _ in range(600)]
    rows = [
        (
            doc_id,
            " ".join([generate_text(rng, 30), *rng.sample(toxic_words, count)]),
            min(count, 1),
        )
        for doc_id, count in enumerate(counts)
    ]
    model = fit(spark, rows, split_top_grade=True)
    test_df = create_text_df(
        spark, enumerate(["kalo", "kalo rudea", " ".join(toxic_words)])
    )
    assert collect_sorted_rows(score_toxicity(test_df, model), "doc_id", "grade") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_single_class_labels_flag_no_documents(spark):
    docs_df = create_text_df(spark, [(1, "a"), (2, "b"), (None, "c")])
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (2, None), (None, 0), (9, 0)], LABELS_SCHEMA
    )
    scored_df = score_toxicity(docs_df, fit_severity(docs_df, labels_df))
    assert (
        collect_sorted_rows(scored_df, "expected_severity", "grade", "toxic")
        == [(0.0, 0, False)] * 3
    )


def test_recall_and_false_positive_rate_on_held_out_sample(
    spark, sample_dir, documents
):
    labels_df = recipe.read_table(spark, sample_dir, "labels").withColumnRenamed(
        "toxic", "label"
    )
    model = fit_severity(
        documents, labels_df.filter("doc_id % 4 > 0"), "label", split_top_grade=True
    )
    held_out_df = score_toxicity(documents, model).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    recall, false_positive_rate = held_out_df.selectExpr(
        "avg(int(toxic)) FILTER (WHERE label = 1 AND lang = 'en')",
        "avg(int(toxic)) FILTER (WHERE label = 0)",
    ).first()
    assert recall >= 0.8 and false_positive_rate <= 0.03
