"""Score document toxicity with ordinal regression on word and stem features.

Sampling, feature selection and scoring run in Spark. Only the sample's selected features are
collected to the driver for fitting. Weights are non-negative, so padding abusive content with
benign text cannot lower its score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwatch.functions.frames import named_exprs
from tripwatch.llm.documents import (
    annotate,
    doc_id,
    restore_columns,
    stash_columns,
    to_utf8_bytes,
)
from tripwatch.llm.ordinal import SparseExamples, fit_ordinal
from tripwatch.session import materialize_table

RESULT_COLUMNS = ("expected_severity", "grade", "p_toxic", "toxic")

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTH = 5
# A candidate feature's rate above the lowest grade must exceed this multiple of its rate within it.
_MIN_LIFT = 4
# A feature is a toxicity marker if at least this fraction of the documents containing it are
# flagged, smoothed with a pseudocount of two unflagged documents.
_MARKER_SHARE = 0.7


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per feature and one threshold per pair of adjacent grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]
    grades: tuple[int, ...]


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "grade",
    split_top_grade: bool = False,
    max_examples: int = 40_000,
    max_features: int = 2_000,
    l1: float = 0.1,
    l2: float = 0.03,
) -> SeverityModel:
    """Fit a model to ``labels``, which map ``doc_id`` to an integer grade (lowest is non-toxic).

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, and
    ``max_features`` features. Binary labels carry no severity, so ``split_top_grade`` can derive
    it: flagged examples with more than the median number of markers (features that are rare in
    other examples) are moved to a new, higher grade.

    Labels with a null id or grade, or no matching document, are ignored. Duplicate ids and texts
    keep their highest grade. With fewer than two grades, the model flags nothing.
    """
    sample = materialize_table(
        _sample_labelled_documents(docs, labels, grade_column, max_examples)
    )
    grade_counts = dict(sample.groupBy("grade").count().collect())
    grades = sorted(grade_counts)
    if len(grades) < 2:
        return SeverityModel({}, (), (0,))
    features = _select_features(sample, grade_counts, max_features)
    examples, example_grades = _collect_examples(sample, features)
    levels = np.searchsorted(grades, example_grades)
    if (
        split_top_grade
        and (
            is_severe := _above_median_marker_count(examples, levels == levels.max())
        ).any()
    ):
        grades = [*grades, grades[-1] + 1]
        levels = levels + is_severe
    weights, thresholds = fit_ordinal(examples, levels, l1, l2)
    nonzero_weights = {
        feature: weight
        for feature, weight in zip(features, weights.tolist())
        if weight > 0
    }
    return SeverityModel(nonzero_weights, tuple(thresholds.tolist()), tuple(grades))


def score_toxicity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, ``p_toxic`` and ``toxic``.

    ``p_toxic`` is the probability of any grade above the lowest; a document is ``toxic`` when that
    exceeds ``cutoff``. Null and empty texts have no features, so they get the minimum severity.
    """
    weights = model.weights

    def score_text(text: bytes) -> tuple[float]:
        return (
            math.fsum(
                map(weights.__getitem__, weights.keys() & extract_text_features(text))
            ),
        )

    scored = annotate(
        stash_columns(docs, to_utf8_bytes()),
        F.col("text"),
        "score double",
        lambda: score_text,
    )
    exceedance_probs = [
        1 / (1 + F.exp(threshold - F.col("score"))) for threshold in model.thresholds
    ]
    grade_steps = [higher - lower for lower, higher in pairwise(model.grades)]

    def sum_grade_steps(factors: list[Column]) -> Column:
        return sum(
            (factor * step for factor, step in zip(factors, grade_steps)),
            F.lit(model.grades[0]),
        )

    p_toxic = exceedance_probs[0] if exceedance_probs else F.lit(0.0)
    results = {
        "expected_severity": sum_grade_steps(exceedance_probs).cast("double"),
        "grade": sum_grade_steps(
            [(prob > 0.5).cast("int") for prob in exceedance_probs]
        ),
        "p_toxic": p_toxic,
        "toxic": p_toxic > cutoff,
    }
    return restore_columns(scored.withColumns(results), docs, RESULT_COLUMNS)


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Drop the rows that ``score_toxicity`` flags, preserving all input columns."""
    scored = score_toxicity(stash_columns(docs, F.col("text")), model, cutoff)
    return restore_columns(scored.filter("NOT toxic"), docs)


def extract_text_features(text: bytes) -> set[str]:
    """Return the distinct lowercase words, plus prefix stems of the longer ones."""
    words = set(_WORD_PATTERN.findall(text.decode(errors="replace").lower()))
    return words.union(
        [word[:_STEM_LENGTH] + "*" for word in words if len(word) > _STEM_LENGTH]
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, grade_column: str, max_examples: int
) -> DataFrame:
    """Return deduplicated texts with their grade, at most one per sampled id."""
    grades = labels.select(
        doc_id(), F.col(grade_column).cast("int").alias("grade")
    ).dropna()
    grades = grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    grades = materialize_table(
        grades.join(docs.select(doc_id()), "doc_id", "left_semi")
    )
    # Prefilter to about twice the sample size so the task that applies the limit stays small.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = grades.filter(sample_key * grades.count() <= 2 * max_examples)
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    texts = docs.select(doc_id(), to_utf8_bytes()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    return texts.groupBy("text").agg(F.max("grade").alias("grade"))


def _select_features(
    sample: DataFrame, grade_counts: dict[int, int], max_features: int
) -> list[str]:
    """Select the features most associated with grades above the lowest, ranked by chi-square."""
    min_grade = min(grade_counts)
    n_benign = float(grade_counts[min_grade])
    n_toxic = float(sum(grade_counts.values()) - grade_counts[min_grade])
    featurized = annotate(
        sample,
        F.col("text"),
        "features array<string>",
        lambda: lambda text: (extract_text_features(text),),
    )
    counts = featurized.select(F.explode("features").alias("feature"), "grade").groupBy(
        "feature"
    )
    counts = counts.agg(
        *named_exprs(hits=f"count_if(grade > {min_grade})", holders="count(*)")
    )
    toxic_freq = F.col("hits")
    doc_freq = F.col("holders")
    toxic_rate = toxic_freq / n_toxic
    benign_rate = (doc_freq - toxic_freq) / n_benign
    chi_square = (toxic_rate - benign_rate) ** 2 / (
        doc_freq * (n_benign + n_toxic - doc_freq)
    )
    candidates = counts.filter(
        (toxic_freq > 1) & (toxic_rate > _MIN_LIFT * benign_rate)
    )
    top_features = candidates.orderBy(chi_square.desc(), "feature").limit(max_features)
    return [row.feature for row in top_features.collect()]


def _collect_examples(
    sample: DataFrame, features: list[str]
) -> tuple[SparseExamples, np.ndarray]:
    """Collect the distinct (feature set, grade) pairs as sparse examples and their grades."""
    feature_index = {feature: index for index, feature in enumerate(features)}

    def encode(text: bytes) -> tuple[list[int]]:
        return (
            sorted(
                map(
                    feature_index.__getitem__,
                    feature_index.keys() & extract_text_features(text),
                )
            ),
        )

    encoded = annotate(sample, F.col("text"), "features array<int>", lambda: encode)
    table = (
        encoded.groupBy("grade", "features")
        .count()
        .orderBy("grade", "features")
        .toArrow()
    )
    feature_lists = table["features"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    columns = feature_lists.flatten().to_numpy()
    examples = SparseExamples(rows, columns, len(features), table["count"].to_numpy())
    return examples, table["grade"].to_numpy()


def _above_median_marker_count(
    examples: SparseExamples, flagged: np.ndarray
) -> np.ndarray:
    """Return a mask of the flagged examples whose marker count exceeds the flagged median."""
    doc_freq, flagged_freq = (
        np.bincount(examples.columns, weights[examples.rows], examples.n_features)
        for weights in (examples.copies, examples.copies * flagged)
    )
    marker_counts = examples.scores(flagged_freq >= _MARKER_SHARE * (doc_freq + 2))
    return flagged & (
        marker_counts
        > np.median(marker_counts[flagged].repeat(examples.copies[flagged]))
    )
