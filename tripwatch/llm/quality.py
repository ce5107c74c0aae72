"""Filter documents by quality rules with cutoffs calibrated to bound the false rejection rate.

The rules are fixed in advance. Cutoffs are calibrated on a labelled holdout set per stratum, such
as a language, because values that are normal in one stratum can indicate low quality in another.

A cutoff at a rule's ``j``-th worst good document uses ``j`` of the ``n + 1`` statistically
equivalent blocks defined by ``n`` good documents (Tukey, 1947). If the rules use ``m`` in total,
the probability of rejecting more than ``risk`` of the stratum's good documents is at most the exact
binomial tail ``P(Binomial(n, risk) < m)``. Each stratum gets the largest ``m`` whose tail passes a
Bonferroni-corrected test, so the guarantee holds for all rules and strata simultaneously.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwatch.functions.frames import derive, join_null_safe, named_exprs
from tripwatch.llm.documents import (
    WHITE_SPACE,
    annotate,
    doc_id,
    restore_columns,
    stash_columns,
    to_utf8_bytes,
)
from tripwatch.session import broadcast_if_small, materialize_table

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Each rule is a ratio in [0, 1]; higher is worse. Earlier rules take priority on a small holdout.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "stutter": "try_divide(n_stutter_words, n_words)",
    "repeated_passages": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}
# Ratios and cutoffs are quantised to integer thousandths to bound each rule's histogram size.
STEPS = 1000

_SIGNALS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long, n_stutter_words long"
)


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the quality signal columns used by the rules and the ``base_failed`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. ``word_chars`` counts code
    points in words, ``n_symbols`` characters in ``SYMBOLS``, ``n_dup_lines`` duplicates of earlier
    lines, ``n_repeat_words`` words covered by repeated 8-grams, and ``n_stutter_words`` words equal
    to the previous word. A text fails the base rules if it has fewer than 20 words or more than 30%
    repeated words. Null and empty texts have zero counts and fail.
    """
    return derive(
        annotate(docs, to_utf8_bytes(), _SIGNALS_SCHEMA, lambda: _compute_signals),
        base_failed=BASE_FAILURE_CONDITION,
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rejection_cost: float = 20.0,
) -> DataFrame:
    """Choose cutoffs that cap each stratum's false rejection rate at ``risk``, with ``confidence``.

    ``labels`` maps ``doc_id`` to ``quality``, where values above 0 mean good. The holdout set is
    all labelled rows that pass the base rules, and the guarantee applies to documents from the same
    distribution. Among the cutoffs that satisfy the bound, each rule uses the one that maximises
    ``bad_rejected - rejection_cost * good_rejected``, which avoids needless false rejections.

    Returns ``stratum``, ``rule``, ``cutoff`` in thousandths, ``n_good``, ``good_rejected`` and
    ``bad_rejected``. Rules that cannot satisfy the bound or have no positive gain are omitted. Null
    is a separate stratum. Null labels are ignored, and conflicting labels resolve to the highest.
    """
    if not (0 < risk < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "risk must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    doc_labels = labels.groupBy(doc_id()).agg(
        (F.max(F.col("quality").cast("int")) > 0).alias("good")
    )
    holdout = signals.filter("NOT base_failed").select(
        doc_id(), _stratum_column(stratum_column), _rule_ratios_column()
    )
    holdout = holdout.join(doc_labels.dropna(), "doc_id")
    histogram = materialize_table(
        holdout.select(
            "stratum", "good", F.posexplode("shares").alias("place", "rule", "share")
        )
        .groupBy("stratum", "place", "rule", "share")
        .agg(*named_exprs(good="count_if(good)", bad="count_if(NOT good)"))
    )

    strata = (
        histogram.filter("place = 0")
        .groupBy("stratum")
        .agg(F.sum("good").alias("n_good"))
    )
    alpha = (1 - confidence) / max(1, strata.count())
    strata = annotate(
        strata,
        F.col("n_good"),
        "blocks long",
        lambda: lambda n: (max_tolerance_rank(n, risk, alpha),),
    )

    rule_window = Window.partitionBy("stratum", "rule")
    higher_ratio_window = rule_window.orderBy(F.desc("share")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidates = join_null_safe(histogram, strata, ["stratum"], "inner").withColumns(
        {
            "good_rejected": F.sum("good").over(higher_ratio_window),
            "bad_rejected": F.sum("bad").over(higher_ratio_window),
            # A looser cutoff preserves the guarantee, so use the midpoint to the next higher ratio.
            "cutoff": F.floor(
                (F.col("share") + F.min("share").over(higher_ratio_window)) / 2
            ),
        }
    )
    rule_blocks = F.ceil((F.col("blocks") - F.col("place")) / len(RULES))
    gain = F.col("bad_rejected") - rejection_cost * F.col("good_rejected")
    valid_cutoffs = candidates.filter(
        (F.col("good_rejected") < rule_blocks) & (gain > 0)
    )
    gain_rank = F.row_number().over(rule_window.orderBy(gain.desc(), F.desc("cutoff")))
    best_cutoffs = valid_cutoffs.withColumn("choice", gain_rank).filter("choice = 1")
    return best_cutoffs.select(
        "stratum", "rule", "cutoff", "n_good", "good_rejected", "bad_rejected"
    )


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, stratum_column: str = "lang"
) -> DataFrame:
    """Add ``failed_rules``, listing rules whose ratio exceeds the cutoff, and the ``kept`` flag.

    A row is kept if it passes both the calibrated and the base rules. A ratio equal to its cutoff
    passes. Only the base rules apply to strata without cutoffs.
    """
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
        "limits"
    )
    stratum_cutoffs = broadcast_if_small(
        materialize_table(cutoffs.groupBy("stratum").agg(cutoff_map))
    )
    ratios = stash_columns(
        signals,
        F.col("base_failed"),
        _stratum_column(stratum_column),
        _rule_ratios_column(),
    )
    flagged = derive(
        join_null_safe(ratios, stratum_cutoffs, ["stratum"], "left"),
        failed_rules="map_keys(map_filter(shares, (rule, share) -> share > limits[rule]))",
    )
    flagged = derive(flagged, kept="NOT base_failed AND size(failed_rules) = 0")
    return restore_columns(flagged, signals, ["kept", "failed_rules"])


def max_tolerance_rank(n: int, risk: float, alpha: float) -> int:
    """Return the largest ``m`` with ``P(Binomial(n, risk) < m) <= alpha``, for ``alpha < 0.5``."""
    mean = n * risk
    # Skip terms more than 40 standard deviations below the mean, which underflow a double.
    min_k = max(0, int(mean - 40 * math.sqrt(mean)))
    log_first_term = (
        math.lgamma(n + 1) - math.lgamma(min_k + 1) - math.lgamma(n - min_k + 1)
    )
    log_first_term += min_k * math.log(risk) + (n - min_k) * math.log1p(-risk)
    k = np.arange(min_k, math.ceil(mean))
    log_terms = np.cumsum(
        [log_first_term, *np.log((n - k) / (k + 1) * risk / (1 - risk))]
    )
    return min_k + int(np.count_nonzero(np.exp(log_terms).cumsum() <= alpha))


def _stratum_column(column: str) -> Column:
    return F.col(column).cast("string").alias("stratum")


def _rule_ratios_column() -> Column:
    entries = (
        f"'{rule}', ceil({STEPS} * coalesce({ratio}, 0))"
        for rule, ratio in RULES.items()
    )
    return F.expr(f"map({', '.join(entries)}) AS shares")


def _compute_signals(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        sum(map(operator.eq, words, islice(words, 1, None))),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(islice(words, start, None) for start in range(WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    repeat_starts = np.flatnonzero(
        np.fromiter(map(counts.__getitem__, ngrams), np.int64) > 1
    )
    return WINDOW_WORDS + int(np.diff(repeat_starts).clip(max=WINDOW_WORDS).sum())
