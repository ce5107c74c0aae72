"""Numeric helpers that handle NaN, infinities and empty input."""

from __future__ import annotations

from collections.abc import Iterable

from tripwatch.functions.literals import double_literal

# Added to thresholds so that floating-point error alone never causes a value to exceed them.
TOLERANCE = 1e-9


def is_finite(value: str) -> str:
    """Build a predicate that rejects both infinities and NaN, which Spark orders above infinity."""
    return f"(abs({value}) < double('inf'))"


def sorted_median(values: str) -> str:
    """Return the median of a sorted array without nulls, or null if the array is empty."""
    lower = f"get({values}, int((size({values}) - 1) / 2))"
    upper = f"get({values}, int(size({values}) / 2))"
    return f"({lower} / 2 + {upper} / 2)"


def log_bucket(value: str, resolution: int) -> str:
    """Map a finite value to an order-preserving log-scale bucket, ``resolution`` per factor of e."""
    return f"int(floor(signum({value}) * log1p(abs({value})) * {resolution}))"


def approx_quantiles(
    value: str, probabilities: Iterable[float], sketch_size: int = 8000
) -> str:
    """Aggregate doubles into an array of quantiles with a KLL sketch; null if there are no values.

    Each quantile is an observed value. Results are exact for up to ``sketch_size`` values. Beyond
    that, the rank error at the default sketch size is below 0.04% with 99% confidence.
    """
    sketch = f"kll_sketch_agg_double({value}, {sketch_size})"
    ranks = ", ".join(map(double_literal, probabilities))
    return f"IF(count({value}) > 0, kll_sketch_get_quantile_double({sketch}, array({ranks})), NULL)"
