"""Exact binomial bounds on the false rejection rate of a set of filter thresholds.

Suppose each of r thresholds rejects at most k of n randomly sampled good documents. No threshold is
then stricter than the (k + 1)-th worst value for its rule, so together they exclude at most
r * (k + 1) of the sample's n + 1 statistically equivalent blocks (Wilks, 1941; Tukey, 1947).
The probability that b such blocks cover more than a fraction p of all good documents is P(X < b)
for X ~ Binomial(n, p). This holds for any distribution of the signals, regardless of how the
thresholds were chosen within that limit.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np


def binomial_cdf(trials: int, probability: float) -> np.ndarray:
    """Return P(X <= k) for each k from 0 up to the mean, covering the entire lower tail."""
    k = np.arange(1, math.ceil(trials * probability) + 1)
    log_ratios = np.log((trials - k + 1) / k) + math.log(
        probability / (1 - probability)
    )
    log_pmf = trials * math.log1p(-probability) + np.append(0, np.cumsum(log_ratios))
    return np.exp(np.logaddexp.accumulate(log_pmf))


def max_allowed_rejections(
    sample_size: int, num_rules: int, max_rate: float, alpha: float
) -> int:
    """Return how many sampled good documents each rule may reject, or -1 if the sample is too small.

    With confidence 1 - ``alpha``, the combined false rejection rate is then at most ``max_rate``.
    """
    num_blocks = int((binomial_cdf(sample_size, max_rate) <= alpha).sum())
    return num_blocks // num_rules - 1


def min_sample_size(num_rules: int, max_rate: float, alpha: float) -> int:
    """Return the minimum number of good documents needed to certify any threshold."""

    def is_sufficient(sample_size: int) -> bool:
        return max_allowed_rejections(sample_size, num_rules, max_rate, alpha) >= 0

    upper_bound = 1
    while not is_sufficient(upper_bound):
        upper_bound *= 2
    return bisect_left(range(upper_bound + 1), True, key=is_sufficient)
