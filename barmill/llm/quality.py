"""Quality rules with thresholds calibrated on labelled documents to bound false rejections."""

from __future__ import annotations

import itertools
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrow_udf,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    size,
    when,
)

from barmill.llm.documents import (
    doc_id,
    filter_in_parallel,
    iter_text_chunks,
    text_bytes,
)
from barmill.llm.risk import max_allowed_rejections, min_sample_size
from barmill.operators.joins import MAX_BROADCAST_ROWS
from barmill.operators.partitioning import spread
from barmill.storage import Scratch

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Each rule limits one count as an integer percentage of another.
# A rule set to OFF rejects nothing.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "echoes": ("n_echoes", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "punctuation": ("n_punctuation", "word_chars"),
    "digits": ("n_digits", "word_chars"),
}
OFF = 100
MAX_STRATA = 256

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


class TextStats(NamedTuple):
    """Text statistics used by the quality rules.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts
    lines equal to an earlier line, and ``n_echoes`` counts words equal to the previous word.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once. The last three
    fields count ASCII characters only.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_echoes: int
    n_capitals: int
    n_punctuation: int
    n_digits: int


def compute_text_stats(text: bytes) -> TextStats:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    word_ids = _assign_word_ids(text)
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return TextStats(
        n_words=len(word_ids),
        word_chars=len(text) - count_bytes(_NON_WORD_BYTES),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(word_ids),
        n_lines=len(lines),
        n_echoes=int(np.count_nonzero(word_ids[1:] == word_ids[:-1])),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_punctuation=count_bytes(string.punctuation.encode()),
        n_digits=count_bytes(string.digits.encode()),
    )


@dataclass(frozen=True)
class QualityThresholds:
    """Calibrated rule thresholds. Stratum 0 pools all values of ``column`` not in ``strata``.

    Per stratum, ``good`` is the number of documents labelled good, ``allowed`` is how many of them
    a rule may reject during calibration, and ``percents`` holds each rule's threshold.
    """

    column: str
    strata: Sequence[str]
    good: Sequence[int]
    allowed: Sequence[int]
    percents: Mapping[str, Sequence[int]]

    def broken_rules(self, stats: Column, stratum: Column) -> Column:
        stratum_index = _stratum_index(self.strata, stratum)
        violations = [
            when(
                _rule_percentage(stats, rule) > lit(list(percents))[stratum_index], rule
            )
            for rule, percents in self.percents.items()
        ]
        return array_compact(array(*violations).cast("array<string>"))

    def keeps(self, stats: Column, stratum: Column) -> Column:
        return ~_fails_base_rules(stats) & (
            size(self.broken_rules(stats, stratum)) == 0
        )


def calibrate_thresholds(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rejection_cost: float = 10.0,
) -> QualityThresholds:
    """Fit per-stratum thresholds on all documents with a ``quality`` of 0 or 1 in ``labels``.

    With probability ``confidence``, the combined rules reject at most ``max_false_rejection`` of
    the good documents that pass the base rules, in all strata simultaneously. The bound in
    :mod:`barmill.llm.risk` covers all rules and thresholds, with a Bonferroni correction across
    strata.

    Within that bound, each rule in turn greedily selects the threshold that best removes the
    remaining bad documents, where one false rejection costs as much as keeping ``rejection_cost``
    bad documents. Ties resolve to the middle threshold, and a rule with no gain stays disabled.

    The null stratum and strata with too few labels are pooled, and the bound holds for the pool as
    a whole. If the pool also has too few labels, or none, only the base rules apply to it. Labels
    with a null value or id are ignored, and a document with conflicting labels counts as good.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection must lie in (0, 1), and confidence in [0.5, 1)"
        )
    with Scratch(docs.sparkSession) as scratch:
        holdout = scratch.save(_build_holdout(docs, labels, stratum, scratch))
        strata, good_counts = _choose_strata(
            holdout, max_false_rejection, 1 - confidence
        )
        failure_probability = (1 - confidence) / len(good_counts)
        rejection_limits = [
            max_allowed_rejections(
                count, len(RULES), max_false_rejection, failure_probability
            )
            for count in good_counts
        ]
        thresholds = QualityThresholds(
            stratum, strata, good_counts, rejection_limits, {}
        )
        for rule in RULES:
            percents = [
                _select_best_threshold(*histograms, limit, rejection_cost)
                for histograms, limit in zip(
                    _compute_histograms(holdout, thresholds, rule), rejection_limits
                )
            ]
            thresholds = replace(
                thresholds, percents={**thresholds.percents, rule: percents}
            )
    return thresholds


def evaluate_quality(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Evaluate the quality rules for each row.

    Returns ``doc_id``, the :class:`TextStats` fields, ``base_failed``, ``broken_rules`` and
    ``kept``. A text fails the base rules if it has fewer than 20 words (including null or empty
    text) or more than 30 percent of its words are repeated. Each text is evaluated in full and
    independently, regardless of its id.
    """
    texts = spread(
        docs.select(doc_id(), "text", col(thresholds.column).alias("stratum"))
    )
    stats, stratum = col("counts"), col("stratum")
    return texts.withColumn("counts", _text_stats_column()).select(
        "doc_id",
        "counts.*",
        _fails_base_rules(stats).alias("base_failed"),
        thresholds.broken_rules(stats, stratum).alias("broken_rules"),
        thresholds.keeps(stats, stratum).alias("kept"),
    )


def filter_by_quality(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    return filter_in_parallel(
        docs, thresholds.keeps(_text_stats_column(), col(thresholds.column))
    )


def _assign_word_ids(text: bytes) -> np.ndarray:
    """Map each word to the index of its first occurrence."""
    words = itertools.chain.from_iterable(map(bytes.split, iter_text_chunks(text)))
    return np.fromiter(map({}.setdefault, words, itertools.count()), np.int64)


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by repeated 8-grams, using prefix doubling to assign n-gram ids."""
    ngram_ids, width = word_ids, 1
    while width < REPEAT_WINDOW:
        pair_keys = ngram_ids[:-width] * len(word_ids) + ngram_ids[width:]
        ngram_ids = np.unique(pair_keys, return_inverse=True)[1]
        width = 2 * width
    starts = np.flatnonzero((np.bincount(ngram_ids) > 1)[ngram_ids])
    return int(np.minimum(np.diff(starts, append=len(word_ids)), REPEAT_WINDOW).sum())


def _text_stats_column() -> Column:
    arrow_type = pa.struct(dict.fromkeys(TextStats._fields, pa.int64()))

    @arrow_udf(", ".join(f"{name} long" for name in TextStats._fields))
    def text_stats_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [tuple(compute_text_stats(text.as_py())) for text in texts], arrow_type
        )

    return text_stats_udf(text_bytes())


def _fails_base_rules(stats: Column) -> Column:
    n_words = stats["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _rule_percentage(stats: Column, rule: str) -> Column:
    numerator, denominator = (stats[name] for name in RULES[rule])
    return least(ceil(100 * numerator / greatest(denominator, lit(1))), lit(OFF))


def _stratum_index(strata: Sequence[str], stratum: Column) -> Column:
    position = array_position(
        lit(list(strata)).cast("array<string>"), stratum.cast("string")
    )
    return coalesce(position, lit(0)).cast("int")


def _build_holdout(
    docs: DataFrame, labels: DataFrame, stratum: str, scratch: Scratch
) -> DataFrame:
    """Return deduplicated stats of labelled documents; ``is_good`` is null if a base rule fails."""
    doc_labels = scratch.save(
        labels.select(doc_id(), (col("quality").cast("int") > 0).alias("is_good"))
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or("is_good").alias("is_good"))
    )
    texts = spread(
        docs.select(doc_id(), "text", col(stratum).cast("string").alias("stratum"))
    )
    if doc_labels.count() <= MAX_BROADCAST_ROWS:
        texts = texts.join(broadcast(doc_labels), "doc_id", "left_semi")
    return (
        texts.select("doc_id", "stratum", _text_stats_column().alias("counts"))
        .join(doc_labels, "doc_id")
        .distinct()
        .withColumn("is_good", when(~_fails_base_rules(col("counts")), col("is_good")))
    )


def _choose_strata(
    holdout: DataFrame, max_rate: float, failure_probability: float
) -> tuple[list[str], list[int]]:
    """Return the strata with enough labels to calibrate separately, and good document counts.

    The first count is for the pooled stratum.
    """
    good_docs = holdout.filter("is_good")
    sizes = good_docs.filter(col("stratum").isNotNull()).groupBy("stratum").count()
    selected_counts = {}
    for name, count in sizes.orderBy(desc("count"), "stratum").take(MAX_STRATA):
        if count >= min_sample_size(
            len(RULES), max_rate, failure_probability / (len(selected_counts) + 2)
        ):
            selected_counts[name] = count
    return list(selected_counts), [
        good_docs.count() - sum(selected_counts.values()),
        *selected_counts.values(),
    ]


def _compute_histograms(
    holdout: DataFrame, thresholds: QualityThresholds, rule: str
) -> np.ndarray:
    """Count good documents, and bad ones that pass earlier rules, by stratum and percentage."""
    stats, stratum = col("counts"), col("stratum")
    bin_counts = holdout.groupBy(
        _stratum_index(thresholds.strata, stratum), _rule_percentage(stats, rule)
    ).agg(
        count_if("is_good"),
        count_if(~col("is_good") & thresholds.keeps(stats, stratum)),
    )
    histograms = np.zeros((len(thresholds.good), 2, OFF + 1), np.int64)
    for stratum_index, percent, n_good, n_bad in bin_counts.collect():
        histograms[stratum_index, :, percent] = n_good, n_bad
    return histograms


def _select_best_threshold(
    good_hist: np.ndarray,
    bad_hist: np.ndarray,
    rejection_limit: int,
    rejection_cost: float,
) -> int:
    good_rejected = good_hist.sum() - good_hist.cumsum()
    bad_rejected = bad_hist.sum() - bad_hist.cumsum()
    gains = np.where(
        good_rejected <= rejection_limit,
        bad_rejected - rejection_cost * good_rejected,
        0,
    )
    if gains.max() <= 0:
        return OFF
    best_thresholds = np.flatnonzero(gains == gains.max())
    return int(best_thresholds[len(best_thresholds) // 2])
