"""Licence notice detection with a trained paragraph classifier, using only built-in functions.

A multinomial logistic regression over binary unigram and bigram features gives each paragraph a
probability for every licence family and for ``unknown``. A family is reported only if the paragraph
also contains most of the bigrams of one of its templates.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    element_at,
    exists,
    exp,
    explode,
    explode_outer,
    from_json,
    greatest,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from barmill.llm.documents import doc_id, text_or_empty
from barmill.llm.license_notices import HARD_NEGATIVES, STOP_WORDS, TEMPLATES
from barmill.operators.evaluation import add_pushdown_barrier
from barmill.operators.partitioning import spread
from barmill.storage import Scratch

UNKNOWN = "unknown"
# A line break after a sentence, or after a line that is blank or too short to have been wrapped.
PARAGRAPH_END = r"\n(?:(?<=[.!?][ \r]{0,2}\n)|(?<![^\n]{10}\n))"

# Data augmentation: variants per template, and the word dropout rate for all but the first variant.
_FORMS, _DROPPED_PERCENT = 24, 12
_TEMPERATURES = [0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0]
_UNKNOWN_SHIFTS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier.

    ``classes`` starts with ``unknown``; the intercepts and each n-gram's weights follow its order.
    ``templates`` maps each family to the bigrams of each of its templates.
    """

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def with_logits(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``logits`` to each distinct row and drop its out-of-vocabulary ``ngrams``."""
        weight_map = _json_literal(self.weights, "map<string, array<double>>")
        weights = (
            _single_row_df(paragraphs.sparkSession)
            .select(explode(weight_map))
            .toDF("ngram", "weight")
        )
        matched_weight = when(col("weight").isNotNull(), struct("ngram", "weight"))
        group_keys = [name for name in paragraphs.columns if name != "ngrams"]
        logits = aggregate(
            col("known.weight"),
            _json_literal(self.intercepts, "array<double>"),
            lambda acc, weight: zip_with(acc, weight, lambda a, b: a + b),
        )
        return (
            paragraphs.select(*group_keys, explode_outer("ngrams").alias("ngram"))
            .join(broadcast(weights), "ngram", "left")
            .groupBy(*group_keys)
            .agg(sort_array(collect_set(matched_weight)).alias("known"))
            .select(
                *group_keys, col("known.ngram").alias("ngrams"), logits.alias("logits")
            )
        )


def fit_licenses(
    spark: SparkSession,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    examples: DataFrame | None = None,
    max_examples: int = 100_000,
    max_ngrams: int = 10_000,
) -> LicenseModel:
    """Train on the templates, hard negatives, and up to ``max_examples`` rows of ``examples``.

    ``examples`` has ``text`` and ``family`` columns; a family that is null or has no template is
    treated as unknown. ``max_ngrams`` limits the size of the model, which is broadcast. A quarter
    of the rows is held out to calibrate the temperature and unknown-class shift by log loss.
    """
    classes = [UNKNOWN, *sorted(templates)]
    texts_by_family = _json_literal(
        {**templates, UNKNOWN: HARD_NEGATIVES}, "map<string, array<string>>"
    )
    notices = (
        _single_row_df(spark)
        .select(explode(texts_by_family).alias("family", "texts"))
        .select("family", explode("texts").alias("text"))
    )
    labelled = notices.withColumn("form", explode(sequence(lit(0), lit(_FORMS - 1))))
    if examples is not None:
        unique_examples = examples.select(
            "family", text_or_empty(), lit(0).alias("form")
        ).distinct()
        labelled = labelled.union(
            unique_examples.orderBy(xxhash64("text", "family")).limit(max_examples)
        )

    def should_keep_word(_: Column, index: Column) -> Column:
        hash_bucket = pmod(xxhash64("text", "form", index), 100)
        return (col("form") == 0) | (hash_bucket >= _DROPPED_PERCENT)

    label = greatest(array_position(lit(classes), col("family")) - 1, lit(0))
    bigrams = sort_array(collect_list(array_distinct(_bigrams(_words("text")))))
    template_bigrams = (
        notices.filter(col("family") != UNKNOWN).groupBy("family").agg(bigrams)
    )
    with Scratch(spark) as scratch:
        dataset = scratch.save(
            labelled.withColumn(
                "words", F.filter(_words("text"), should_keep_word)
            ).select(
                xxhash64("family", "text", "form").alias("example"),
                label.cast("int").alias("label"),
                _ngrams(col("words")).alias("ngrams"),
            )
        )
        is_held_out = pmod("example", 4) == 0
        intercepts, weights = _fit_logistic_regression(
            dataset.filter(~is_held_out), max_ngrams
        )
        model = LicenseModel(
            classes, intercepts, weights, dict(template_bigrams.collect())
        )
        return _calibrate(model, dataset.filter(is_held_out))


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    separator: str = PARAGRAPH_END,
    min_probability: float = 0.5,
    min_overlap: float = 0.6,
) -> DataFrame:
    """Split texts on ``separator`` and classify the paragraphs that share a bigram with a template.

    Other paragraphs are skipped because they cannot be confirmed. Each paragraph is scored whole,
    since a notice may wrap across lines, and also line by line, since it may list several notices.

    Returns ``doc_id``, the zero-based ``paragraph`` index, and each ``family`` predicted for the
    paragraph or one of its lines. The family's best candidate provides ``probability``, ``overlap``
    (the largest matched fraction of one of its templates' bigrams) and ``confirmed`` (whether both
    meet their thresholds). Ties resolve to ``unknown``, then to the first family alphabetically.
    Duplicate rows are counted once.
    """
    template_bigrams = sorted(
        {
            bigram
            for group in model.templates.values()
            for template in group
            for bigram in template
        }
    )
    first_words = sorted({bigram.split()[0] for bigram in template_bigrams})

    def filter_by_template_bigrams(texts: DataFrame) -> DataFrame:
        return (
            add_pushdown_barrier(texts.withColumn("words", _words("text")), "words")
            .filter(exists("words", lambda word: word.isin(first_words)))
            .filter(
                exists(
                    _bigrams(col("words")), lambda bigram: bigram.isin(template_bigrams)
                )
            )
        )

    paragraphs = spread(docs.select(doc_id(), "text")).select(
        "doc_id",
        posexplode(split(text_or_empty(), separator)).alias("paragraph", "text"),
    )
    paragraph_and_lines = array_union(array("text"), split("text", "\n"))
    segments = filter_by_template_bigrams(paragraphs).withColumn(
        "text", explode(paragraph_and_lines)
    )
    candidates = filter_by_template_bigrams(segments).select(
        "doc_id",
        "paragraph",
        xxhash64("words").alias("digest"),
        _ngrams(col("words")).alias("ngrams"),
    )
    probabilities = _probabilities(lit(model.temperature), lit(model.unknown_shift))
    best_class_index = array_position("chances", col("probability")).cast("int")
    templates = _json_literal(model.templates, "map<string, array<array<string>>>")
    overlaps = transform(
        templates[col("family")],
        lambda template: try_divide(
            size(array_intersect(template, "ngrams")), size(template)
        ),
    )
    is_confirmed = (col("probability") >= min_probability) & (
        col("overlap") >= min_overlap
    )
    return (
        model.with_logits(candidates)
        .withColumn("chances", probabilities)
        .withColumn("probability", array_max("chances"))
        .withColumn("family", element_at(lit(list(model.classes)), best_class_index))
        .withColumn("overlap", coalesce(array_max(overlaps), lit(0.0)))
        .withColumn("confirmed", is_confirmed & (col("family") != UNKNOWN))
        .groupBy("doc_id", "paragraph", "family")
        .agg(F.max(struct("confirmed", "probability", "overlap")).alias("best"))
        .select("doc_id", "paragraph", "family", "best.*")
    )


def scan_licenses(docs: DataFrame, model: LicenseModel, **options) -> DataFrame:
    """Return each row's confirmed licence ``families``, passing options to :func:`find_notices`.

    ``license`` and ``probability`` come from the most probable notice. If there is no notice, as
    with null or empty text, they are ``unknown`` and null. Texts are scanned in full. Rows with
    the same ``doc_id``, including null, are treated as parts of one document.
    """
    notices = add_pushdown_barrier(
        find_notices(docs, model, **options), "confirmed"
    ).filter("confirmed")
    doc_licenses = notices.groupBy(col("doc_id").alias("owner")).agg(
        F.max(struct("probability", "family")).alias("best"),
        sort_array(collect_set("family")).alias("families"),
        count("*").alias("n_notices"),
    )
    return (
        docs.select(doc_id())
        .join(doc_licenses, col("doc_id").eqNullSafe(col("owner")), "left")
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("license"),
            "best.probability",
            coalesce("families", array()).alias("families"),
            coalesce("n_notices", lit(0)).alias("n_notices"),
        )
    )


def _single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _words(text_col: str) -> Column:
    """Tokenize into lowercase words, dropping stop words and bare numbers (to ignore versions)."""
    normalized = F.replace(lower(text_col), lit("licence"), lit("license"))
    words = regexp_extract_all(normalized, lit(r"\p{L}[\p{L}0-9]*"), 0)
    return F.filter(words, lambda word: ~word.isin(STOP_WORDS))


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return array_compact(
        zip_with(words, next_words, lambda a, b: concat(a, lit(" "), b))
    )


def _ngrams(words: Column) -> Column:
    return array_union(words, _bigrams(words))


def _probabilities(temperature: Column, unknown_shift: Column) -> Column:
    """Return the softmax of the calibrated ``logits``."""

    def exponentiate_logit(logit: Column, index: Column) -> Column:
        shift = when(index == 0, unknown_shift).otherwise(0)
        return exp((logit - array_max("logits")) / temperature + shift)

    exp_logits = transform("logits", exponentiate_logit)
    return aggregate(
        exp_logits,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(exp_logits, lambda x: x / total),
    )


def _fit_logistic_regression(
    train_df: DataFrame, max_ngrams: int
) -> tuple[list[float], dict[str, list[float]]]:
    counts = train_df.select(explode("ngrams").alias("ngram")).groupBy("ngram").count()
    vocabulary = [
        row.ngram for row in counts.orderBy(desc("count"), "ngram").take(max_ngrams)
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=0.001, standardization=False, maxIter=25
    )
    model = regression.fit(vectorizer.transform(train_df))
    weights = model.coefficientMatrix.toArray().T.round(4).tolist()
    return model.interceptVector.toArray().round(4).tolist(), dict(
        zip(vocabulary, weights)
    )


def _calibrate(model: LicenseModel, holdout: DataFrame) -> LicenseModel:
    label_probability = _probabilities(col("temperature"), col("unknown_shift"))[
        col("label")
    ]
    best_params = (
        add_pushdown_barrier(model.with_logits(holdout), "logits")
        .withColumn("temperature", explode(lit(_TEMPERATURES)))
        .withColumn("unknown_shift", explode(lit(_UNKNOWN_SHIFTS)))
        .groupBy("temperature", "unknown_shift")
        .agg(avg(-log(label_probability + 1e-12)).alias("loss"))
        .orderBy("loss", "temperature", "unknown_shift")
        .first()
    )
    return replace(
        model,
        temperature=best_params.temperature,
        unknown_shift=best_params.unknown_shift,
    )
