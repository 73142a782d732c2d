"""Exact substring deduplication using a distributed suffix array.

Suffixes are range-partitioned by prefix, using boundaries that Spark samples. Each bucket is sorted
with multikey quicksort, then adjacent suffixes are compared, including across bucket boundaries.

Shuffling a suffix for every byte would multiply the corpus size by the minimum match length. Two
optimizations avoid that without losing matches. Only suffixes at :mod:`~barmill.llm.anchors` are
sorted, each with its preceding bytes, and suffixes with a unique prefix hash are pruned before the
shuffle. Hashes only rule matches out; every match is verified on the actual bytes.

Repeated word sequences are found by the same search, after replacing each word with a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    length,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_digest

from barmill.llm.anchors import (
    NGRAM_SIZE,
    SEGMENTS_SCHEMA,
    get_initial_anchor_range,
    extract_segments,
)
from barmill.llm.batches import Batches, flatten_bytes, slice_by_cost, split_batches
from barmill.llm.documents import (
    document_key,
    to_keyed_rows,
    iter_text_chunks,
    text_bytes,
)
from barmill.llm.suffix_buckets import (
    BUCKET_RESULTS_SCHEMA,
    SUFFIXES_SCHEMA,
    get_next_anchor_range,
    search_bucket,
)
from barmill.operators.evaluation import add_pushdown_barrier
from barmill.operators.joins import join_lookup
from barmill.operators.partitioning import spread
from barmill.storage import Scratch

_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_WORD_HASH_BYTES = 8
_IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    rows_per_bucket: int = 40_000,
    words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Returns each row's ``doc_id``, ``n_bytes``, the removed ``spans`` as maximal (start, stop) UTF-8
    byte ranges, and the remaining bytes as ``kept``. All occurrences are removed, including those
    that overlap or are in the same document. Matches never cross document boundaries. Null text is
    treated as empty. Duplicate rows match each other, and ids may be null or non-unique.

    If ``words`` is set, ``passages`` holds the maximal spans of repeated sequences of that many
    words, regardless of byte length. These are only reported and do not affect ``kept``.

    Each task sorts about ``rows_per_bucket`` suffixes, using ``10 * min_length`` bytes per suffix.
    """

    @arrow_udf(f"spans {_SPANS_TYPE}, kept binary, passages {_SPANS_TYPE}")
    def remove_spans(
        texts: pa.Array, byte_spans: pa.Array, word_runs: pa.Array
    ) -> pa.Array:
        spans = [_merge_spans(_spans_to_array(doc_spans)) for doc_spans in byte_spans]
        cleaned_texts = [
            b"".join(_get_text_between_spans(text.as_py(), doc_spans))
            for text, doc_spans in zip(texts, spans)
        ]
        passages = [
            _merge_spans(
                _word_runs_to_byte_spans(text.as_py(), _spans_to_array(doc_runs))
            )
            for text, doc_runs in zip(texts, word_runs)
        ]
        columns = [
            pa.array(spans, _SPANS_ARROW_TYPE),
            pa.array(cleaned_texts, pa.binary()),
            pa.array(passages, _SPANS_ARROW_TYPE),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "kept", "passages"])

    texts = spread(docs.select(document_key(), text_bytes()))
    result = (
        _with_repeats(texts, texts, min_length, rows_per_bucket, words)
        .withColumn("cut", remove_spans("text", "found", "runs"))
        .select("key.doc_id", length("text").cast("long").alias("n_bytes"), "cut.*")
    )
    return result.drop("passages") if words is None else result


def strip_repeated_text(
    docs: DataFrame,
    min_length: int = 400,
    rows_per_bucket: int = 40_000,
    words: int | None = None,
) -> DataFrame:
    """Return the input rows with the spans found by :func:`remove_repeats` removed from ``text``.

    If ``words`` is set, repeated sequences of that many words are also removed, regardless of byte
    length or the whitespace between words. Both rules are evaluated on the original text.

    A multi-byte character is removed entirely if any of its bytes is. A row is dropped if removing
    its spans leaves only whitespace. Rows with no spans, such as null texts, are unchanged.
    """

    @arrow_udf("string")
    def strip_spans(
        texts: pa.Array, byte_spans: pa.Array, word_runs: pa.Array
    ) -> pa.Array:
        cleaned_texts = []
        for value, doc_spans, doc_runs in zip(texts, byte_spans, word_runs):
            text = value.as_py() or b""
            spans = _merge_spans(
                np.hstack(
                    [
                        _spans_to_array(doc_spans),
                        _word_runs_to_byte_spans(text, _spans_to_array(doc_runs)),
                    ]
                )
            )
            cleaned_texts.append(
                "".join(
                    chunk.decode(errors="ignore")
                    for chunk in _get_text_between_spans(text, spans)
                )
            )
        return pa.array(
            [cleaned if cleaned.strip() else None for cleaned in cleaned_texts],
            pa.string(),
        )

    texts = spread(docs.select(document_key(), text_bytes()))
    df = _with_repeats(
        spread(to_keyed_rows(docs)), texts, min_length, rows_per_bucket, words
    )
    has_repeats = col("found").isNotNull() | col("runs").isNotNull()
    text = col("row.text").cast("string")
    df = df.withColumn(
        "rest", strip_spans(when(has_repeats, text.cast("binary")), "found", "runs")
    )
    return (
        add_pushdown_barrier(df, "rest")
        .filter(~has_repeats | col("rest").isNotNull())
        .select(col("row").withField("text", coalesce("rest", text)).alias("row"))
        .select("row.*")
    )


def _with_repeats(
    df: DataFrame,
    texts: DataFrame,
    min_length: int,
    rows_per_bucket: int,
    words: int | None,
) -> DataFrame:
    """Join repeated byte spans (``found``) and word ranges (``runs``) on ``key``; null if none."""
    df = df.join(
        _find_repeated_spans(texts, min_length, rows_per_bucket), "key", "left"
    )
    if words is None:
        return df.withColumn("runs", lit(None).cast(_SPANS_TYPE))
    return df.join(
        _find_repeated_word_runs(texts, words, rows_per_bucket), "key", "left"
    )


def _find_repeated_word_runs(
    texts: DataFrame, words: int, rows_per_bucket: int
) -> DataFrame:
    """Return the repeated ``runs`` of at least ``words`` words per ``key``, as word offsets."""
    if words < 1:
        raise ValueError("words must be at least 1")

    def to_word_range(span: Column) -> Column:
        start = ceil(span.start / _WORD_HASH_BYTES)
        stop = floor(span.stop / _WORD_HASH_BYTES)
        return struct(start.alias("start"), stop.alias("stop"))

    word_runs = F.filter(
        transform("found", to_word_range), lambda run: run.stop - run.start >= words
    )
    spans = _find_repeated_spans(
        texts, words * _WORD_HASH_BYTES, rows_per_bucket, spell=_hash_words_in_batches
    )
    return spans.select("key", word_runs.alias("runs")).filter(size("runs") > 0)


def _find_repeated_spans(
    texts: DataFrame,
    min_length: int,
    rows_per_bucket: int,
    spell: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Return the possibly overlapping repeated spans (``found``) for each ``key`` that has any.

    ``spell`` preprocesses the text batches. It is fused into the steps that read them, because a
    separate step would need a second Python worker per task.
    """

    def to_segments(batches: Batches) -> Batches:
        return extract_segments(min_length, anchor_range, spell(batches))

    def to_suffixes(batches: Batches) -> Batches:
        return _extract_suffixes(spell(batches))

    if min_length < NGRAM_SIZE:
        raise ValueError(f"length must be at least {NGRAM_SIZE}")
    anchor_range = get_initial_anchor_range(min_length)
    with Scratch(texts.sparkSession) as scratch:
        segments = scratch.save(texts.mapInArrow(to_segments, SEGMENTS_SCHEMA))
        hashed_segments = segments.filter(col("head_hash").isNotNull())
        duplicate_hashes = (
            hashed_segments.groupBy("head_hash").count().filter(col("count") > 1)
        )
        candidates = scratch.save(
            hashed_segments.join(duplicate_hashes, "head_hash", "left_semi")
            .groupBy("key")
            .agg(collect_set(struct("start", "stop", "lead")).alias("stretches"))
        )
        num_suffixes = candidates.agg(F.sum(size("stretches"))).first()[0]
        suffixes = texts.join(candidates, "key").mapInArrow(
            to_suffixes, SUFFIXES_SCHEMA
        )
        match_dfs = [
            segments.filter(col("head_hash").isNull()),
            *_sort_and_compare(
                suffixes,
                num_suffixes,
                min_length,
                anchor_range,
                rows_per_bucket,
                scratch,
            ),
        ]
        spans = reduce(
            DataFrame.union, (df.select("key", "start", "stop") for df in match_dfs)
        )
        distinct_spans = collect_set(struct("start", "stop")).alias("found")
        return Scratch(texts.sparkSession).save(
            spans.groupBy("key").agg(distinct_spans)
        )


def _sort_and_compare(
    suffixes: DataFrame,
    num_suffixes: int,
    min_length: int,
    anchor_range: int,
    rows_per_bucket: int,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield the spans of all repeated windows, both within buckets and across bucket boundaries.

    To avoid skew, suffixes with equal prefixes are ordered by a hash of their position, so a passage
    shared by a third of the corpus fills many buckets instead of one. Windows at a bucket boundary
    get a longer prefix and are re-sorted only if another bucket has that prefix too. This prunes
    most windows that extend from a common passage into unique text. Once the prefix covers the
    whole window, each bucket emits it at most once, and duplicates are simply counted.
    """

    def get_prefix(anchor_range: int) -> Column:
        return substring("bytes", col("lead") + 1, min_length - anchor_range + 1)

    parallelism = suffixes.sparkSession.sparkContext.defaultParallelism
    while num_suffixes:
        num_buckets = max(
            math.ceil(num_suffixes / rows_per_bucket),
            min(parallelism, 16 * num_suffixes // rows_per_bucket),
        )
        partitioned = suffixes.repartitionByRange(
            num_buckets, get_prefix(anchor_range), xxhash64("key", "start")
        )
        bucket_results = scratch.save(
            partitioned.mapInArrow(
                partial(search_bucket, min_length, anchor_range), BUCKET_RESULTS_SCHEMA
            )
        )
        yield bucket_results.filter(col("bucket").isNull())

        boundary_rows, anchor_range = bucket_results.filter(
            col("bucket").isNotNull()
        ), get_next_anchor_range(anchor_range)
        boundary_rows = boundary_rows.withColumn(
            "head", xxhash64(get_prefix(anchor_range))
        )
        cross_bucket_prefixes = scratch.save(
            boundary_rows.groupBy("head")
            .agg(
                count("*").alias("rows"),
                (F.min("bucket") < F.max("bucket")).alias("crosses"),
            )
            .filter("crosses")
        )
        suffixes = join_lookup(
            boundary_rows,
            cross_bucket_prefixes,
            ["head"],
            "left_semi",
            salt_by=["bucket"],
        )
        if anchor_range == 1:
            occurrence_count = count("*").over(Window.partitionBy("bytes"))
            yield suffixes.withColumn("copies", occurrence_count).filter(
                col("copies") > 1
            )
            return
        suffixes = suffixes.drop("head", "bucket")
        num_suffixes = cross_bucket_prefixes.agg(F.sum("rows")).first()[0]


def _extract_suffixes(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        row_indices = batch["stretches"].value_parent_indices().to_numpy()
        starts, stops, lead_lengths = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        for chunk in slice_by_cost(stops - starts, 8 << 20):
            text_offsets, view = offsets[row_indices[chunk]], memoryview(data)
            byte_ranges = zip(
                (text_offsets + starts[chunk]).tolist(),
                (text_offsets + stops[chunk]).tolist(),
            )
            content = pa.array(
                [bytes(view[start:stop]) for start, stop in byte_ranges], pa.binary()
            )
            columns = [
                batch["key"].take(row_indices[chunk]),
                starts[chunk],
                stops[chunk],
                lead_lengths[chunk],
            ]
            yield pa.record_batch(
                [*columns, content], ["key", "start", "stop", "lead", "bytes"]
            )


def _spans_to_array(spans: pa.ListScalar) -> np.ndarray:
    """Convert an Arrow list of spans to a (2, n) array of starts and stops."""
    if not spans.is_valid:
        return np.empty((2, 0), int)
    return np.array([field.to_numpy() for field in spans.values.flatten()])


def _merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    if not spans.size:
        return []
    starts, stops = np.sort(spans)
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(), stops[np.append(gaps, -1)].tolist()
        )
    )


def _hash_words_in_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", 4 << 20):
        hashed_texts = pa.array(
            [_hash_words(text.as_py()) for text in batch["text"]], pa.binary()
        )
        yield batch.set_column(
            batch.schema.get_field_index("text"), "text", hashed_texts
        )


def _hash_words(text: bytes) -> bytes:
    return b"".join(
        b"".join(map(xxh3_64_digest, chunk.split())) for chunk in iter_text_chunks(text)
    )


def _word_runs_to_byte_spans(text: bytes, word_runs: np.ndarray) -> np.ndarray:
    """Convert word ranges to byte spans, from the start of the first word to the end of the last."""
    if not word_runs.size:
        return word_runs
    in_word = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return np.array(
        [word_boundaries[2 * word_runs[0]], word_boundaries[2 * word_runs[1] - 1]]
    )


def _get_text_between_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]
