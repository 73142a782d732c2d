"""Pack documents into training windows that all have the same source mixture.

Each source has a queue of tokens, and each window is one round of deficit round-robin (Shreedhar
and Varghese, 1995) over the queues.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    concat,
    lit,
    nvl,
    rpad,
    sort_array,
    struct,
)

from barmill.llm.batches import (
    Batches,
    build_binary_array,
    sizes_to_offsets,
    byte_lengths,
    flatten_bytes,
    concat_ranges,
    split_batches,
)
from barmill.llm.documents import doc_id, text_bytes
from barmill.llm.tokens import ENCODING_BATCH_BYTES, load_tokenizer, broadcast_encoder
from barmill.llm.words import ID_BYTES
from barmill.operators.joins import join_lookup
from barmill.operators.partitioning import spread
from barmill.storage import Scratch

SHARE_BITS = 31

_QUEUED_SCHEMA = "doc_id long, source string, queue long, part int, ahead long, tokens long, ids binary"
_CHUNKS_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, packed_ids binary"
)


class DeficitRoundRobin:
    """A deficit round-robin schedule over queues of known sizes, with random access by window.

    On its turn, a queue is credited its share of the window's remaining capacity. It contributes
    as many whole tokens as its credit covers and carries the rest over as its deficit. Its total
    contribution to the first n windows is therefore the floor of its cumulative credit, so each
    task can independently compute the starting deficits for its windows.

    Queues are served in the order in which they are exhausted, and an exhausted queue's share is
    redistributed proportionally. Every window except the last is therefore full.
    """

    def __init__(
        self, sizes: Mapping[int, int], weights: Mapping[int, float], length: int
    ):
        self.length = length
        self.total = sum(sizes.values())
        order = sorted(
            sizes,
            key=lambda queue: (sizes[queue] / weights[queue], sizes[queue], queue),
        )
        # Each turn is (queue, size, fixed-point share, total tokens in later queues).
        self.turns = [
            (
                queue,
                sizes[queue],
                round(
                    weights[queue] / sum(weights[q] for q in order[i:]) * 2**SHARE_BITS
                ),
                sum(sizes[q] for q in order[i + 1 :]),
            )
            for i, queue in enumerate(order)
        ]

    def served(
        self, queues: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens in the first ``windows`` from each queue, and from its predecessors."""
        remaining = total_served = np.minimum(windows * self.length, self.total)
        queue_tokens = preceding_tokens = np.zeros_like(remaining)
        for queue, size, share, later_tokens in self.turns:
            # Multiply the high and low halves separately to avoid 64-bit overflow.
            high = remaining >> SHARE_BITS
            low = remaining & (2**SHARE_BITS - 1)
            allocated = np.clip(
                high * share + (low * share >> SHARE_BITS),
                remaining - later_tokens,
                size,
            )
            queue_tokens = np.where(queues == queue, allocated, queue_tokens)
            preceding_tokens = np.where(
                queues == queue, total_served - remaining, preceding_tokens
            )
            remaining = remaining - allocated
        return queue_tokens, preceding_tokens

    def window_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the window index for the token at each queue offset."""
        windows = np.zeros_like(offsets)
        for bit in reversed(range((self.total // self.length).bit_length())):
            candidates = windows + (1 << bit)
            windows = np.where(
                self.served(queues, candidates)[0] <= offsets, candidates, windows
            )
        return windows


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    length: int = 2048,
    weights: Mapping[str, float] | None = None,
    min_quantum: int = 16,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and chunk them into ``length``-token windows.

    Returns one row per chunk: ``doc_id``, ``source``, its ``start`` in the document, its
    ``length``, the document's ``doc_tokens``, its ``sequence_id``, its ``offset`` in that sequence,
    and its ``packed_ids``. Only the last window needs padding.

    ``weights`` sets the target token proportions per source, which hold until a source is
    exhausted. They default to the corpus proportions, which hold throughout. Sources share one
    queue if they are null, missing from ``weights`` or, by default, too rare to fill
    ``min_quantum`` tokens per window. Lower targets are raised to ``min_quantum`` tokens to avoid
    fragmenting documents into single-token chunks.

    Queues follow storage order, so a hot source stays distributed across its tasks. Every row is
    packed, including duplicates and rows with a null id; null or empty text yields only
    ``end_id``. Empty input produces no chunks.
    """
    if not 0 < min_quantum <= length or any(
        weight <= 0 for weight in (weights or {}).values()
    ):
        raise ValueError(
            "weights must be positive, and min_quantum between 1 and length"
        )
    min_share = min_quantum / length
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(
        doc_id(), col("source").cast("string").alias("source"), text_bytes()
    )
    sources = sorted(weights or _find_frequent_sources(texts, min_share))
    queued = scratch.save(_encode_and_enqueue(texts, sources, tokenizer_path, end_id))

    cumulative_window = Window.partitionBy("queue").orderBy("part")
    partition_offsets = scratch.save(
        queued.groupBy("queue", "part")
        .agg(F.sum("tokens").alias("size"))
        .withColumn("base", F.sum("size").over(cumulative_window) - col("size"))
    )
    sizes = dict(partition_offsets.groupBy("queue").sum("size").collect())
    queue_weights = (
        {i + 1: weights[source] for i, source in enumerate(sources)}
        if weights
        else sizes
    )
    min_weight = min_share * sum(queue_weights.values())
    schedule = DeficitRoundRobin(
        sizes,
        {queue: max(queue_weights.get(queue, 0), min_weight) for queue in sizes},
        length,
    )
    return (
        join_lookup(queued, partition_offsets, ["queue", "part"], salt_by=["part"])
        .withColumn("ahead", col("base") + col("ahead"))
        .mapInArrow(partial(_split_into_chunks, schedule), _CHUNKS_SCHEMA)
    )


def assemble_sequences(
    chunks: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per window: ``sequence_id``, ``piece_lengths`` and padded ``packed_ids``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "packed_ids")))
    ids = aggregate(col("pieces.packed_ids"), lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.length").alias("piece_lengths"),
            rpad(ids, ID_BYTES * length, padding).alias("packed_ids"),
        )
    )


def _find_frequent_sources(texts: DataFrame, min_share: float) -> list[str]:
    """Return sources with at least ``min_share`` of the documents (at most ``1 / min_share``)."""
    counts = texts.filter(col("source").isNotNull()).groupBy("source").count()
    return [
        row.source
        for row in counts.filter(col("count") >= min_share * texts.count()).collect()
    ]


def _encode_and_enqueue(
    texts: DataFrame, sources: list[str], tokenizer_path: str | os.PathLike, end_id: int
) -> DataFrame:
    """Encode each text and compute its token offset (``ahead``) within its queue and partition."""
    encoder = broadcast_encoder(texts.sparkSession, load_tokenizer(tokenizer_path))

    def encode(batches: Batches) -> Batches:
        queue_sizes = Counter()
        for batch in split_batches(batches, "text", ENCODING_BATCH_BYTES):
            ids = encoder().encode(batch["text"], end_id)
            queues = batch["queue"].to_numpy()
            token_counts = byte_lengths(ids) // ID_BYTES
            doc_offsets = np.zeros_like(token_counts)
            for queue in np.unique(queues):
                offsets = queue_sizes[queue] + sizes_to_offsets(
                    token_counts[queues == queue]
                )
                doc_offsets[queues == queue], queue_sizes[queue] = (
                    offsets[:-1],
                    offsets[-1],
                )
            partition_ids = np.full(
                len(batch), TaskContext.get().partitionId(), np.int32
            )
            passthrough = {name: batch[name] for name in ("doc_id", "source", "queue")}
            yield pa.record_batch(
                passthrough
                | dict(
                    part=partition_ids, ahead=doc_offsets, tokens=token_counts, ids=ids
                )
            )

    queue = array_position(lit(sources).cast("array<string>"), col("source"))
    return (
        spread(texts)
        .withColumn("queue", nvl(queue, lit(0)))
        .mapInArrow(encode, _QUEUED_SCHEMA)
    )


def _split_into_chunks(schedule: DeficitRoundRobin, batches: Batches) -> Batches:
    for batch in split_batches(batches, "ids", ENCODING_BATCH_BYTES):
        queues, doc_offsets, token_counts = (
            batch[name].to_numpy() for name in ("queue", "ahead", "tokens")
        )
        first_windows = schedule.window_of(queues, doc_offsets)
        window_counts = (
            schedule.window_of(queues, doc_offsets + token_counts - 1)
            - first_windows
            + 1
        )
        doc_indices = np.repeat(np.arange(len(batch)), window_counts)
        windows = concat_ranges(first_windows, window_counts)

        queue_start, preceding_start = schedule.served(queues[doc_indices], windows)
        queue_end, preceding_end = schedule.served(queues[doc_indices], windows + 1)
        chunk_start = np.maximum(queue_start, doc_offsets[doc_indices])
        lengths = (
            np.minimum(queue_end, (doc_offsets + token_counts)[doc_indices])
            - chunk_start
        )
        chunks = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "source": batch["source"].take(doc_indices),
            "start": chunk_start - doc_offsets[doc_indices],
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "sequence_id": windows,
            "offset": preceding_end - preceding_start + chunk_start - queue_start,
            "packed_ids": build_binary_array(
                flatten_bytes(batch["ids"])[0], ID_BYTES * sizes_to_offsets(lengths)
            ),
        }
        yield pa.record_batch(chunks).filter(lengths > 0)
