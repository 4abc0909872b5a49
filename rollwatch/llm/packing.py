"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its pieces'
squared lengths when documents do not attend to each other. Pieces are placed longest first. Among the
sequences that satisfy all three limits, each piece is assigned to the one with the smallest weighted sum
of residual capacities (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011).
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
)

from rollwatch.llm.batches import slice_batches
from rollwatch.llm.subwords import BytePairEncoder
from rollwatch.staging import stage_as_table

END_ID = 2

# Pieces shorter than a sequence are hashed into pools of about this size, each packed by one task.
# Every pool has the corpus's length distribution, so the result is nearly as good as packing globally.
POOL_PIECES = 24_000

_PIECES_PER_BATCH = 2_000
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, lot long"


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits, and the weight applied to each residual after normalising it by its limit.

    ``attention`` is a fraction of the cost of a single full-length piece. A piece that exceeds this
    limit by itself is placed in its own sequence.
    """

    tokens: int = 1024
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("Every capacity must be positive.")


def cut_into_pieces(
    docs: DataFrame, max_tokens: int = 1024, tokenizer: str | None = None
) -> DataFrame:
    """Tokenise each ``text``, append ``END_ID``, and split it into pieces of at most ``max_tokens``.

    When a document is split, its first piece holds the remainder and the rest are full length. Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian uint32) and ``lot``, a hash that
    assigns the piece to a pool. Null or empty text produces only ``END_ID``. Every row is processed,
    including those with a null or duplicate ``doc_id``. Other columns are ignored.
    """
    split_fn = partial(
        _tokenise_and_split,
        vocabulary=BytePairEncoder(tokenizer),
        max_tokens=max_tokens,
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        split_fn, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: Capacity = Capacity(), pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``; each sequence is contiguous from offset 0.

    All columns except ``lot`` are preserved, so drop ``ids`` first if only the layout is needed. Pieces
    of equal length are ordered by ``doc_id``, and ties between sequences go to the one opened first.
    Full-length pieces skip the shuffle.
    """
    default_placement = {
        "sequence_id": 2 * monotonically_increasing_id(),
        "offset": lit(0).cast("long"),
    }
    pieces = stage_as_table(
        pieces.drop(*default_placement).withColumns(default_placement)
    )
    is_full = col("length") >= capacity.tokens
    full_df = pieces.filter(is_full).drop("lot")
    partial_df = pieces.filter(~is_full).drop(*default_placement)
    num_pools = max(1, math.ceil(partial_df.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_indices, offsets = best_fit(pool["length"].to_numpy(), capacity)
        sequence_ids = 2 * (sequence_indices * num_pools + pool["lot"][0].as_py()) + 1
        packed = (
            pool.drop("lot")
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets])
        )
        return pa.Table.from_batches(packed.to_batches(_PIECES_PER_BATCH))

    grouped_by_pool = partial_df.withColumn("lot", pmod("lot", lit(num_pools))).groupBy(
        "lot"
    )
    return full_df.union(grouped_by_pool.applyInArrow(pack_pool, full_df.schema))


def training_sequences(
    docs: DataFrame, capacity: Capacity = Capacity(), tokenizer: str | None = None
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    packed_df = pack_pieces(cut_into_pieces(docs, capacity.tokens, tokenizer), capacity)
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence index and offset."""
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2],
        float,
    )
    weights = np.array(capacity.weights) / limits
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1)
    residual = np.tile(limits, (len(lengths), 1))
    tokens_left = np.full(len(lengths), capacity.tokens, np.int32)
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)

    num_sequences = 0
    for piece_idx, length in enumerate(lengths.tolist()):
        candidates = np.flatnonzero(tokens_left[:num_sequences] >= length)
        if len(candidates):
            available = residual.take(candidates, axis=0)
            slack = np.where(
                (available[:, 1] >= 1) & (available[:, 2] >= length**2),
                available @ weights,
                np.inf,
            )
        best_idx = (
            candidates[slack.argmin()]
            if len(candidates) and slack.min() < np.inf
            else num_sequences
        )
        num_sequences = max(num_sequences, best_idx + 1)
        sequence_indices[piece_idx], offsets[piece_idx] = (
            best_idx,
            capacity.tokens - tokens_left[best_idx],
        )
        residual[best_idx] -= demands[piece_idx]
        tokens_left[best_idx] -= length
    return sequence_indices, offsets


def _tokenise_and_split(
    batches: Iterable[pa.RecordBatch], vocabulary: BytePairEncoder, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    column_types = [
        pa.int64(),
        pa.int32(),
        pa.int64(),
        pa.int64(),
        pa.binary(),
        pa.int64(),
    ]
    partition_id = TaskContext.get().partitionId()
    for batch_idx, batch in enumerate(slice_batches(batches, "text")):
        rows, id_counts = [], Counter()
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = np.array([*vocabulary.encode(text or ""), END_ID], "<u4")
            # Salt duplicate doc_ids so that they spread across pools instead of skewing one.
            salt = (
                (partition_id, batch_idx, id_counts[doc_id])
                if id_counts[doc_id]
                else ()
            )
            id_counts[doc_id] += 1
            bounds = [
                0,
                *range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens),
            ]
            for piece_idx, (start, stop) in enumerate(pairwise(bounds)):
                pool_hash = zlib.crc32(repr((doc_id, piece_idx, salt)).encode())
                rows.append(
                    (
                        doc_id,
                        piece_idx,
                        start,
                        stop - start,
                        ids[start:stop].tobytes(),
                        pool_hash,
                    )
                )
        columns = [
            pa.array(column, dtype) for column, dtype in zip(zip(*rows), column_types)
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "piece", "start", "length", "ids", "lot"]
        )
