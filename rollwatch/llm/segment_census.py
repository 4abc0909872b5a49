"""Compute the document frequency of each segment subset across the corpus.

The similarity join uses these counts as costs when allocating probes. They also prune most documents up
front: a document that can spend its whole probe budget on subsets unique to it cannot have a match.

There are about two signatures for every three words, too many to shuffle as individual rows, so they are
packed into compressed payloads of about five bytes per signature. Equal signatures are combined map-side,
so a shard receives a hot signature only once per input slice.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    floor,
    log2,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from rollwatch.llm.batches import slice_batches, to_utf8_bytes
from rollwatch.llm.segments import Similarity
from rollwatch.staging import stage_as_table

# Approximate amount of text covered by each input slice and each signature shard.
TEXT_BYTES = 6 << 20
MIN_SHARDS = 256

# Maximum number of posting list lengths sent to every task, longest first. Other lists are assumed short.
MAX_KNOWN_LISTS = 1_000_000

# The stats table holds four kinds of record, which use these columns:
#   set     doc_id, digest, amount: the document's shingle count
#   needs   doc_id, band, amount: number of shared subsets required for a match in that band
#   shares  doc_id, band, key, amount: number of shared subsets in posting lists whose lowest doc_id is `key`
#   list    key, amount: the posting list's length
_STATS_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "doc_id": pa.int64(),
        "band": pa.int8(),
        "key": pa.int64(),
        "amount": pa.int64(),
        "digest": pa.binary(),
    }
)
_SHUFFLE_SCHEMA = pa.schema(
    [*_STATS_SCHEMA, ("shard", pa.int64()), ("parcel", pa.binary())]
)
_ENTRY_DTYPE = np.dtype(
    [("key", "<u4"), ("doc_id", "<i8"), ("band", "i1"), ("copies", "<i4")]
)


class PostingListLengths(NamedTuple):
    """Lookup table for the lengths of the longest posting lists, sorted by key."""

    keys: np.ndarray
    lengths: np.ndarray
    shards: int

    def __call__(self, signatures: np.ndarray) -> np.ndarray:
        keys = _posting_list_keys(signatures, self.shards)
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.lengths[indices], 1)


class SubsetStats(NamedTuple):
    """Corpus-wide segment subset statistics.

    ``sets`` holds each row's ``doc_id``, ``size`` and 128-bit ``digest``. ``contested`` holds the candidate
    documents that may have a match, with their ``shared`` subset count and an ``anchor``: a similar
    document that is usually the same across a group of near duplicates.
    """

    sets: DataFrame
    contested: DataFrame
    list_lengths: PostingListLengths


def compute_subset_stats(docs: DataFrame, similarity: Similarity) -> SubsetStats:
    """Count the segment subsets of every ``text``."""
    shards = max(
        MIN_SHARDS,
        (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // TEXT_BYTES,
    )
    shuffle_df = docs.mapInArrow(
        partial(_emit_shuffle_records, similarity=similarity, shards=shards),
        from_arrow_schema(_SHUFFLE_SCHEMA),
    )
    stats_df = stage_as_table(
        shuffle_df.groupBy("shard").applyInArrow(
            _count_shard, from_arrow_schema(_STATS_SCHEMA)
        )
    )
    sets_df, lists_df = (
        stats_df.where(col("kind") == kind) for kind in ("set", "list")
    )
    return SubsetStats(
        sets_df.select("doc_id", col("amount").alias("size"), "digest"),
        _find_candidate_docs(stats_df),
        _longest(lists_df, shards),
    )


def _find_candidate_docs(stats_df: DataFrame) -> DataFrame:
    required_df, shared_df = (
        stats_df.where(col("kind") == kind) for kind in ("needs", "shares")
    )
    shared_df = shared_df.groupBy("doc_id", "band", "key").agg(
        F.sum("amount").alias("amount")
    )
    best_anchor = F.max(struct("amount", bitwise_not("key").alias("key"))).alias("vote")
    shared_df = shared_df.groupBy("doc_id", "band").agg(
        F.sum("amount").alias("shared"), best_anchor
    )
    required_df = required_df.groupBy("doc_id", "band").agg(
        F.min("amount").alias("needed")
    )
    bands_df = required_df.join(shared_df, ["doc_id", "band"], "left")
    candidates_df = stage_as_table(
        bands_df.where(zeroifnull("shared") >= col("needed"))
        .groupBy("doc_id")
        .agg(
            coalesce(bitwise_not(F.max("vote")["key"]), "doc_id").alias("anchor"),
            zeroifnull(F.max("shared")).alias("shared"),
        )
    )
    # An anchor may only be the first document in its slice; follow the chain to reach the corpus-wide first.
    next_anchor_df = candidates_df.select(
        col("doc_id").alias("anchor"), col("anchor").alias("onward")
    )
    for _ in range(2):
        candidates_df = candidates_df.join(next_anchor_df, "anchor", "left")
        candidates_df = candidates_df.select(
            "doc_id", coalesce("onward", "anchor").alias("anchor"), "shared"
        )
    return candidates_df


def _longest(lists_df: DataFrame, shards: int) -> PostingListLengths:
    length_bucket = floor(log2("amount"))
    num_lists, min_bucket = 0, 64
    for bucket, count in sorted(
        lists_df.groupBy(length_bucket).count().collect(), reverse=True
    ):
        if (num_lists := num_lists + count) > MAX_KNOWN_LISTS:
            break
        min_bucket = bucket
    table = (
        lists_df.where(length_bucket >= min_bucket)
        .select("key", "amount")
        .toArrow()
        .sort_by("key")
    )
    keys = np.append(table["key"].to_numpy(), np.iinfo(np.int64).max)
    return PostingListLengths(
        keys, np.append(table["amount"].to_numpy(), 1).astype(np.float32), shards
    )


def _emit_shuffle_records(
    batches: Iterable[pa.RecordBatch], similarity: Similarity, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each input slice's compressed shard payloads and the document stats computed map-side."""
    for batch in slice_batches(batches, "text", TEXT_BYTES):
        shingle_sets = [
            similarity.shingles(text) for text in to_utf8_bytes(batch["text"])
        ]
        digests = [xxh3_128_digest(shingles) for shingles in shingle_sets]
        stats = [
            _rows(
                kind="set",
                doc_id=batch["doc_id"],
                amount=[*map(len, shingle_sets)],
                digest=digests,
            )
        ]
        band_subsets = [
            (doc_id, band, *similarity.subsets(shingles, band))
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets)
            if doc_id is not None
            for band in similarity.bands(len(shingles))
        ]
        if band_subsets:
            doc_ids, bands, signatures, required_counts = zip(
                *sorted(band_subsets, key=lambda row: row[:2])
            )
            signature_counts = [*map(len, signatures)]
            keys = _posting_list_keys(np.concatenate(signatures), shards)
            entries = np.ones(len(keys), _ENTRY_DTYPE)
            entries["key"] = keys
            entries["doc_id"], entries["band"] = np.repeat(
                doc_ids, signature_counts
            ), np.repeat(bands, signature_counts)

            _, first_idx, list_idx, lengths = np.unique(
                keys, return_index=True, return_inverse=True, return_counts=True
            )
            entries["copies"][first_idx] = lengths
            is_first = first_idx[list_idx] == np.arange(len(keys))
            stats.append(
                _rows(kind="needs", doc_id=doc_ids, band=bands, amount=required_counts)
            )
            stats.append(
                _count_shared_subsets(
                    entries[~is_first],
                    entries["doc_id"][first_idx[list_idx[~is_first]]],
                )
            )
            yield from _build_shard_payloads(
                entries[is_first], keys[is_first] >> 32
            ).to_batches()

        local_stats = pa.concat_tables(stats)
        round_robin_shards = (
            np.arange(len(local_stats)) + int.from_bytes(digests[0][:6])
        ) % shards
        yield from local_stats.set_column(
            _SHUFFLE_SCHEMA.get_field_index("shard"), "shard", [round_robin_shards]
        ).to_batches()


def _count_shard(mail: pa.Table) -> pa.Table:
    stats = [mail.filter(pc.is_null(mail["parcel"]))]
    if payloads := mail["parcel"].drop_null().to_pylist():
        entries = np.concatenate([_decode_entries(payload) for payload in payloads])
        keys, list_idx = np.unique(entries["key"], return_inverse=True)
        lengths = np.bincount(list_idx, entries["copies"]).astype(np.int64)
        min_doc_ids = np.full(len(keys), np.iinfo(np.int64).max)
        is_shared = lengths[list_idx] > 1
        entries = entries[is_shared]
        list_idx = list_idx[is_shared]
        np.minimum.at(min_doc_ids, list_idx, entries["doc_id"])

        keys = keys[lengths > 1].astype(np.int64) | mail["shard"][0].as_py() << 32
        stats += [
            _count_shared_subsets(entries, min_doc_ids[list_idx]),
            _rows(kind="list", key=keys, amount=lengths[lengths > 1]),
        ]
    return pa.concat_tables(stats).select(_STATS_SCHEMA.names)


def _count_shared_subsets(entries: np.ndarray, min_doc_ids: np.ndarray) -> pa.Table:
    shared = pa.table(
        {
            "doc_id": entries["doc_id"].copy(),
            "band": entries["band"].copy(),
            "key": min_doc_ids,
        }
    )
    counts = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return _rows(
        kind="shares",
        amount=counts["count_all"],
        **{name: counts[name] for name in shared.column_names},
    )


def _build_shard_payloads(entries: np.ndarray, shard_ids: np.ndarray) -> pa.Table:
    order = np.argsort(shard_ids, kind="stable")
    unique_shards, starts = np.unique(shard_ids[order], return_index=True)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        compressor.compress(_encode_entries(chunk))
        for chunk in np.split(entries[order], starts[1:])
    ]
    return _rows(kind="parcel", shard=unique_shards, parcel=payloads)


def _encode_entries(entries: np.ndarray) -> bytes:
    """Delta-encode ``doc_id`` in place, then serialise the entries with byte-stream-split encoding."""
    entries["doc_id"] = np.diff(entries["doc_id"], prepend=0)
    return entries.view(np.uint8).reshape(len(entries), -1).T.tobytes()


def _decode_entries(payload: bytes) -> np.ndarray:
    byte_streams = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        _ENTRY_DTYPE.itemsize, -1
    )
    entries = byte_streams.T.copy().view(_ENTRY_DTYPE).ravel()
    entries["doc_id"] = entries["doc_id"].cumsum()
    return entries


def _posting_list_keys(signatures: np.ndarray, shards: int) -> np.ndarray:
    """Build keys from a shard id and the signature's low 32 bits. A collision only makes a subset look shared."""
    high = signatures >> np.uint64(32)
    low = signatures & np.uint64(0xFFFFFFFF)
    return (high % np.uint64(shards) << np.uint64(32) | low).view(np.int64)


def _rows(kind: str, **columns) -> pa.Table:
    num_rows = len(next(iter(columns.values())))
    columns["kind"] = pa.repeat(kind, num_rows)
    return pa.table(
        {
            field.name: columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _SHUFFLE_SCHEMA
        },
        _SHUFFLE_SCHEMA,
    )
