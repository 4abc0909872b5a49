"""Document scoring with a self-attention language model trained on the corpus itself.

Texts are tokenised once, and all later steps read the staged token ids. Training covers every token of
every training document in a few rounds of federated averaging: each task trains a copy of the model on its
own partition, and Spark averages the copies (McMahan et al., "Communication-Efficient Learning of Deep
Networks from Decentralized Data", 2017). The baseline is a word unigram model over the same documents.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    crc32,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from rollwatch.llm.attention import Architecture, AttentionModel, overlapping_windows
from rollwatch.llm.batches import list_array, slice_batches, with_computed_columns
from rollwatch.llm.subwords import BytePairEncoder
from rollwatch.staging import stage_as_table

# Additive smoothing constant for the baseline's word counts.
SMOOTHING = 0.1

# Words with at least this relative frequency in training (at most four million of them) are looked up
# in memory in each task. The rest go through a join, which therefore has no hot keys.
FREQUENT_SHARE = 1 / 4_000_000

# Cumulative fractions of the training documents after which the per-task models are averaged.
ROUND_END_FRACTIONS = (0.05, 0.2, 0.5, 1.0)

# Windows per batch, reduced when a task would otherwise take too few training steps.
BATCH_WINDOWS = 512
MIN_STEPS = 1_000

_AVERAGING_BLOCK_SIZE = 1 << 15


class _Encoding(NamedTuple):
    """Format of the staged token ids: their dtype, the end-of-text id, and a mask of the ids that start a word."""

    dtype: np.dtype
    end_id: int
    opens_word: np.ndarray

    def texts(self, packed: pa.Array) -> list[np.ndarray]:
        return [np.frombuffer(ids, self.dtype) for ids in packed.to_pylist()]

    def words(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit fingerprint and text index of each word and end-of-text token."""
        end_token = np.array([self.end_id], self.dtype)
        ids = np.concatenate([part for text in texts for part in (text, end_token)])
        starts = np.flatnonzero(self.opens_word.take(ids))
        positions = np.arange(len(ids)) - starts.repeat(
            np.diff(starts, append=len(ids))
        )
        fingerprints = np.add.reduceat(
            pd.util.hash_array((positions + 1) << 32 | ids), starts
        )
        is_end = ids[starts] == self.end_id
        return fingerprints.view(np.int64), is_end.cumsum() - is_end


def score_documents(
    docs: DataFrame,
    shape: Architecture = Architecture(),
    epochs: int = 1,
    tokenizer: str | None = None,
) -> DataFrame:
    """Score every ``text`` with models trained on the rows where ``held_out`` is false.

    Each text is split into words on ASCII whitespace, with A-Z lowercased and one end token appended.
    A null or empty text contains only the end token. Returns ``doc_id``, ``held_out`` and:

    - ``n_tokens``: the number of tokens in the text;
    - ``n_known``: how many of those occur in the training set;
    - ``train_tokens``: the total number of tokens in the training set;
    - ``base_score``: the text's log10 probability under the smoothed unigram model;
    - ``score``: the log10 probability of its subword ids and end token under the attention model.

    Every row is a separate document, even with a null or duplicate ``doc_id``. Rows with a null
    ``held_out`` are excluded from training. If the training set is empty, the untrained model is used.
    Other columns are ignored.
    """
    vocabulary = BytePairEncoder(tokenizer)
    encoding = _Encoding(
        np.min_scalar_type(vocabulary.size),
        vocabulary.size,
        np.append(vocabulary.opens_word, True),
    )
    rows = docs.select(col("doc_id").cast("long"), "held_out", "text")
    tokenise = partial(_tokenise, vocabulary=vocabulary, dtype=encoding.dtype)
    corpus = stage_as_table(
        rows.mapInArrow(tokenise, "doc_id long, held_out boolean, ids binary")
    )
    training = corpus.where(~col("held_out")).select("ids")

    counts = training.mapInArrow(
        partial(_count_words, encoding=encoding), "word long, count long"
    )
    counts = stage_as_table(counts.groupBy("word").agg(F.sum("count").alias("count")))
    total_tokens, n_distinct = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    is_frequent = col("count") >= total_tokens * FREQUENT_SHARE

    model = _train(training, encoding, shape, epochs)
    scorer = _Scorer(encoding, shape, model.state, counts.where(is_frequent).toArrow())
    scored = with_computed_columns(corpus, col("ids"), scorer, _Scorer.SCHEMA).drop(
        "ids"
    )
    scored = stage_as_table(scored.withColumn("row", monotonically_increasing_id()))

    rare = scored.select("row", explode("other_words").alias("word")).join(
        counts.where(~is_frequent), "word"
    )
    gain = F.sum(log10(1 + col("count") / SMOOTHING))
    rare = rare.groupBy("row").agg(count("*").alias("n_rare"), gain.alias("rare_gain"))
    unseen_log_prob = np.log10(
        SMOOTHING / (total_tokens + SMOOTHING * (n_distinct + 1))
    ).item()
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (
            col("n_tokens") * unseen_log_prob + col("gain") + zeroifnull("rare_gain")
        ).alias("base_score"),
        "score",
    )


class _Scorer:
    """Scores staged token ids. ``gain`` is the log10 probability of the frequent words relative to unseen words."""

    SCHEMA = "n_tokens long, n_frequent long, gain double, other_words array<long>, score double"

    def __init__(
        self,
        encoding: _Encoding,
        shape: Architecture,
        state: np.ndarray,
        frequent_words: pa.Table,
    ):
        self._encoding = encoding
        self._shape = shape
        self._state = state
        self._frequent = pd.Index(frequent_words["word"].to_numpy())
        self._gains = np.log10(
            1 + np.append(frequent_words["count"].to_numpy(), 0) / SMOOTHING
        )

    def __call__(self, packed: pa.Array) -> list:
        texts = self._encoding.texts(packed)
        words, text_ids = self._encoding.words(texts)
        indices = self._frequent.get_indexer(words)
        n_tokens = np.bincount(text_ids)
        n_other = np.bincount(text_ids[indices < 0], minlength=len(texts))
        others = list_array(
            np.split(words[indices < 0], n_other.cumsum()[:-1]), np.int64
        )
        return [
            n_tokens,
            n_tokens - n_other,
            np.bincount(text_ids, self._gains[indices]),
            others,
            self._scores(texts),
        ]

    @cached_property
    def _model(self) -> AttentionModel:
        return AttentionModel(self._encoding.end_id + 1, self._shape, self._state)

    def _scores(self, texts: list[np.ndarray]) -> np.ndarray:
        windows, text_ids = overlapping_windows(
            texts, self._encoding.end_id, self._shape
        )
        batches = (
            slice(start, start + BATCH_WINDOWS)
            for start in range(0, len(text_ids), BATCH_WINDOWS)
        )
        window_log_probs = np.concatenate(
            [self._model.log_probabilities(windows.take(rows)) for rows in batches]
        )
        return np.bincount(text_ids, window_log_probs) / np.log(10)


def _train(
    training: DataFrame, encoding: _Encoding, shape: Architecture, epochs: int
) -> AttentionModel:
    avg_bytes = (
        training.groupBy(spark_partition_id())
        .agg(F.sum(length("ids")).alias("bytes"))
        .agg(avg("bytes"))
    )
    windows_per_task = (
        (avg_bytes.first()[0] or 0) / encoding.dtype.itemsize / shape.stride
    )
    batch_windows = int(
        np.clip(epochs * windows_per_task / MIN_STEPS, 8, BATCH_WINDOWS)
    )

    model = AttentionModel(encoding.end_id + 1, shape)
    hash_fraction = crc32("ids") / 2**32
    for start, end in epochs * list(pairwise((0, *ROUND_END_FRACTIONS))):
        train_fn = partial(
            _train_partition,
            encoding=encoding,
            shape=shape,
            state=model.state,
            batch_windows=batch_windows,
        )
        round_docs = training.where((hash_fraction >= start) & (hash_fraction < end))
        updates = round_docs.mapInArrow(
            train_fn, "start long, weight long, change binary"
        )
        state = model.state.copy()
        for offset, delta in (
            updates.groupBy("start")
            .applyInArrow(_average_updates, "start long, change binary")
            .collect()
        ):
            state[offset : offset + _AVERAGING_BLOCK_SIZE] += np.frombuffer(
                delta, np.float32
            )
        model = AttentionModel(model.vocabulary, shape, state)
    return model


def _train_partition(
    batches: Iterable[pa.RecordBatch],
    encoding: _Encoding,
    shape: Architecture,
    state: np.ndarray,
    batch_windows: int,
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the model state delta in blocks, with the window count as its weight."""
    model = AttentionModel(encoding.end_id + 1, shape, state)
    rng = np.random.default_rng(0)
    n_windows = 0
    for batch in slice_batches(batches, "ids", 2 << 20):
        windows, text_ids = overlapping_windows(
            encoding.texts(batch["ids"]), encoding.end_id, shape
        )
        for rows in np.array_split(
            rng.permutation(len(text_ids)), -(-len(text_ids) // batch_windows)
        ):
            model.learn(windows.take(rows))
        n_windows += len(text_ids)
    if n_windows:
        delta = model.state - state
        starts = range(0, len(state), _AVERAGING_BLOCK_SIZE)
        blocks = [
            delta[start : start + _AVERAGING_BLOCK_SIZE].tobytes() for start in starts
        ]
        yield pa.record_batch(
            {
                "start": list(starts),
                "weight": [n_windows] * len(blocks),
                "change": blocks,
            }
        )


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = weight_sum = 0
    for batch in batches:
        for row in batch.to_pylist():
            total = total + row["weight"] * np.frombuffer(
                row["change"], np.float32
            ).astype(np.float64)
            weight_sum += row["weight"]
    yield pa.record_batch(
        {
            "start": [row["start"]],
            "change": [(total / weight_sum).astype(np.float32).tobytes()],
        }
    )


def _tokenise(
    batches: Iterable[pa.RecordBatch], vocabulary: BytePairEncoder, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with packed token ``ids``, encoding each distinct word once per batch slice."""
    for batch in slice_batches(batches, "text", 16 << 20):
        split = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"].fill_null("")))
        is_word = pc.not_equal(split.flatten(), "")
        words = split.flatten().filter(is_word).dictionary_encode()
        ids = vocabulary.encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).astype(dtype)
        starts = np.flatnonzero(np.append(vocabulary.opens_word[ids], True)).astype(
            np.int32
        )
        encoded = pa.ListArray.from_arrays(starts, ids).take(words.indices)

        word_offsets = np.append(0, is_word.to_numpy(zero_copy_only=False).cumsum())[
            split.offsets.to_numpy()
        ]
        token_offsets = encoded.offsets.to_numpy()[word_offsets]
        packed = [
            text.tobytes()
            for text in np.split(encoded.values.to_numpy(), token_offsets[1:-1])
        ]
        yield batch.drop_columns("text").append_column(
            "ids", pa.array(packed, pa.binary())
        )


def _count_words(
    batches: Iterable[pa.RecordBatch], encoding: _Encoding
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [
            encoding.words(encoding.texts(chunk["ids"]))[0]
            for chunk in slice_batches([batch], "ids")
        ]
        yield pa.record_batch(
            pc.value_counts(pa.chunked_array(words, pa.int64())).flatten(),
            names=["word", "count"],
        )
