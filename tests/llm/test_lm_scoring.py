"""Tests for language model scoring: the baseline against reference counts, and the network's invariants."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from rollwatch.llm import attention, lm_scoring
from rollwatch.llm.attention import (
    Architecture,
    AttentionModel,
    Windows,
    overlapping_windows,
)
from rollwatch.llm.lm_scoring import score_documents
from rollwatch.llm.subwords import BytePairEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples

SMALL_ARCHITECTURE = Architecture(width=4, mixtures=3, window=6, stride=4)


def expected_baseline_scores(rows: list[tuple]) -> list[dict]:
    """Compute smoothed unigram scores for ``(doc_id, text, held_out)`` tuples."""
    tokenised = [
        (doc_id, [*(text or "").encode().lower().split(), None], held_out)
        for doc_id, text, held_out in rows
    ]
    counts = Counter(
        token
        for _, tokens, held_out in tokenised
        if held_out is False
        for token in tokens
    )
    total = counts.total()
    return [
        {
            "doc_id": doc_id,
            "held_out": held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for t in tokens
            ),
        }
        for doc_id, tokens, held_out in tokenised
    ]


def make_random_model() -> AttentionModel:
    model = AttentionModel(
        7,
        SMALL_ARCHITECTURE,
        AttentionModel(7, SMALL_ARCHITECTURE).state.astype(np.float64),
    )
    for name in "embedding", "query", "value":
        model.parts[name][:] = np.random.default_rng(1).normal(
            0, 0.7, model.parts[name].shape
        )
    return model


def test_baseline_counts_frequent_and_rare_words_in_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_SHARE", 0.001)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "BA Ba <|endoftext|> É é",
        *(prose(rng, 40) for _ in range(60)),
        prose(rng, 30_000),
    ]
    rows = [*enumerate(texts), (None, "ba nameless"), (4, "ba twice"), (4, "ba twice")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "ids"
    ).withColumn("held_out", col("doc_id") % 3 == 0)
    scored_rows = records(score_documents(docs_df))
    assert all(-math.inf < row.pop("score") < 0 for row in scored_rows)
    assert_same_rows(
        scored_rows,
        expected_baseline_scores(
            [(n, text, None if n is None else n % 3 == 0) for n, text in rows]
        ),
    )


def test_held_out_text_scores_higher_unshuffled_and_does_not_affect_training(spark):
    rng = random.Random(2)
    sentence_slots = [
        ["the", "a"],
        ["cat", "dog", "bird"],
        ["sees", "likes"],
        ["red", "blue"],
        ["cars", "hats"],
    ]

    def generate_tokens() -> list[str]:
        return [rng.choice(slot) for _ in range(12) for slot in sentence_slots]

    held_out_tokens = generate_tokens()
    rows = [(n, " ".join(generate_tokens())) for n in range(600)] + [
        (-1, " ".join(held_out_tokens))
    ]
    control_rows = [
        (-2, " ".join(rng.sample(held_out_tokens, len(held_out_tokens)))),
        (-3, prose(rng, 60)),
    ]

    def compute_scores(extra_rows: list[tuple]) -> dict:
        docs_df = (
            documents(spark, rows + extra_rows)
            .coalesce(1)
            .sortWithinPartitions(desc("doc_id"))
        )
        scored_df = score_documents(docs_df.withColumn("held_out", col("doc_id") < 0))
        return {
            doc_id: pair
            for doc_id, *pair in collect_sorted_tuples(
                scored_df, "doc_id", "score", "base_score"
            )
        }

    scores = compute_scores(control_rows)
    assert scores[-1][0] > scores[-1][1] + 20
    assert scores[-1][0] > scores[-2][0] + 20 > scores[-3][0]
    assert compute_scores([])[-1] == pytest.approx(scores[-1])


def test_empty_training_set_uses_untrained_model(spark):
    (row,) = records(
        score_documents(documents(spark, [(1, "ba")]).withColumn("held_out", lit(True)))
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (2, 0, 0, 0)
    assert -20 < row["score"] < -5


def test_blank_documents_contain_only_end_tokens(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS[:3])).withColumn(
        "held_out", lit(False)
    )
    assert (
        collect_sorted_tuples(
            score_documents(docs_df), "n_tokens", "n_known", "train_tokens"
        )
        == [(1, 1, 3)] * 3
    )


def test_batch_encoding_matches_per_word_encoding():
    rng, encoder = random.Random(3), BytePairEncoder()
    for _ in range(2_000):
        words = [
            "".join(rng.choices("a1'\u00a0\u00a0\u2003\x1c", k=rng.randint(1, 3)))
            for _ in range(5)
        ]
        assert encoder.encode_words(words).tolist() == [
            n for word in words for n in encoder.encode(" " + word)
        ]


def test_overlapping_windows_predict_each_token_and_end_token_once():
    sequences = [np.arange(length) for length in (0, 1, 3, 4, 5, 8, 23)]
    windows, sequence_indices = overlapping_windows(sequences, 99, SMALL_ARCHITECTURE)
    for index, ids in enumerate(sequences):
        sequence_windows = windows.take(sequence_indices == index)
        assert sequence_windows.ids[:, -SMALL_ARCHITECTURE.stride :][
            sequence_windows.counts
        ].tolist() == [*ids, 99]
        assert (
            sequence_windows.ids[1:, :3] == sequence_windows.ids[:-1, -3:]
        ).all() and (sequence_windows.ids[0, :3] == 99).all()


@pytest.mark.parametrize("place", range(SMALL_ARCHITECTURE.stride))
def test_probabilities_sum_to_one_regardless_of_later_tokens(place):
    rng = np.random.default_rng(place)
    target = SMALL_ARCHITECTURE.window + 1 - SMALL_ARCHITECTURE.stride + place
    ids = rng.integers(7, size=(7, SMALL_ARCHITECTURE.window + 1))
    ids[:, :target], ids[:, target] = ids[0, :target], np.arange(7)
    target_mask = np.tile(np.arange(SMALL_ARCHITECTURE.stride) == place, (7, 1))
    assert np.exp(
        make_random_model().log_probabilities(Windows(ids, target_mask))
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("columns", [3, 4])
def test_rows_are_summed_by_id_for_odd_and_even_widths(columns):
    ids = np.array([5, 1, 5, 5, 2])
    values = np.random.default_rng(0).random((5, columns), np.float32)
    distinct_ids, sums = attention._sum_by_id(ids, values, 7)
    assert distinct_ids.tolist() == [1, 2, 5]
    assert sums == pytest.approx(
        np.stack([values[ids == token_id].sum(axis=0) for token_id in distinct_ids])
    )


@pytest.mark.parametrize("has_vector_exp", [False, True])
def test_gradients_match_finite_differences(monkeypatch, has_vector_exp):
    monkeypatch.setattr(attention, "_HAS_VECTOR_EXP", has_vector_exp)
    model = make_random_model()
    windows, _ = overlapping_windows(
        [np.random.default_rng(2).integers(6, size=13)], 6, SMALL_ARCHITECTURE
    )
    gradients, input_gradients, _ = model.gradients(windows)
    gradients["embedding"] = np.eye(7)[windows.ids[:, :-1].ravel()].T @ input_gradients
    base_log_prob = model.log_probabilities(windows).sum()
    for name, gradient in gradients.items():
        for index in np.ndindex(gradient.shape):
            model.parts[name][index] += 1e-6
            numerical_gradient = (
                base_log_prob - model.log_probabilities(windows).sum()
            ) / 1e-6
            model.parts[name][index] -= 1e-6
            assert gradient[index] == pytest.approx(
                numerical_gradient, rel=0.01, abs=0.005
            )
