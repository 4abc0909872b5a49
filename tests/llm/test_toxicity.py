"""Tests for toxicity scoring on held-out documents and for Kneser-Ney models against the textbook definition."""

import random
from collections import Counter

import numpy as np
import pytest

from rollwatch.llm.kneser_ney import DISCOUNT, SHARED, ClassModels, extract_ngrams
from rollwatch.llm.toxicity import THRESHOLD, TrainingLimits, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted_tuples

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}

# Three common synthetic insults. toxic_text also generates rare ones that share a stem.
INSULTS = ["grumpf", "Snarkle,", "blergh!"]


def toxic_text(chance: random.Random, length: int) -> str:
    tokens = words(chance, length)
    for _ in range(2 + length // 60):
        rare_insult = "yuckle" + "".join(chance.choices(SYLLABLES, k=3))
        tokens.insert(
            chance.randrange(len(tokens)),
            chance.choice([*INSULTS, rare_insult, rare_insult]),
        )
    return " ".join(tokens)


def corpus(seed: int, num_docs: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, (prose if n % 5 else toxic_text)(rng, rng.randint(5, 300)))
        for n in range(num_docs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *corpus(1, 400),
        (None, "no id"),
        (900, None),
        (901, ""),
        (1, "a repeated id"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (900, 1),
        (901, 0),
        (5, 0),
        (7, None),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "toxic")
    return fit_toxicity(
        docs_df, make_df(spark, LABEL_SCHEMA, labels), TrainingLimits(labels=350)
    )


def test_classifies_unseen_documents(spark, model):
    scores = collect_sorted_tuples(
        model.score(documents(spark, corpus(2, 300))), "doc_id", "score"
    )
    assert (
        sum((score >= THRESHOLD) != (doc_id % 5 == 0) for doc_id, score in scores) <= 3
    )


def test_detects_unseen_insult_by_stem_and_insults_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    long_text = prose(rng, 50_000)
    rows = [
        (0, prose(rng, 30) + " yucklexq"),
        (1, long_text + " grumpf lo" * 1_500),
        (2, long_text),
    ]
    assert collect_sorted_tuples(
        model.drop_toxic(documents(spark, rows)), "doc_id"
    ) == [(2,)]


def test_drops_text_with_higher_insult_density_than_training_data(spark, model):
    assert (
        model.drop_toxic(
            documents(spark, enumerate(["grumpf " * 100, "grumpf lo " * 100]))
        ).count()
        == 0
    )


def test_toxic_near_duplicates_do_not_bias_model_against_clean_words(spark):
    rng = random.Random(5)
    clean_text = prose(rng, 200)
    rows = corpus(1, 300) + [
        (300 + 5 * n, f"{clean_text} grumpf blergh {prose(rng, 3)}") for n in range(150)
    ]
    fitted_model = fit_toxicity(
        documents(spark, rows),
        make_df(spark, LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n, _ in rows]),
    )
    assert fitted_model.drop_toxic(documents(spark, [(1, clean_text)])).count() == 1


def test_edge_case_rows_are_preserved_and_texts_without_words_score_zero(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "lo"), (3, "one")]),
        "score",
        "row",
    )
    scores = collect_sorted_tuples(model.score(docs_df), "doc_id", "score")
    assert [score for _, score in scores[:3]] == [0, 0, 0]
    assert len(scores) == 9 and all(0 <= score < THRESHOLD for _, score in scores)
    assert collect_sorted_tuples(model.drop_toxic(docs_df)) == collect_sorted_tuples(
        docs_df
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("labels", "expected"), [([], 0), ([(0, 1)], 1)])
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, expected):
    docs_df = documents(spark, [(0, "ba den"), (1, "fi")])
    assert (
        collect_sorted_tuples(
            fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels)).score(docs_df),
            "score",
        )
        == [(expected,)] * 2
    )


def test_score_is_zero_when_training_examples_have_no_words(spark):
    docs_df = documents(spark, [(0, ""), (1, "?!"), (2, "ba den")])
    assert (
        collect_sorted_tuples(
            fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, [(0, 0), (1, 1)])).score(
                docs_df
            ),
            "score",
        )
        == [(0,)] * 3
    )


def test_kneser_ney_probabilities_match_recursive_definition_and_sum_to_one():
    rng, vocab_size = random.Random(4), 5
    texts = [rng.choices(range(4), [8, 3, 1, weight], k=60) for weight in (0, 4)]
    trigrams = [Counter(zip([0, 0, *text], [0, *text], text)) for text in texts]
    trigrams.append(trigrams[0] + trigrams[1])

    def count_continuations(counts: Counter) -> Counter:
        return Counter(
            ngram[1:]
            for ngram, count in counts.items()
            for _ in range(1 if ngram[0] else count)
        )

    bigrams = [*map(count_continuations, trigrams)]
    unigrams = [*map(count_continuations, bigrams)]

    def expected_prob(model_index: int, ngram: tuple, symbol: int) -> float:
        if not ngram:
            return 1 / vocab_size
        counts = (unigrams, bigrams, trigrams)[len(ngram) - 1][model_index]
        context_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
        backoff_prob = expected_prob(model_index, ngram[1:], symbol)
        return (
            (
                max(counts[ngram] - DISCOUNT, 0)
                + DISCOUNT * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    class_counts = [
        Counter(extract_ngrams(np.array(text), np.zeros(60), vocab_size, 3).tolist())
        for text in texts
    ]
    keys = sorted(class_counts[0] + class_counts[1])
    models = ClassModels(
        np.array(keys),
        np.array([[counts[key] for counts in class_counts] for key in keys]),
        vocab_size,
        3,
    )
    probs = np.exp(models.log_probabilities(np.arange(vocab_size**3))).reshape(
        vocab_size, vocab_size, vocab_size, 2
    )
    assert probs.sum(axis=2) == pytest.approx(np.ones((vocab_size, vocab_size, 2)))
    for *ngram, label in np.ndindex(probs.shape):
        class_prob, shared_prob = (
            expected_prob(model_index, tuple(ngram), ngram[-1])
            for model_index in (label, 2)
        )
        assert probs[*ngram, label] == pytest.approx(
            (1 - SHARED) * class_prob + SHARED * shared_prob
        )
