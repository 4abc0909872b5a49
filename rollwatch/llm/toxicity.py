"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for non-toxic text.

A document's evidence is its per-word log-likelihood ratio under the two models. Noise from thousands of
harmless words would outweigh a few insults, so the vocabulary is limited to terms whose frequency clearly
depends on the class. A word that is too rare for that test falls back to its longest discriminative stem.
All other words map to one out-of-vocabulary token, within which both classes share their counts. Platt
scaling on documents held out from an auxiliary model converts the evidence to a probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)

from rollwatch.llm.batches import slice_batches, to_utf8_bytes, with_computed_columns
from rollwatch.llm.calibration import Calibration, calibrate
from rollwatch.llm.kneser_ney import ClassModels, extract_ngrams
from rollwatch.llm.sampling import bounded_sample
from rollwatch.llm.segments import Similarity
from rollwatch.staging import (
    broadcast_if_small,
    broadcast_if_within_limit,
    stage,
    stage_as_table,
)

THRESHOLD = 0.3
ORDER = 3
STEM_LENGTHS = (6, 4)

# A discriminative term must be at least this many times as frequent in one class as in the other.
MIN_RATIO = 8.0

# One in this many training documents is held out from the auxiliary model for calibration.
CALIBRATION_SHARE = 4

# Arbitrary odd multipliers, each defining a different MinHash permutation of the shingle hashes.
_MIN_HASH_FACTORS = np.array([[1], [0x2545F4914F6CDD1D], [0x5851F42D4C957F2D]])


@dataclass(frozen=True)
class TrainingLimits:
    """Upper limits on the labelled documents used for training, and on the terms and n-grams retained."""

    labels: int = 200_000
    terms: int = 100_000
    ngrams: int = 1_000_000


class _TokenisedTexts(NamedTuple):
    """Dictionary-encoded lowercase tokens: ``text`` is each token's text index, ``place`` its index in ``distinct``."""

    text: np.ndarray
    place: np.ndarray
    distinct: pa.Array


class _LikelihoodScorer(NamedTuple):
    """The two language models and their shared vocabulary, ``terms``."""

    terms: pa.Array
    models: ClassModels

    def of(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio of toxic to non-toxic, or NaN if it has no words."""
        tokens = _tokenise(texts)
        non_toxic, toxic = self.models.log_probabilities(_ngrams(tokens, self.terms)).T
        lengths = np.bincount(tokens.text, minlength=len(texts))
        return np.bincount(tokens.text, toxic - non_toxic, len(texts)) / np.where(
            lengths, lengths, np.nan
        )


class ToxicityModel(NamedTuple):
    """A fitted toxicity classifier."""

    evidence: _LikelihoodScorer
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that ``text`` as a whole is toxic.

        Null texts and texts with no words score 0. All rows and other columns are preserved.
        """
        return with_computed_columns(
            docs, col("text"), self._probabilities, "score double"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        scored = self.score(docs.select(struct("*").alias("row"), "text"))
        return scored.filter(col("score") < threshold).select("row.*")

    def _probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        return [self.calibration.probability(self.evidence.of(texts))]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Train a classifier on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids, labels and texts are skipped, and near-duplicates count once. Conflicting labels for a
    document resolve to 1. Without examples of both classes the model is constant: every text with words
    scores 1 if all examples were toxic, and 0 otherwise.
    """
    labels = labels.filter(isnotnull("doc_id") & col("toxic").isin(0, 1))
    labels = stage_as_table(
        labels.groupBy("doc_id").agg(F.max(col("toxic") == 1).alias("toxic"))
    )
    n_labels = labels.count()
    sample = broadcast_if_within_limit(
        bounded_sample(labels, "doc_id", n_labels, limits.labels),
        min(n_labels, limits.labels),
    )
    examples = _deduplicate_examples(
        docs.select("doc_id", "text").filter(isnotnull("text")).join(sample, "doc_id")
    )
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_SHARE)) == 0
    examples = examples.select("text", "toxic", is_holdout.alias("kept_back"))

    sizes = {
        (split, toxic): size
        for split, toxic, size in examples.groupBy("kept_back", "toxic")
        .count()
        .collect()
    }
    doc_freqs = stage_as_table(_document_frequencies(examples))

    def fit(*splits: bool) -> _LikelihoodScorer:
        train, train_freqs = (
            df.filter(col("kept_back").isin(*splits)) for df in (examples, doc_freqs)
        )
        class_counts = [
            sum(sizes.get((split, toxic), 0) for split in splits)
            for toxic in (False, True)
        ]
        return _fit_models(
            train,
            _build_vocabulary(train, train_freqs, *class_counts, limits.terms),
            limits,
        )

    scorer = fit(False, True)
    if len(classes := {toxic for _, toxic in sizes}) < 2:
        return ToxicityModel(scorer, Calibration.certain(True in classes))
    aux_scorer, holdout = (
        (fit(False), examples.filter("kept_back"))
        if len(sizes) == 4
        else (scorer, examples)
    )
    scored = with_computed_columns(
        holdout, col("text"), lambda texts: [aux_scorer.of(texts)], "evidence double"
    )
    # Round to three significant digits so that the collected histogram stays small for any number of rows.
    rounded = format_string("%.2e", "evidence").cast("double").alias("evidence")
    histogram = np.array(
        sorted(scored.groupBy("toxic", rounded).count().collect()), float
    )
    return ToxicityModel(scorer, calibrate(*histogram[np.isfinite(histogram[:, 1])].T))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share a MinHash value with an example of the same class and a lower ``doc_id``.

    Otherwise every harmless word in a heavily duplicated toxic text would look discriminative.
    """

    def compute_min_hashes(texts: pa.Array) -> list:
        shingles = map(Similarity(words=3).shingles, to_utf8_bytes(texts))
        return [
            [
                (hashes.view(np.int64) * _MIN_HASH_FACTORS).min(
                    axis=1, initial=2**63 - 1
                )
                for hashes in shingles
            ]
        ]

    examples = stage(
        with_computed_columns(
            examples, col("text"), compute_min_hashes, "min_hashes array<long>"
        )
    )
    buckets = examples.select("doc_id", "toxic", posexplode("min_hashes")).groupBy(
        "toxic", "pos", "col"
    )
    min_id_counts = (
        buckets.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    )
    canonical_ids = min_id_counts.filter(col("count") >= len(_MIN_HASH_FACTORS)).select(
        "doc_id"
    )
    return examples.join(broadcast_if_small(canonical_ids), "doc_id", "left_semi")


def _document_frequencies(examples: DataFrame) -> DataFrame:
    counts = examples.mapInArrow(
        _batch_document_frequencies,
        "term string, kept_back boolean, ordinary long, toxic long",
    )
    return counts.groupBy("term", "kept_back").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )


def _build_vocabulary(
    examples: DataFrame,
    doc_freqs: DataFrame,
    n_non_toxic: int,
    n_toxic: int,
    max_terms: int,
) -> pa.Array:
    """Select discriminative terms, then repeat the selection for the toxic examples that contain none of them.

    The second pass finds rare insults that are not significant across the whole toxic class.
    """
    terms = _select_discriminative_terms(doc_freqs, n_non_toxic, n_toxic, max_terms)
    initial_terms = pa.array(terms, pa.string())

    def contains_any_term(texts: pa.Array) -> list[np.ndarray]:
        tokens = _tokenise(texts)
        return [
            np.bincount(tokens.text, _ngrams(tokens, initial_terms) > 0, len(texts)) > 0
        ]

    toxic = with_computed_columns(
        examples.filter("toxic"), col("text"), contains_any_term, "is_explained boolean"
    )
    unmatched = stage_as_table(toxic.filter(~col("is_explained")).drop("is_explained"))
    remaining_freqs = doc_freqs.withColumn("toxic", lit(0)).union(
        _document_frequencies(unmatched)
    )
    terms += _select_discriminative_terms(
        remaining_freqs, n_non_toxic, unmatched.count(), max_terms - len(terms)
    )
    return pa.array(sorted(set(terms)), pa.string())


def _select_discriminative_terms(
    doc_freqs: DataFrame, n_non_toxic: int, n_toxic: int, max_terms: int
) -> list[str]:
    """Return the words and stems that are significantly more frequent in one class than in the other.

    The G-test statistic of a term's document counts must reach twice the log of the number of terms, which
    rarely happens to any term by chance (Foster and George, "The Risk Inflation Criterion", 1994).
    """
    if not n_non_toxic or not n_toxic:
        return []
    non_toxic = F.sum("ordinary")
    toxic = F.sum("toxic")

    def log_likelihood(doc_count: Column, total: int) -> Column:
        return sum(
            zeroifnull(count * log(count / total))
            for count in (doc_count, total - doc_count)
        )

    pooled = log_likelihood(non_toxic + toxic, n_non_toxic + n_toxic)
    g_statistic = 2 * (
        log_likelihood(non_toxic, n_non_toxic) + log_likelihood(toxic, n_toxic) - pooled
    )
    rates = non_toxic / n_non_toxic, toxic / n_toxic
    meets_min_ratio = greatest(*rates) >= MIN_RATIO * least(*rates)
    term_stats = doc_freqs.groupBy("term").agg(
        g_statistic.alias("g"), meets_min_ratio.alias("apart")
    )
    significant = term_stats.filter(
        col("apart") & (col("g") >= 2 * math.log1p(doc_freqs.count()))
    )
    return [
        row.term
        for row in significant.orderBy(desc("g"), "term").select("term").take(max_terms)
    ]


def _fit_models(
    examples: DataFrame, terms: pa.Array, limits: TrainingLimits
) -> _LikelihoodScorer:
    counts = examples.mapInArrow(
        partial(_ngram_counts, terms=terms), "ngram long, ordinary long, toxic long"
    )
    counts = counts.groupBy("ngram").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )
    top_ngrams = counts.orderBy((col("ordinary") + col("toxic")).desc(), "ngram").limit(
        limits.ngrams
    )
    ngrams, *class_counts = (
        column.to_numpy() for column in top_ngrams.toArrow().sort_by("ngram").columns
    )
    return _LikelihoodScorer(
        terms,
        ClassModels(ngrams, np.stack(class_counts, axis=1), len(terms) + 1, ORDER),
    )


def _batch_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the non-toxic and toxic document frequencies of each word and stem, per batch slice and split."""
    for batch in slice_batches(batches, "text", 4 << 20):
        for is_holdout in (False, True):
            split = batch.filter(pc.equal(batch["kept_back"], is_holdout))
            tokens, is_toxic = _tokenise(split["text"]), split["toxic"].to_numpy(
                zero_copy_only=False
            )
            for forms in map(pc.dictionary_encode, _words_and_stems(tokens.distinct)):
                terms, term_ids = (
                    forms.dictionary,
                    forms.indices.to_numpy()[tokens.place],
                )
                rows, term_ids = np.divmod(
                    pc.unique(tokens.text * len(terms) + term_ids).to_numpy(),
                    len(terms) or 1,
                )
                counts = [
                    np.bincount(term_ids[is_toxic[rows] == toxic], minlength=len(terms))
                    for toxic in (False, True)
                ]
                columns = [terms, np.full(len(terms), is_holdout), *counts]
                yield pa.record_batch(
                    columns, names=["term", "kept_back", "ordinary", "toxic"]
                )


def _ngram_counts(
    batches: Iterable[pa.RecordBatch], terms: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        tokens = _tokenise(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[tokens.text]
        ngrams, inverse = np.unique(_ngrams(tokens, terms), return_inverse=True)
        counts = [
            np.bincount(inverse[is_toxic == toxic], minlength=len(ngrams))
            for toxic in (False, True)
        ]
        yield pa.record_batch([ngrams, *counts], names=["ngram", "ordinary", "toxic"])


def _tokenise(texts: pa.Array) -> _TokenisedTexts:
    token_lists = pc.split_pattern_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM\pN]+"
    )
    is_word = pc.not_equal(token_lists.flatten(), "")
    encoded = token_lists.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return _TokenisedTexts(
        text_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words, then their stems from longest to shortest, padded with ``-`` so that no stem equals a word."""
    stems = [
        pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, length), length + 1, "-")
        for length in STEM_LENGTHS
    ]
    return [words, *stems]


def _ngrams(tokens: _TokenisedTexts, terms: pa.Array) -> np.ndarray:
    term_ids = pc.coalesce(
        *(pc.index_in(forms, terms) for forms in _words_and_stems(tokens.distinct))
    ).fill_null(-1)
    return extract_ngrams(
        term_ids.to_numpy()[tokens.place] + 1, tokens.text, len(terms) + 1, ORDER
    )
