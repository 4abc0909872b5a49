"""Per-class interpolated Kneser-Ney models that back off to counts pooled across all classes.

Symbols are integers below ``size``, and an n-gram is encoded as a base-``size`` integer with its symbols
as digits. Symbol 0 represents all out-of-vocabulary words.
"""

from typing import NamedTuple

import numpy as np

DISCOUNT = 0.75

# Interpolation weight of the pooled model in each class's probability.
SHARED = 0.01


class _NgramTables(NamedTuple):
    """Lookup tables for one n-gram order. Value tables have a column per class and a final row for unseen keys."""

    ngrams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


class ClassModels:
    """Per-class models built from the sorted highest-order ``ngrams`` and their ``counts``, one column per class.

    Lower orders use continuation counts: the number of distinct words that precede an n-gram, with each
    occurrence of symbol 0 treated as a different word. Every class backs off to a pooled model built from
    the summed counts, so an n-gram never observed in a class has a small but nonzero probability there.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, size: int, order: int):
        self._size, self._orders = size, []
        counts = np.column_stack([counts, counts.sum(axis=1)])
        for length in range(order, 0, -1):
            if length < order:
                first_symbols, suffixes = np.divmod(ngrams, size**length)
                ngrams, counts = _sum_by_key(
                    suffixes, np.where(first_symbols[:, None] == 0, counts, counts > 0)
                )
            contexts, totals = _sum_by_key(ngrams // size, counts)
            _, n_successors = _sum_by_key(ngrams // size, counts > 0)
            divisors = np.maximum(totals, 1)
            discounted = (
                np.maximum(counts - DISCOUNT, 0)
                / divisors[np.searchsorted(contexts, ngrams // size)]
            )
            backoff = np.where(totals > 0, DISCOUNT * n_successors / divisors, 1.0)
            unseen = np.zeros((1, counts.shape[1]))
            tables = _NgramTables(
                ngrams,
                np.vstack([discounted, unseen]),
                contexts,
                np.vstack([backoff, unseen + 1]),
            )
            self._orders.insert(0, tables)

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each n-gram's last symbol given its context, one column per class."""
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        probability = 1 / self._size
        for length, tables in enumerate(self._orders, 1):
            suffixes = unique_ngrams % self._size**length
            backoff = tables.backoff[
                _lookup_rows(tables.contexts, suffixes // self._size)
            ]
            probability = (
                tables.discounted[_lookup_rows(tables.ngrams, suffixes)]
                + backoff * probability
            )
        return np.log(
            (1 - SHARED) * probability[:, :-1] + SHARED * probability[:, -1:]
        )[inverse]


def extract_ngrams(
    symbols: np.ndarray, text_ids: np.ndarray, size: int, order: int
) -> np.ndarray:
    """Return the encoded n-gram ending at each symbol.

    ``text_ids`` identifies the text each symbol belongs to. Texts are left-padded with symbol 0.
    """
    ngrams = symbols.astype(np.int64)
    for lag in range(1, order):
        ngrams[lag:] += (
            symbols[:-lag].astype(np.int64)
            * (text_ids[lag:] == text_ids[:-lag])
            * size**lag
        )
    return ngrams


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.stack(
        [np.bincount(inverse, column, len(unique_keys)) for column in values.T], axis=1
    )


def _lookup_rows(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the row index of each key in a sorted table, or ``len(table)`` if the key is missing."""
    rows = np.searchsorted(table, keys)
    return np.where(np.append(table, -1)[rows] == keys, rows, len(table))
