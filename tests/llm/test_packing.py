"""Tests for sequence packing: lossless round trip, capacity limits, and best-fit against a brute-force reference."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollwatch.llm.packing import (
    END_ID,
    Capacity,
    best_fit,
    cut_into_pieces,
    pack_pieces,
    training_sequences,
)
from rollwatch.llm.subwords import DEFAULT_VOCABULARY, BytePairEncoder, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import records


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(None, DEFAULT_VOCABULARY)))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def test_packing_round_trips_documents_and_fills_sequences(spark, ids_of):
    rng = random.Random(1)
    texts = [prose(rng, int(rng.lognormvariate(4, 1.2))) for _ in range(1_500)] + [
        prose(rng, 40_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> 12",
        *(" a" * length for length in (1022, 1023, 1024, 2047)),
    ]
    pieces_df = cut_into_pieces(
        with_conflicting_columns(documents(spark, enumerate(texts)), "ids", "length")
    )
    packed_pieces = records(
        pack_pieces(with_conflicting_columns(pieces_df, "offset"), pool_pieces=600)
    )

    token_ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece["piece"]):
        assert piece["start"] == len(token_ids_by_doc[piece["doc_id"]])
        assert len(piece["ids"]) == 4 * piece["length"] and (
            piece["length"] == 1024 or piece["piece"] == 0
        )
        token_ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert token_ids_by_doc == {
        doc_id: ids_of(text) for doc_id, text in enumerate(texts)
    }

    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) == 1024
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 1024


def test_sequences_respect_document_limit_with_duplicate_and_null_ids(spark, ids_of):
    docs_df = documents(spark, [(7, "ba den")] * 10 + [(None, None)] * 2)
    sequences = records(training_sequences(docs_df, Capacity(tokens=64, documents=4)))
    assert [len(sequence["doc_ids"]) for sequence in sequences] == [4, 4, 4]
    for sequence in sequences:
        encoded_docs = [
            ids_of("ba den" if doc_id else None) for doc_id in sequence["doc_ids"]
        ]
        assert np.frombuffer(sequence["ids"], "<u4").tolist() == sum(encoded_docs, [])
        assert sequence["lengths"] == [len(token_ids) for token_ids in encoded_docs]


@pytest.mark.parametrize(
    "capacity", [Capacity(64, 4, 0.25, (1, 1, 1)), Capacity(64, 8, 0.5, (0.25, 0, 4))]
)
def test_best_fit_minimises_slack_within_all_capacity_limits(capacity):
    lengths = sorted(random.Random(2).choices(range(1, 50), k=300), reverse=True)
    limits = (
        capacity.tokens,
        capacity.documents,
        capacity.attention * capacity.tokens**2,
    )
    sequences = []
    expected = []
    for length in lengths:
        candidates = []
        for index, piece_lengths in enumerate(sequences):
            usage = (
                sum(piece_lengths) + length,
                len(piece_lengths) + 1,
                sum(n * n for n in piece_lengths) + length**2,
            )
            if all(used <= limit for used, limit in zip(usage, limits)):
                slack = sum(
                    weight * (1 - used / limit)
                    for weight, used, limit in zip(capacity.weights, usage, limits)
                )
                candidates.append((slack, index))
        if not candidates:
            sequences.append([])
        _, index = min(candidates, default=(0, len(sequences) - 1))
        expected.append((index, sum(sequences[index])))
        sequences[index].append(length)
    assert list(zip(*best_fit(np.array(lengths), capacity))) == expected


def test_encoder_handles_very_long_whitespace_run(ids_of):
    text = " " * 1_200_000 + "x"
    assert [*BytePairEncoder().encode(text), END_ID] == ids_of(text)


def test_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(str(tokenizer_file(None, "word_bpe_49k.json")))
