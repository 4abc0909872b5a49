"""Byte-level BPE encoding with a vocabulary loaded from a ``tokenizers`` JSON file."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The regex that the byte-level pre-tokenizer uses to split text before applying merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_file(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a tokenizer file, or set TOKENIZER_DIR to a folder with {default_name}."
        )
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


class BytePairEncoder:
    """A BPE encoder whose output exactly matches ``tokenizers`` with ``add_special_tokens=False``.

    Merges are applied with ``tiktoken``, which is five times faster. The file is read once on the
    driver, and its content is serialised with the tasks.
    """

    def __init__(self, path: str | None = None):
        self._definition = tokenizer_file(path, DEFAULT_VOCABULARY).read_text(
            encoding="utf-8"
        )
        definition = json.loads(self._definition)
        if not _is_plain_byte_level(definition):
            raise ValueError(
                "The tokenizer must be a byte-level BPE without a normaliser, with ids in merge order."
            )
        char_to_byte = _byte_alphabet()
        vocabulary = definition["model"]["vocab"]
        added_tokens = definition["added_tokens"]
        self._special = [token["content"] for token in added_tokens]
        regular_tokens = vocabulary.keys() - self._special
        self._ranks = {
            bytes(map(char_to_byte.get, token)): vocabulary[token]
            for token in regular_tokens
        }
        self.size = 1 + max(
            *vocabulary.values(), *(token["id"] for token in added_tokens)
        )

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids."""
        if not any(token in text for token in self._special):
            try:
                return self._fast.encode(text, disallowed_special=())
            except ValueError:
                pass  # tiktoken's regex fails on a million consecutive spaces, so fall back to tokenizers.
        return self._general.encode(text, add_special_tokens=False).ids

    def encode_words(self, words: list[str]) -> np.ndarray:
        """Encode words that contain no spaces, prefixing each with a space; see ``opens_word``.

        Special tokens are encoded as plain text.
        """
        ids = self._fast.encode_to_numpy(" ".join(["", *words]), disallowed_special=())
        if self.opens_word[ids].sum() == len(words):
            return ids
        # Other whitespace merged with the space between two words, so encode each word separately.
        return np.concatenate(
            [
                self._fast.encode_to_numpy(" " + word, disallowed_special=())
                for word in words
            ]
        )

    @cached_property
    def opens_word(self) -> np.ndarray:
        """A boolean mask, indexed by token id, of the tokens that start with a space."""
        return np.isin(
            np.arange(self.size),
            [rank for token, rank in self._ranks.items() if token.startswith(b" ")],
        )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_pairs",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or definition["normalizer"]
    ):
        return False
    ranks = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return (
        ranks == sorted(ranks)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest are numbered from 256."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
