"""Locate tokenizer files and encode text with the `tokenizers` library."""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lodgeline.errors import LodgelineError
from lodgeline.llm.arrays import to_lists

# Detects whether a tokenizer is byte-level, ignores case and whitespace, and splits punctuation from words.
_PROBE_TEXT = "It's  a Probe,\nin TWO\tlines; Été größer 中文 no more!!"

# Byte-level vocabularies map bytes that aren't printable in Latin-1 to code points starting at 256.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)}


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a file in `folder`, defaulting to `TOKENIZER_DIR`. Executors don't need the file."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise LodgelineError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return Path(folder) / name


def _encode_per_text(
    texts: pa.Array, encode: Callable[[str], list[int]]
) -> pa.ListArray:
    token_ids, bounds = array("I"), array("q", [0])
    for text in texts.to_numpy(zero_copy_only=False):
        token_ids.fromlist(encode(text))
        bounds.append(len(token_ids))
    return to_lists(np.asarray(token_ids), np.asarray(bounds))


def _encode_per_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct word only once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    encoded = encode_words(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(word_lists.offsets), encoded.values
    )


class TextEncoder:
    """Encodes text with a `tokenizers` file. Special tokens are not added, and their strings are treated as plain text.

    If the tokenizer operates only on lowercased words, each distinct word in a batch is encoded once, which gives
    the same token ids several times faster.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        # The BPE word cache outlives the model, so workers would leak memory with every task that loads one.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def sees_only_words(self) -> bool:
        """Whether word-by-word encoding gives the same token ids as encoding the full text."""
        return self._by_words(pa.array([_PROBE_TEXT])).to_pylist() == [
            self._ids(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of uint32 token ids for each text."""
        return (
            self._by_words(texts)
            if self.sees_only_words
            else _encode_per_text(texts, self._ids)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            # Alphabetic words can go directly to the model. Only capital sigma is lowercased differently by Python.
            lowercased = word.lower()
            if (
                not lowercased.isalpha()
                or "Σ" in word
                or not unicodedata.is_normalized("NFC", word)
            ):
                return self._ids(word)
            symbols = (
                lowercased
                if lowercased.isascii()
                else lowercased.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            )
            return [token.id for token in tokenize(symbols)]

        def normalize_and_encode(words: pa.Array) -> pa.ListArray:
            lowercased = pc.if_else(
                pc.string_is_ascii(words), pc.ascii_lower(words), words
            )
            pretokenized = pc.replace_substring_regex(
                lowercased, r"(\p{Ll})([[:punct:]]+)$", r"\1 \2"
            )
            return _encode_per_word(
                pretokenized,
                lambda distinct_words: _encode_per_text(distinct_words, encode_word),
            )

        return _encode_per_word(texts, normalize_and_encode)
