"""Batch tokenization that encodes each distinct word only once."""

import json
import os
from collections.abc import Iterator, Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from runledger.llm.arrays import (
    IS_DIGIT,
    IS_LETTER,
    binary_array,
    sizes_to_offsets,
    flatten_texts,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BYTES = np.arange(256)
_IS_ALPHANUMERIC = (IS_LETTER | IS_DIGIT) & (_BYTES < 0x80)
_IS_WORD_DELIMITER = np.isin(_BYTES, list(b",.;:!?\n"))
# Bytes that never start a whitespace character. Non-ASCII whitespace starts with one of the four excluded bytes.
_IS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_WORDS_PER_CALL = 64

# Latin, Greek or Cyrillic letters, with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ѿ]*$"
# A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to code points from 256 up.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_CHARACTERS = np.where(
    _IS_PRINTABLE, _BYTES, 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")


def read_tokenizer(path: str | None = None) -> str:
    """Read a `tokenizers` JSON definition, defaulting to the byte-level tokenizer in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Produces the same token ids as tokenizing each full text, without adding special tokens.

    A byte-level tokenizer never merges across a space before a visible character, nor between a letter
    and the punctuation after it. Texts are split at these boundaries and each distinct word is tokenized
    once, which is about five times as fast. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))

    def encode(self, texts: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Yield a uint32 array of token ids for each text in the input arrays."""
        if self._token_bytes is None:
            for text in pa.chunked_array(texts):
                yield np.array(
                    self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                    "<u4",
                )
            return
        words, word_offsets = zip(*map(_pretokenize, texts))
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        encoded_words = self._encode_words(words.dictionary)
        for start, offsets in zip(
            sizes_to_offsets([offsets[-1] for offsets in word_offsets]), word_offsets
        ):
            data, byte_offsets = flatten_texts(
                encoded_words.take(words.indices.slice(start, offsets[-1]))
            )
            yield from np.split(data.view("<u4"), byte_offsets[offsets[1:-1]] // 4)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Word boundaries are recovered from the token lengths."""
        words = words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        other_words = words.filter(~is_plain)
        plain_words = words.filter(is_plain)
        ids = np.fromiter(
            chain(self._other_ids(other_words), self._plain_ids(plain_words)), "<u4"
        )
        order = np.argsort(is_plain, kind="stable")
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            flatten_texts(words.take(order))[1],
        )
        return binary_array(ids, 4 * token_offsets).take(np.argsort(order))

    def _plain_ids(self, words: pa.Array) -> Iterator[int]:
        """Encode words that need no further pre-tokenization by calling the tokenizer's model directly."""
        data, offsets = flatten_texts(words)
        byte_chars = _BYTE_CHARACTERS[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        return (
            token.id
            for start, end in pairwise(offsets.tolist())
            for token in tokenize(byte_chars[start:end])
        )

    def _other_ids(self, words: pa.Array) -> Iterator[int]:
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            yield from self._tokenizer.encode(
                list(batch), is_pretokenized=True, add_special_tokens=False
            ).ids


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None unless splitting into words is known to be safe."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    added_texts = pa.array([token["content"] for token in added_tokens], pa.string())
    if (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        != ("ByteLevel", True, False)
        or config["normalizer"]
        or model.get("type") != "BPE"
        or any(
            model.get(name)
            for name in ("continuing_subword_prefix", "end_of_word_suffix", "dropout")
        )
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            token[name]
            for token in added_tokens
            for name in ("lstrip", "rstrip", "single_word")
        )
        or pc.match_substring_regex(added_texts, _PLAIN_WORD_PATTERN).true_count
        or len(_pretokenize(added_texts)[0]) > len(added_texts)
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words. Return the flattened words and the offsets that delimit each text's words."""
    data, text_offsets = flatten_texts(texts)
    current_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (current_bytes == ord(" ")) & _IS_VISIBLE.take(next_bytes)
    is_boundary[1:-1] |= _IS_ALPHANUMERIC.take(current_bytes) & _IS_WORD_DELIMITER.take(
        next_bytes
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)
