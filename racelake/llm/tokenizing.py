"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from racelake.llm.arrays import lengths_to_offsets
from racelake.llm.texts import ByteStringArray

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1 << 20
_LETTERS = ascii_letters.encode()
_PROBE_TEXT = "The Cat's  hat.\nIt is, Élan said,\t3.5 m... Wide., No.1"


class TextEncoder:
    """A serializable tokenizer for Spark tasks. The file is read once and broadcast, so executors need no local copy.

    Set ``uncased_words`` only if the tokenizer discards whitespace, is case-insensitive and never merges a letter
    and a following period or comma into one token. Each worker then caches token ids per word, which gives the
    same result several times faster.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, uncased_words: bool = False
    ) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        if uncased_words:
            tokenizer = _load_tokenizer(tokenizer_json)
            probe = ByteStringArray.of(pa.array([_PROBE_TEXT]))
            if (
                _encode_with_word_cache(tokenizer, {}, probe).data
                != _encode_full_texts(tokenizer, list(probe)).data
            ):
                raise ValueError(
                    f"{path} does not encode words independently of their case and surroundings"
                )
        self._uncased_words = uncased_words
        # Workers reuse a broadcast value across tasks, so anything added to this dict is cached per worker.
        self._state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(self, texts: ByteStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. No special tokens are added."""
        state = self._state.value
        if "tokenizer" not in state:
            state.update(tokenizer=_load_tokenizer(state["definition"]), words={})
        if self._uncased_words:
            encoded = _encode_with_word_cache(state["tokenizer"], state["words"], texts)
        else:
            encoded = _encode_full_texts(state["tokenizer"], list(texts))
        return np.frombuffer(encoded.data, ID_TYPE), encoded.offsets // ID_TYPE.itemsize


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Disable tokenizer parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_full_texts(tokenizer: Tokenizer, texts: list[bytes]) -> ByteStringArray:
    """Tokenize each text and return its token ids packed as bytes."""
    ids = [
        encoding.ids
        for batch in batched(texts, 64)
        for encoding in tokenizer.encode_batch_fast(
            [text.decode(errors="replace") for text in batch], add_special_tokens=False
        )
    ]
    byte_lengths = ID_TYPE.itemsize * np.fromiter(map(len, ids), np.int64)
    return ByteStringArray(
        np.fromiter(chain.from_iterable(ids), ID_TYPE).tobytes(),
        lengths_to_offsets(byte_lengths),
    )


def _encode_with_word_cache(
    tokenizer: Tokenizer, cache: dict[bytes, bytes], texts: ByteStringArray
) -> ByteStringArray:
    punctuation_positions = 1 + np.flatnonzero(
        texts.among(_LETTERS)[:-1] & texts.among(b".,")[1:]
    )
    words, offsets = texts.words(cuts=punctuation_positions)
    dict_encoded = _lowercase_initials(words).to_arrow().dictionary_encode()
    unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)

    if len(cache) > _WORD_CACHE_SIZE:
        cache.clear()
    ids = np.fromiter(map(cache.get, unique_words), object, len(unique_words))
    misses = np.flatnonzero(np.equal(ids, None))
    ids[misses] = np.fromiter(
        _encode_full_texts(tokenizer, unique_words[misses].tolist()),
        object,
        len(misses),
    )
    cache.update(zip(unique_words[misses], ids[misses]))

    ids_per_word = ByteStringArray.of(
        pa.array(ids, pa.large_binary()).take(dict_encoded.indices)
    )
    return ByteStringArray(ids_per_word.data, ids_per_word.offsets[offsets])


def _lowercase_initials(words: ByteStringArray) -> ByteStringArray:
    """Lowercase each word's first letter if it is A-Z and is not followed by a non-ASCII byte.

    The exception is needed because a combining accent may compose with one case of a letter but not the other.
    """
    codes = np.append(words.codes, np.uint8(0))
    word_starts = words.offsets[:-1]
    uppercase_starts = word_starts[
        (codes[word_starts] >= ord("A")) & (codes[word_starts] <= ord("Z"))
    ]
    codes[uppercase_starts[codes[uppercase_starts + 1] < 0x80]] += ord("a") - ord("A")
    return ByteStringArray(codes[:-1].tobytes(), words.offsets)
