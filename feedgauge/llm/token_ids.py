"""Token id encoding from a ``tokenizers`` file, with a per-word cache to avoid re-encoding."""

from __future__ import annotations

from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID = np.dtype("<u4")

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
# A rare word used as a delimiter, to recover word boundaries when encoding many in one call.
_WORD_SEPARATOR = "^"
_PROBE_TEXT = " It's 42,\tor\n\nsomething  ELSE entirely! é ́x "


class TokenEncoder:
    """Encoder that exactly matches ``Tokenizer.encode`` with no special tokens, truncation or padding.

    A probe text checks whether the tokenizer drops whitespace and encodes words independently.
    If so, only words missing from a bounded cache are tokenized. Otherwise, whole texts are
    passed to the tokenizer.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        self._divider = self._ids(_WORD_SEPARATOR)
        self._by_word = (
            per_word_ids == self._ids(_PROBE_TEXT) and len(self._divider) == 1
        )
        self._cache = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()
        self._cache_bytes = cache_bytes

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._by_word:
            return [np.array(self._ids(text), TOKEN_ID) for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        text_offsets = ids.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        flat_ids = ids.values.to_numpy()
        return [flat_ids[start:end] for start, end in pairwise(text_offsets)]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the given distinct words, encoding and caching any misses."""
        # Build the hash table on the few input words and probe with the cache; the reverse is slower.
        word_indices = pc.index_in(self._cache["word"], words).fill_null(-1).to_numpy()
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        new_words = words.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = self._cache.num_rows + np.arange(len(new_words))
        if len(new_words):
            word_batches = batched(
                new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            )
            new_ids = pa.concat_arrays(
                [self._encode_words(batch) for batch in word_batches]
            )
            new_entries = pa.table({"word": new_words, "ids": new_ids})
            self._cache = pa.concat_tables([self._cache, new_entries])
        ids = self._cache["ids"].take(cache_rows).combine_chunks()
        if self._cache.nbytes > self._cache_bytes:
            self._cache = pa.table({"word": words, "ids": ids})
        return ids

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        ids = np.array(
            self._ids(f" {_WORD_SEPARATOR} ".join(["", *words, ""])), TOKEN_ID
        )
        separator_indices = np.flatnonzero(ids == self._divider[0])
        if len(separator_indices) != len(words) + 1:
            return pa.array(map(self._ids, words), pa.list_(pa.uint32()))
        offsets = (separator_indices - np.arange(len(separator_indices))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))
