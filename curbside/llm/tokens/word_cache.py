"""Cache token ids per word to avoid tokenizing the same word repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbside.llm.batches import list_array, sizes_to_offsets
from curbside.llm.tokens.packed import concat_bytes, split_bytes
from curbside.llm.words import dictionary_encode_tokens

# Every chunk requires a full scan of the cache, so chunks are larger than usual here.
CHUNK_BYTES = 6 << 20
MEMORY_BYTES = 48 << 20
WORDS_PER_CALL = 1024
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class WordCache:
    """Per-word cache for an encoder that maps strings to packed token ids.

    The encoder must split at every boundary that :func:`pretokenize` does. Entries are added up to
    the memory limit and never evicted, since frequent words appear early.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._packed = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = dictionary_encode_tokens(pretokenize(texts))
        packed = self._look_up(words.distinct).take(words.ids)
        return pc.binary_join(list_array(sizes_to_offsets(words.counts), packed), b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices.drop_null()] = np.flatnonzero(
            match_indices.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        batches = (
            misses[i : i + WORDS_PER_CALL]
            for i in range(0, len(misses), WORDS_PER_CALL)
        )
        packed = pa.concat_arrays([self._packed, *map(self._encode, batches)])
        if self._words.nbytes + misses.nbytes + packed.nbytes <= MEMORY_BYTES:
            self._words, self._packed = pa.concat_arrays([self._words, misses]), packed
        return packed.take(cache_indices)


def pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into pre-tokens that concatenate back to the original text.

    Splits occur before a space that precedes a word, on both sides of a newline that precedes a
    word, and between a lowercase ASCII letter and a comma or full stop.
    """
    data = np.frombuffer(concat_bytes(texts), np.uint8)
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True

    current_byte, next_byte = data[:-1], data[1:]
    precedes_word = (next_byte > ord(" ")) & ~is_split[1:-1]
    for lead_byte in UNICODE_SPACE_LEAD_BYTES:
        precedes_word &= next_byte != lead_byte
    newline_split = (current_byte == ord("\n")) & precedes_word
    is_letter = (current_byte >= ord("a")) & (current_byte <= ord("z"))

    is_split[:-2] |= newline_split | ((current_byte == ord(" ")) & precedes_word)
    is_split[1:-1] |= newline_split | (
        is_letter & ((next_byte == ord(",")) | (next_byte == ord(".")))
    )
    split_offsets = np.flatnonzero(is_split)
    pretokens = split_bytes(data, np.diff(split_offsets)).view(pa.string())
    return list_array(split_offsets.searchsorted(offsets), pretokens)
