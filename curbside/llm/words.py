"""Dictionary-encode the words in a chunk of texts, so each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from curbside.llm.batches import sizes_to_offsets

# An odd 64-bit multiplier for polynomial hashes: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, or other tokens, for a batch of texts."""

    distinct: pa.Array  # the dictionary of unique tokens
    ids: np.ndarray  # all tokens in text order, as indices into ``distinct``
    counts: np.ndarray  # the number of tokens in each text


def split_words(texts: pa.Array) -> TokenizedTexts:
    return dictionary_encode_tokens(pc.ascii_split_whitespace(texts))


def dictionary_encode_tokens(token_lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode per-text token lists, omitting empty strings from the ids and counts."""
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    offsets = sizes_to_offsets(token_lists.value_lengths().to_numpy())
    encoded = tokens.dictionary_encode()
    counts = np.diff(sizes_to_offsets(is_nonempty)[offsets])
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], counts
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + HASH_BASE
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
