"""Byte-level BPE encoding and decoding of a text column."""

from array import array
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from curbside.functions.names import column_named
from curbside.llm.batches import (
    chunk_slices,
    map_chunks,
    cache_per_worker,
    struct_array,
)
from curbside.llm.columns import text_or_empty, with_struct_fields
from curbside.llm.tokens.merge_tree import MergeTree
from curbside.llm.tokens.packed import pack, unpack_lists
from curbside.llm.tokens.vocabularies import read_token_ranks
from curbside.llm.tokens.word_cache import CHUNK_BYTES, WordCache

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids``, matching tiktoken's output without special tokens. Does not shuffle.

    Each match of ``pattern`` is encoded by :class:`MergeTree`. Tokens never cross match boundaries,
    so the encodings can be concatenated. With ``round_trip``, the ids are also decoded in the same
    pass, into the binary column ``decoded``.

    Null and empty texts produce no ids, and texts and matches have no length limit. Rows are
    encoded independently, including duplicates. Existing columns with the output names are
    overwritten; all others pass through, including nulls. Empty input produces empty output.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, partial(_Codec, read_token_ranks(ranks_path), pattern)
    )

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = get_codec().encode(texts)
        decoded = {"decoded": get_codec().decode(ids)} if round_trip else {}
        return struct_array(token_ids=ids, **decoded)

    result_type = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    return with_struct_fields(
        docs, map_chunks(text_or_empty(text_column), encode, result_type, CHUNK_BYTES)
    )


def decode_tokens(
    df: DataFrame, ranks_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into ``decoded``, overwriting it if present. Null arrays give empty bytes.

    The result is binary because a slice of token ids may end partway through a character. An
    out-of-vocabulary id fails the job.
    """
    get_codec = cache_per_worker(
        df.sparkSession, partial(_Codec, read_token_ranks(ranks_path))
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in chunk_slices(batch.value_lengths().to_numpy()):
                yield get_codec().decode(batch[chunk_slice])

    ids = coalesce(column_named(ids_column), F.array())
    return df.withColumn("decoded", arrow_udf(decode, "binary")(ids))


class _Codec:
    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._matches_of = regex.compile(pattern).findall
        self._tree = MergeTree(ranks)
        # Only the default pattern guarantees a match boundary wherever the cache splits the text.
        self._pack = (
            WordCache(self._pack_each) if pattern == SPLIT_PATTERN else self._pack_each
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return unpack_lists(self._pack(texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        # The cast rejects negative ids, which would otherwise index from the end of the table.
        rows = ids.cast(pa.list_(pa.uint32())).to_numpy(zero_copy_only=False)
        return pa.array([self._tree.decode(row) for row in rows], pa.binary())

    def _pack_each(self, texts: pa.Array) -> pa.Array:
        ids, end_offsets = array("I"), []
        for text in texts.to_numpy(zero_copy_only=False):
            for match in map(str.encode, self._matches_of(text)):
                token_id = self._ranks.get(match)
                ids.extend(
                    self._tree.encode(match) if token_id is None else (token_id,)
                )
            end_offsets.append(len(ids))
        return pack(np.array(ids), np.diff(end_offsets, prepend=0))
