"""Tokenize text with a pretrained tokenizer file from the ``tokenizers`` library."""

from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from curbside.llm.batches import map_chunks, cache_per_worker
from curbside.llm.columns import text_or_empty
from curbside.llm.tokens.packed import ID_TYPE, pack
from curbside.llm.tokens.word_cache import CHUNK_BYTES, WordCache


def tokenize_texts(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int | None = None,
    by_word: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``packed_ids``: each text's ids without special tokens, followed by ``eos_id``.

    ``by_word`` caches token ids per word in a :class:`WordCache`. Enable it only if the tokenizer
    splits on and discards whitespace, and also splits between a letter and a comma or full stop.

    Null and empty texts get only ``eos_id``. Texts are never truncated, regardless of the tokenizer
    file's settings. Rows are encoded independently, and other columns pass through.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(_build_encoder, definition, by_word)
    )
    ids = map_chunks(
        text_or_empty(text_column),
        lambda texts: get_encoder()(texts),
        "binary",
        CHUNK_BYTES,
    )
    eos_bytes = np.array([] if eos_id is None else [eos_id], ID_TYPE).tobytes()
    return docs.withColumn("packed_ids", concat(ids, lit(eos_bytes)))


def _build_encoder(definition: str, by_word: bool) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode, add_special_tokens=False)

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids = [encode(text).ids for text in texts.to_pylist()]
        return pack(
            np.fromiter(chain.from_iterable(ids), ID_TYPE), np.array([*map(len, ids)])
        )

    def encode_words(words: pa.Array) -> pa.Array:
        trimmed = pc.ascii_ltrim(words, " ").to_numpy(zero_copy_only=False)
        encoding = encode(trimmed.tolist(), is_pretokenized=True)
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pack(np.array(encoding.ids, ID_TYPE), counts)

    return WordCache(encode_words) if by_word else encode_texts
