import zlib
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from curbside.llm import queries
from curbside.llm.tokens.huffman import HuffmanCode, compute_code_lengths
from curbside.llm.tokens.pretrained import tokenize_texts
from curbside.llm.tokens.shard_format import read_shard
from curbside.llm.tokens.shards import read_token_shards, write_token_shards
from curbside.llm.tokens.vocabularies import vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, stored_rows
from tests.support import assert_rows_equal

TOKEN_IDS_SCHEMA = "doc_id long, ids array<int>"


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def serialize_token_ids(ids):
    return np.array(ids or [], "<u4").tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=8), st.integers(3, 6))
def test_code_lengths_are_optimal_within_max_length(counts, max_length):
    counts = np.array(sorted(counts, reverse=True))
    candidates = map(
        np.array, combinations_with_replacement(range(1, max_length + 1), len(counts))
    )
    min_bits = min(
        counts @ candidate for candidate in candidates if (0.5**candidate).sum() <= 1
    )
    lengths = compute_code_lengths(counts, max_length)
    assert lengths.max() <= max_length
    assert (0.5**lengths).sum() == 1
    assert counts @ lengths == min_bits


def test_insufficient_max_code_length_raises():
    with pytest.raises(ValueError, match="9 ids"):
        compute_code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical_and_written_msb_first():
    code = HuffmanCode(np.array([2, 1, 3, 0, 3], np.uint8))
    data, _, _ = code.encode(np.array([0, 1, 2, 4]), np.array([4]), 512)
    assert data.tolist() == [0b10_0_110_11, 0b1_0000000]


def test_blocks_decode_independently_from_checkpoints():
    ids = np.random.default_rng(0).integers(0, 40, 1000)
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 25))
    data, _, checkpoints = code.encode(ids, np.array([1000]), 100)
    decoded = code.decode(data.tobytes(), checkpoints[[7, 2]], np.array([100, 100]))
    assert decoded.tolist() == [*ids[700:800], *ids[200:300]]


@pytest.mark.parametrize("by_word", [False, True])
def test_ids_match_tokenizer_for_edge_case_and_long_texts(
    spark, set_option, tokenize, by_word
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 0), *EDGE_CASE_TEXTS]),
        (None, "one"),
    ]
    docs = documents(spark, rows).withColumn("packed_ids", lit("replaced"))
    tokens = tokenize_texts(docs, vocabulary_path(queries.WORD_TOKENIZER), 2, by_word)
    expected = [(doc_id, serialize_token_ids(tokenize(text))) for doc_id, text in rows]
    assert_rows_equal(tokens.select("doc_id", "packed_ids"), expected)


def make_skewed_rows():
    rng = np.random.default_rng(1)
    sizes = [0, 1, 511, 512, 513, 300_000, *rng.integers(0, 2000, 40)]
    rows = [
        (7 * i - 50, (rng.zipf(1.5, n) % 70_000).tolist()) for i, n in enumerate(sizes)
    ]
    return [*rows, (900, [5, 6]), (900, [5, 6]), (901, None), (None, [9])]


@pytest.mark.parametrize(
    "rows", [make_skewed_rows(), [], [(1, None)], [(1, [4] * 9), (2, [4])]]
)
def test_shards_round_trip_all_ids_in_document_order(spark, tmp_path, rows):
    output_dir = str(tmp_path / "tokens")
    tokens = spark.createDataFrame(rows[::-1], TOKEN_IDS_SCHEMA).withColumn(
        "payload", lit("ignored")
    )
    manifest = write_token_shards(tokens, output_dir, shards=7, ids_column="ids")

    sizes = [len(ids or []) for _, ids in rows]
    expected = [
        (row[0], sum(sizes[:i]), sizes[i], serialize_token_ids(row[1]))
        for i, row in enumerate(rows)
    ]
    assert_rows_equal(read_token_shards(spark, output_dir), expected)
    assert {row.file for row in manifest.collect()} == {
        p.name for p in tmp_path.glob("*/*.bin")
    }


def test_rejects_existing_directory_and_truncated_file(spark, tmp_path):
    tokens = spark.createDataFrame([(1, [1, 2, 3])], TOKEN_IDS_SCHEMA)
    with pytest.raises(FileExistsError):
        write_token_shards(tokens, str(tmp_path), ids_column="ids")

    write_token_shards(tokens, str(tmp_path / "tokens"), ids_column="ids")
    shard_bytes = next(tmp_path.glob("*/*.bin")).read_bytes()
    with pytest.raises(ValueError, match="Not a complete"):
        list(read_shard(pa.BufferReader(shard_bytes[:-1])))


def test_query_matches_tokenizer(spark, medium_data, tokenize):
    expected, offset = [], 0
    for doc_id, text in stored_rows(medium_data, "documents", "doc_id", "text"):
        ids = tokenize(text)
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(serialize_token_ids(ids)))
        )
        offset += len(ids)
    assert_rows_equal(queries.token_shard_round_trip(spark, medium_data), expected)
