import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from curbside.llm import queries
from curbside.llm.tokens.byte_pairs import SPLIT_PATTERN, decode_tokens, encode_texts
from curbside.llm.tokens.merge_tree import MergeTree
from curbside.llm.tokens.vocabularies import read_token_ranks, vocabulary_path
from curbside.llm.tokens.word_cache import pretokenize
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, stored_rows
from tests.support import assert_rows_equal, collect_sorted_rows

TEXTS = st.text(max_size=40) | st.text("aeinst .-é語", max_size=80)


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(queries.BYTE_PAIR_RANKS)


@pytest.fixture(scope="module")
def tree(ranks_path):
    return MergeTree(read_token_ranks(ranks_path))


@pytest.fixture(scope="module")
def encode_unsplit(ranks_path):
    return make_tiktoken_encoder(ranks_path, "(?s).+")


def make_tiktoken_encoder(ranks_path, pattern=SPLIT_PATTERN):
    ranks = read_token_ranks(ranks_path)
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS, st.integers(0, 80), st.integers(0, 80))
def test_join_is_associative_and_matches_unsplit_encoding(
    tree, encode_unsplit, text, offset, length
):
    data = text.encode()
    a, b, c = map(
        tree.encode,
        (data[:offset], data[offset : offset + length], data[offset + length :]),
    )
    joined = tree.join(tree.join(a, b), c)
    assert joined == tree.join(a, tree.join(b, c)) == tuple(encode_unsplit(text))
    assert tree.decode(np.array(joined, int)) == data


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text("as'.,1é \n\t\x1c\x85\xa0\u1680\u2003\u3000", max_size=12), min_size=1
    )
)
def test_pretokenize_splits_only_at_match_boundaries(texts):
    find_matches = regex.compile(SPLIT_PATTERN).findall
    for text, parts in zip(
        texts, pretokenize(pa.array(texts)).to_pylist(), strict=True
    ):
        assert [
            match for part in parts for match in find_matches(part)
        ] == find_matches(text)


def test_join_can_change_tokens_far_from_chunk_boundary():
    # Each pair has merge priority over the next, so prepending a letter shifts every later pair.
    letters = bytes(range(65, 105))
    ranks = {bytes([value]): value for value in range(256)}
    ranks |= {letters[i : i + 2]: 256 + i for i in range(39)}
    tree = MergeTree(ranks)
    assert tree.encode(letters[1:])[:-1] == tuple(range(257, 295, 2))
    assert tree.join((65,), tree.encode(letters[1:])) == tuple(range(256, 295, 2))


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, ranks_path):
    long_texts = [
        generate_text(60_000, 0),
        " " + "a" * 100_001,
        generate_text(20_000, 1).replace(" ", ""),
        " " * 5000,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = documents(spark, rows).withColumn("token_ids", lit("replaced"))
    decoded_df = decode_tokens(encode_texts(docs, ranks_path), ranks_path)

    encode = make_tiktoken_encoder(ranks_path)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_rows_equal(decoded_df.select("doc_id", "token_ids", "decoded"), expected)
    assert encode_texts(docs.limit(0), ranks_path).isEmpty()


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, ranks_path):
    df = spark.createDataFrame([(None,), ([-1],)], "token_ids array<int>")
    assert collect_sorted_rows(
        decode_tokens(df.filter("token_ids IS NULL"), ranks_path)
    ) == [(None, b"")]
    with pytest.raises(PythonException):
        decode_tokens(df, ranks_path).collect()


def test_query_matches_tiktoken(spark, medium_data, ranks_path):
    encode = make_tiktoken_encoder(ranks_path)
    expected = []
    for doc_id, text in stored_rows(medium_data, "documents", "doc_id", "text"):
        ids = encode(text)
        digests = (
            hashlib.sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.byte_pair_round_trip(spark, medium_data), expected)
