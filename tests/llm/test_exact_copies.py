import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from curbside.llm import queries, sql
from curbside.llm.dedup.exact import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
    text_digest,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows

LONG_TEXT = generate_text(100_000, 0)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + n, "hot" + " \n\t"[n % 3] * (1 + n % 2) + "text") for n in range(60)),
    *((200 + n, f"text {n % 40}") for n in range(70)),
    *[(100, "hot text")] * 2,
    *[(300, "repeated row")] * 3,
    (None, "hot text"),
    (None, "only under a null id"),
    (None, "only under a null id"),
    (401, LONG_TEXT),
    (400, LONG_TEXT),
    (402, LONG_TEXT + "!"),
]


def brute_force(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        normalized = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        ids_by_digest[hashlib.sha256(normalized.encode()).hexdigest()].append(doc_id)
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, ids[0], len(ids), not i, digest) for i, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("counters", [1, 4, 1024])
def test_matches_brute_force_for_any_number_of_counters(spark, counters):
    assert_rows_equal(
        find_exact_duplicates(documents(spark, ROWS), counters), brute_force(ROWS)
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests = documents(spark, ROWS).select(
        "doc_id", text_digest().alias("text_sha256")
    )
    assert collect_sorted_rows(
        find_frequent_digests(digests, 4).select("winner.*")
    ) == [(100, 63)]


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    conflicting_cols = {
        name: lit("own")
        for name in ("kept", "winner", "text_sha256", "_DIGEST0", "a.b")
    }
    docs = documents(spark, ROWS).withColumns(conflicting_cols)
    deduplicated_df = drop_exact_duplicates(docs, counters=4)

    assert deduplicated_df.schema.simpleString() == docs.schema.simpleString()
    expected = [(row[0], "own") for row in brute_force(ROWS) if row[3]]
    assert_rows_equal(deduplicated_df.select("doc_id", "_DIGEST0"), expected)


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_sql_and_uses_no_python_udfs(spark, medium_data):
    duplicates_df = queries.exact_copies(spark, medium_data)
    assert_matches_sql(duplicates_df, sql.EXACT_COPIES, medium_data, "documents")
    assert not re.search("Python|Arrow|Pandas", get_query_plan(duplicates_df))
