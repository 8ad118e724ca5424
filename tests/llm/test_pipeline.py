from pyspark.sql.functions import lit

import corpus_pipeline
from curbside.llm.queries import BYTE_PAIR_RANKS
from curbside.llm.tokens.byte_pairs import decode_tokens
from curbside.llm.tokens.vocabularies import vocabulary_path
from curbside.workspace import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, mutate_text, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

CLEAN_DOCS = [
    (1, generate_text(200, 1), "a"),
    (2, generate_text(200, 2), "b"),
    (None, generate_text(20_000, 3), None),
]
NEAR_DUPLICATE = (3, mutate_text(generate_text(200, 1), 2, 0), "a")
EXACT_DUPLICATES = [(4, generate_text(200, 2).replace(" ", "\t"), "a"), CLEAN_DOCS[0]]
LOW_QUALITY_DOCS = [
    (10 + n, text, "a") for n, text in enumerate([*EDGE_CASE_TEXTS, "spam " * 100])
]


def test_each_stage_processes_previous_stage_output(spark):
    conflicting_columns = {
        name: lit("own") for name in ("kept", "node", "size", "n_tokens")
    }
    docs = documents(
        spark, [*CLEAN_DOCS, NEAR_DUPLICATE, *EXACT_DUPLICATES, *LOW_QUALITY_DOCS]
    ).withColumns(conflicting_columns)
    schema = docs.schema.simpleString()
    ids_by_stage = []
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, ""))
        assert docs.schema.simpleString() == schema
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]
        )
    assert ids_by_stage == [
        [None, 1, 1, 2, 3, 4],
        [None, 1, 2, 3],
        [None, 1, 2],
        [None, 1, 1, 1, 2, 2, 2],
    ]

    texts = {doc_id: text.encode() for doc_id, text, _ in CLEAN_DOCS}
    decoded_df = decode_tokens(
        encode(spark, docs, ""), vocabulary_path(BYTE_PAIR_RANKS)
    )
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, texts[doc_id]) for doc_id in ids_by_stage[-1]],
    )


def test_low_quality_corpus_returns_empty_result(spark, tmp_path):
    documents(spark, LOW_QUALITY_DOCS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.columns == [
        "doc_id",
        "source",
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    ]
    assert encoded_df.isEmpty()
