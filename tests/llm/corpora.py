"""Small synthetic text corpora for tests."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows_equal, collect_sorted_rows

SYLLABLES = "ka lo mi ter an us ve dor pli é sch ñu ri ton be at".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords\n",
    "no\xa0break\u2003space\x85and\x1cseparators\x00stay inside a word",
    "İstanbul STRASSE ß ǅ J\u030c ΟΔΟΣ e\u0301 \u0301x",
    "日本語のテキスト 🙂🙂 👩‍👩‍👧 ١٢٣",
    "it's they're we'll 'tis x'S   \n\n  end  ",
    "<|endoftext|> a<|startoftext|>b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(num_words: int, seed: int) -> str:
    rng = Random(seed)
    lengths = rng.choices(range(1, 5), k=num_words)
    return " ".join("".join(rng.choices(SYLLABLES, k=length)) for length in lengths)


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and an optional ``source``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        num_partitions
    )


def stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def assert_matches_sql(
    actual: DataFrame, query: str, data_dir: str, table: str
) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(query).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_sorted_rows(expected))
