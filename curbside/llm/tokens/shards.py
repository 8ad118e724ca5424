"""Write and read a tokenized corpus as Huffman-encoded shards sorted by document id."""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, coalesce, col, lit, xxhash64

from curbside.functions.names import column_named
from curbside.llm.batches import chunk_slices, list_array, sizes_to_offsets
from curbside.llm.tokens.huffman import HuffmanCode, block_sizes, compute_code_lengths
from curbside.llm.tokens.packed import ID_TYPE, split_bytes, unpack
from curbside.llm.tokens.shard_format import read_shard, write_shard
from curbside.workspace import (
    resolve_hadoop_path,
    materialize,
    create_step_dir,
    get_task_filesystem,
    working_files,
)

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, start long"
CODED_SCHEMA = "doc_id long, n_tokens long, payload binary, checkpoints array<long>"
DECODED_SCHEMA = "doc_id long, start long, n_tokens long, packed_ids binary"


def write_token_shards(
    tokens: DataFrame,
    output_dir: str,
    max_code_length: int = 18,
    block_tokens: int = 512,
    shards: int | None = None,
    id_column: str = "doc_id",
    ids_column: str = "packed_ids",
) -> DataFrame:
    """Write token shards sorted by document id to a new ``output_dir`` and return the manifest.

    ``ids_column`` holds arrays of token ids, or ids packed as in :mod:`curbside.llm.tokens.packed`.
    One Huffman code is built from corpus-wide token frequencies. Documents are encoded before
    sorting, so only compressed data is shuffled. Each shard is written to a temporary file and
    renamed on completion, and the manifest is written last, so task retries and job failures never
    expose a partial corpus. At most ``shards`` files are written; by default they are sized like
    any other shuffle partition.

    Documents may be of any length, and null token ids are treated as an empty document. Rows with
    duplicate document ids are all written, ordered by payload hash, and null document ids sort
    last. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = tokens.sparkSession
    filesystem, path = resolve_hadoop_path(spark, output_dir)
    if filesystem.exists(path):
        raise FileExistsError(
            f"{output_dir} exists; token files need a folder of their own"
        )

    with working_files():
        encoded_path = f"{create_step_dir(spark)}/coded"
        with working_files():
            docs = materialize(_normalize_token_ids(tokens, id_column, ids_column))
            code_lengths = compute_code_lengths(
                _count_token_frequencies(docs), max_code_length
            )
            _encode(docs, code_lengths, block_tokens).write.parquet(
                encoded_path, compression="none"
            )

        sort_keys = (asc_nulls_last("doc_id"), xxhash64("payload"), "n_tokens")
        sorted_docs = (
            spark.read.schema(CODED_SCHEMA)
            .parquet(encoded_path)
            .repartitionByRange(*([shards] if shards else []), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        # An unpartitioned window is safe here because there is only one row per shard.
        start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        shard_stats = _write_files(sorted_docs, output_dir, code_lengths, block_tokens)
        shard_stats.withColumn("start", start_offset).write.parquet(
            f"{output_dir}/{MANIFEST}"
        )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read each shard's file name, document count, token count and starting token offset."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{shard_dir}/{MANIFEST}")


def read_token_shards(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``packed_ids``."""
    filesystem, root = get_task_filesystem(spark, shard_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{shard['file']}") as file:
                yield from read_shard(file, shard["start"])

    manifest = read_manifest(spark, shard_dir)
    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return partitioned_by_file.mapInArrow(read_partition, DECODED_SCHEMA)


def _normalize_token_ids(
    tokens: DataFrame, id_column: str, ids_column: str
) -> DataFrame:
    docs = tokens.select(
        column_named(id_column).cast("long").alias("doc_id"),
        column_named(ids_column).alias("ids"),
    )
    empty_ids = lit(b"") if dict(docs.dtypes)["ids"] == "binary" else array()
    return docs.withColumn("ids", coalesce("ids", empty_ids))


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, flattened token ids and per-document token counts of each chunk."""
    for batch in batches:
        doc_ids, ids = batch["doc_id"], batch["ids"]
        if pa.types.is_list(ids.type):
            counts = ids.value_lengths().to_numpy().astype(np.int64)
            for rows in chunk_slices(counts * ID_TYPE.itemsize):
                yield doc_ids[rows], ids[rows].flatten().cast(
                    pa.uint32()
                ).to_numpy(), counts[rows]
        else:
            for rows in chunk_slices(pc.binary_length(ids).to_numpy()):
                yield doc_ids[rows], *unpack(ids[rows])


def _count_token_frequencies(docs: DataFrame) -> np.ndarray:
    """Count each token id, pre-aggregating per partition. The vocabulary bounds the result size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for _, ids, _ in _iter_token_chunks(batches):
            previous_total = total
            total = np.bincount(ids, minlength=len(total))
            total[: len(previous_total)] += previous_total
        yield pa.record_batch({"id": np.flatnonzero(total), "n": total[total > 0]})

    totals = (
        docs.mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    ids, sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = sums
    return counts


def _encode(docs: DataFrame, code_lengths: np.ndarray, block_tokens: int) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(code_lengths)
        for doc_ids, ids, counts in _iter_token_chunks(batches):
            data, sizes, checkpoints = codec.encode(ids, counts, block_tokens)
            block_counts, _ = block_sizes(counts, block_tokens)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": counts,
                    "payload": split_bytes(data, sizes),
                    "checkpoints": list_array(
                        sizes_to_offsets(block_counts), checkpoints
                    ),
                }
            )

    return docs.mapInArrow(encode_partition, CODED_SCHEMA)


def _write_files(
    encoded_docs: DataFrame,
    output_dir: str,
    code_lengths: np.ndarray,
    block_tokens: int,
) -> DataFrame:
    """Write each non-empty partition as one shard and return a row of metadata per shard."""
    filesystem, root = get_task_filesystem(encoded_docs.sparkSession, output_dir)
    filesystem.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        name = f"tokens-{TaskContext.get().partitionId():08d}.bin"
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file:
            n_docs, n_tokens = write_shard(
                file, chain([first], batches), code_lengths, block_tokens
            )
        filesystem.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )

    return encoded_docs.mapInArrow(
        write_partition, "file string, n_docs long, n_tokens long"
    )
