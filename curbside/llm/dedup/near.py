"""Near-duplicate detection using LSH banding, b-bit MinHash filtering and exact verification."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, octet_length

from curbside.functions.names import column_named
from curbside.llm.batches import (
    list_array,
    map_chunks,
    sizes_to_offsets,
    parent_indices,
    struct_array,
)
from curbside.llm.columns import text_or_empty, unique_column_name, with_struct_fields
from curbside.llm.dedup.components import connected_components
from curbside.llm.dedup.minhash import MinHash
from curbside.llm.dedup.tiles import connect_within_groups
from curbside.operators.joins import (
    WEIGHT,
    broadcast_if_small,
    key_weight,
    skew_aware_join,
)
from curbside.workspace import materialize, stored_result

SKETCH_TYPE = (
    "n_shingles long, set_digest binary, signature array<long>, bands array<long>"
)
SIGNATURES_PER_BLOCK = 512
TEXTS_PER_BLOCK = 128


@stored_result
def find_near_copies(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Similar texts form connected components. ``component_id`` is the smallest id in a component,
    and that document is kept. Identical shingle sets are deduplicated first. The rest are bucketed
    by LSH band and clustered into candidates by signature. Only candidate texts are read again,
    and within each cluster only edges verified by exact Jaccard similarity are used.

    Null, empty and blank texts have no shingles and never match. Text is never truncated. Ids are
    integers; rows with the same id are treated as one document and kept or dropped together. Rows
    with a null id are excluded from matching, have no component and are kept. Other columns are
    ignored. Empty input produces an empty result.
    """
    node = column_named(id_column).cast("long").alias("node")
    texts = docs.select(node, text_or_empty(text_column).alias("text"))
    sketch = map_chunks(
        col("text"), partial(_compute_sketches, minhash=minhash), SKETCH_TYPE
    )
    sketches = materialize(with_struct_fields(texts, sketch).drop("text"))

    eligible = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    duplicates = _find_identical_sets(eligible)
    distinct = eligible.join(
        broadcast_if_small(duplicates), ["node", "set_digest"], "left_anti"
    )
    edges = _verify_candidates(
        texts, _find_candidate_clusters(distinct, minhash), minhash
    )
    components = connected_components(
        edges.unionByName(duplicates.select("node", "parent"))
    )

    return sketches.join(broadcast_if_small(components), "node", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("parent", "node").alias("component_id"),
        col("parent").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_near_copies`, with their original columns."""
    results = find_near_copies(docs, minhash, id_column, text_column)
    drop_id_col = unique_column_name(docs, "loser")
    drop_ids = results.filter(~col("kept")).select(col("doc_id").alias(drop_id_col))
    return docs.join(
        broadcast_if_small(drop_ids),
        column_named(id_column) == col(drop_id_col),
        "anti",
    )


def _compute_sketches(texts: pa.Array, minhash: MinHash) -> pa.StructArray:
    shingle_sets = minhash.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    minima = minhash.minima(shingle_sets)

    def to_list_array(rows: np.ndarray) -> pa.ListArray:
        return list_array(sizes_to_offsets((sizes > 0) * rows.shape[1]), rows.ravel())

    return struct_array(
        n_shingles=sizes,
        set_digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        signature=to_list_array(minhash.signatures(minima)),
        bands=to_list_array(minhash.band_keys(minima)),
    )


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return ``node`` and ``set_digest`` of duplicate sets, with the smallest id as ``parent``."""
    groups = sketches.groupBy("set_digest").agg(
        F.min("node").alias("parent"), key_weight()
    )
    groups = materialize(groups.filter(col(WEIGHT) > 1))
    members = skew_aware_join(
        sketches.select("node", "set_digest"), groups, ["set_digest"]
    )
    return materialize(members.filter(col("node") != col("parent")))


@stored_result
def _find_candidate_clusters(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Cluster by LSH band and estimated similarity into ``node``, ``group`` and ``signature``."""
    signatures = sketches.select("node", "signature").distinct()
    signature_bytes = lit(minhash.permutations * minhash.bits // 8).alias("bytes")
    components = connect_within_groups(
        sketches.select(explode("bands").alias("group"), "node", signature_bytes),
        signatures,
        partial(_SignatureMatcher, minhash),
        SIGNATURES_PER_BLOCK,
    )
    roots = components.select(col("parent").alias("node"), "parent").distinct()
    return signatures.join(components.unionByName(roots).toDF("node", "group"), "node")


def _verify_candidates(
    texts: DataFrame, clusters: DataFrame, minhash: MinHash
) -> DataFrame:
    candidates = texts.join(broadcast_if_small(clusters), "node").distinct()
    candidates = materialize(candidates.withColumn("bytes", octet_length("text")))
    return connect_within_groups(
        candidates.select("group", "node", "bytes"),
        candidates.select("node", "signature", "text"),
        partial(_JaccardMatcher, minhash),
        TEXTS_PER_BLOCK,
    )


class _SignatureMatcher:
    """Matches rows whose estimated similarity is high enough to make them candidates."""

    def __init__(self, minhash: MinHash, rows: pa.RecordBatch):
        self._minhash = minhash
        self._signatures = rows["signature"].flatten().to_numpy().reshape(len(rows), -1)

    def screen(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        estimates = self._minhash.estimate(
            self._signatures[rows], self._signatures[other_rows]
        )
        return estimates >= self._minhash.lowest_estimate

    def confirm(self, row: int, other_row: int) -> bool:
        return True


class _JaccardMatcher(_SignatureMatcher):
    """Matches rows that pass both the signature filter and the exact Jaccard check.

    Each shingle set is also hashed into a parity bitmap. The Hamming distance between two bitmaps
    is a lower bound on the size of the sets' symmetric difference, so a vectorized check prunes
    most pairs just below the threshold with no false negatives.
    """

    def __init__(self, minhash: MinHash, rows: pa.RecordBatch):
        super().__init__(minhash, rows)
        self._sets = minhash.shingle_sets(rows["text"])
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        shingles = np.concatenate(self._sets)
        bitmap_words = int(self._sizes.mean()) // 8 + 1
        self._parities = np.zeros((len(rows), bitmap_words), np.uint64)
        slots = parent_indices(self._sizes) * bitmap_words + (
            (shingles >> 6) % bitmap_words
        ).view(np.int64)
        np.bitwise_xor.at(self._parities.ravel(), slots, 1 << (shingles & 63))

    def screen(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        hamming = np.bitwise_count(
            self._parities[rows] ^ self._parities[other_rows]
        ).sum(axis=1)
        total_size = self._sizes[rows] + self._sizes[other_rows]
        percent = self._minhash.percent
        is_candidate = (100 + percent) * hamming <= (100 - percent) * total_size
        is_candidate[is_candidate] = super().screen(
            rows[is_candidate], other_rows[is_candidate]
        )
        return is_candidate

    def confirm(self, row: int, other_row: int) -> bool:
        return self._minhash.are_similar(self._sets[row], self._sets[other_row])
