"""Exact top-k cosine similarity search without a row-level cross join.

Vectors are in the ``embedding`` column: dense as an array of numbers, or sparse as a map from
term to weight. Tasks multiply tiles of questions (query vectors) by tiles of items and emit only
the top candidates per question, which Spark then merges.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from curbside.operators.clustering import as_matrix
from curbside.operators.joins import broadcast_if_small
from curbside.operators.ranking import top_per_group
from curbside.workspace import materialize

EMBEDDING = "embedding"
CELL = "cell_no"

# Maximum number of vector entries to broadcast, and the target size of one side of a block.
MAX_BLOCK_ENTRIES = 4_000_000
_TILE_QUESTIONS = 256
_TILE_ITEMS = 512
_TILE_ENTRIES = 4_000_000
_TIE_DECIMALS = 9


def find_nearest_neighbours(
    questions: DataFrame,
    items: DataFrame,
    k: int,
    question_id: str,
    item_key: Sequence[str],
) -> DataFrame:
    """Return each question's ``k`` nearest items, with their columns, ``score`` and ``hit_rank``.

    Ties at nine decimals are broken by ``item_key``. Empty and all-zero vectors match nothing. If
    both tables have a ``cell_no``, a question is only compared with items in its assigned cells.

    Questions within the size limit are broadcast to avoid shuffling the items. Otherwise both
    sides are split into blocks of bounded size, and each task gets one block of each.
    """
    if CELL not in questions.columns or CELL not in items.columns:
        questions = questions.withColumn(CELL, lit(0))
        items = items.withColumn(CELL, lit(0))
    has_embedding = size(EMBEDDING) > 0
    questions = questions.select(question_id, CELL, EMBEDDING).where(has_embedding)
    items = items.where(has_embedding)

    schema = StructType(
        [questions.schema[question_id], *items.drop(CELL, EMBEDDING).schema]
    )
    schema = schema.add("score", "double").add("_level", "double").toNullable()
    search = _TopKSearch(k, question_id, tuple(item_key), to_arrow_schema(schema))

    num_entries = questions.agg(F.sum(size(EMBEDDING))).first()[0] or 0
    compare = (
        _compare_broadcast if num_entries <= MAX_BLOCK_ENTRIES else _compare_blocks
    )
    candidates = compare(questions, items, search, schema)
    order_by = [desc("_level"), *item_key]
    return top_per_group(candidates, [question_id], order_by, k, "hit_rank").drop(
        "_level"
    )


@dataclass(frozen=True)
class _TopKSearch:
    k: int
    question_id: str
    item_key: tuple[str, ...]
    schema: pa.Schema

    def candidates(
        self, questions: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a small superset of each question's top-k items in ``batches``."""
        tiles_by_cell = {}
        for cell in pc.unique(questions[CELL]).to_pylist():
            cell_questions = questions.filter(
                pc.equal(questions[CELL], cell)
            ).combine_chunks()
            tiles_by_cell[cell] = [
                (tile, np.full(tile.num_rows, -2.0))
                for tile in cell_questions.to_batches(_TILE_QUESTIONS)
            ]
        for batch in batches:
            for cell, items in self._item_tiles(batch):
                for tile, thresholds in tiles_by_cell.get(cell, ()):
                    yield from self._best(tile, items, thresholds)

    def _item_tiles(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield each cell's items in key order, copying only one tile at a time."""
        sort_indices = pc.sort_indices(
            batch, [(name, "ascending") for name in self.item_key]
        )
        cells = batch[CELL].take(sort_indices)
        for cell in pc.unique(cells).to_pylist():
            row_indices = sort_indices.filter(pc.equal(cells, cell))
            for start in range(0, len(row_indices), _TILE_ITEMS):
                yield cell, batch.take(row_indices.slice(start, _TILE_ITEMS))

    def _best(
        self, questions: pa.RecordBatch, items: pa.RecordBatch, thresholds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each question's top-k candidates and update ``thresholds`` in place.

        ``thresholds`` holds, per question, a rounded score that ``k`` earlier items have reached.
        """
        vectors = questions[EMBEDDING]
        terms = (
            pc.unique(_flatten_sparse_vectors(vectors)[1])
            if pa.types.is_map(vectors.type)
            else None
        )
        question_matrix = _to_normalized_matrix(vectors, terms)
        row_indices = np.arange(questions.num_rows)
        tile_size = max(1, _TILE_ENTRIES // max(question_matrix.shape))
        for start in range(0, items.num_rows, tile_size):
            tile = items.slice(start, tile_size)
            scores = question_matrix @ _to_normalized_matrix(tile[EMBEDDING], terms).T
            rounded_scores = np.nan_to_num(
                scores.round(_TIE_DECIMALS), copy=False, nan=-np.inf
            )
            for _ in range(self.k):
                # Items are sorted by key and argmax returns the first maximum, so keys break ties.
                top_indices = rounded_scores.argmax(axis=1)
                top_scores = rounded_scores[row_indices, top_indices]
                rounded_scores[row_indices, top_indices] = -np.inf
                selected = row_indices[top_scores >= thresholds]
                if not len(selected):
                    break
                columns = (
                    tile.drop_columns([CELL, EMBEDDING])
                    .take(top_indices[selected])
                    .columns
                )
                question_ids = questions[self.question_id].take(selected)
                yield pa.record_batch(
                    [
                        question_ids,
                        *columns,
                        scores[selected, top_indices[selected]],
                        top_scores[selected],
                    ],
                    schema=self.schema,
                )
            np.maximum(thresholds, top_scores, out=thresholds)


def _compare_broadcast(
    questions: DataFrame, items: DataFrame, search: _TopKSearch, schema: StructType
) -> DataFrame:
    questions_bc = items.sparkSession.sparkContext.broadcast(questions.toArrow())
    return items.mapInArrow(
        lambda batches: search.candidates(questions_bc.value, batches), schema
    )


def _compare_blocks(
    questions: DataFrame, items: DataFrame, search: _TopKSearch, schema: StructType
) -> DataFrame:
    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        num_blocks = ceil(F.sum(size(EMBEDDING)) / MAX_BLOCK_ENTRIES)
        return df.groupBy(CELL).agg(num_blocks.alias(count_col))

    def hash_to_block(count_col: str, *keys: str) -> Column:
        return pmod(xxhash64(*keys), col(count_col))

    def explode_block_ids(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    question_blocks = count_blocks(questions, "_question_blocks")
    item_blocks = count_blocks(items, "_item_blocks")
    block_counts = broadcast_if_small(
        materialize(question_blocks.join(item_blocks, CELL))
    )
    block_keys = [CELL, "_question_block", "_item_block"]
    left = (
        questions.join(block_counts, CELL)
        .withColumn(
            "_question_block", hash_to_block("_question_blocks", search.question_id)
        )
        .withColumn("_item_block", explode_block_ids("_item_blocks"))
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        .select(
            *[
                col(name).alias(name)
                for name in (*block_keys, search.question_id, EMBEDDING)
            ]
        )
    )
    right = (
        items.join(block_counts, CELL)
        .withColumn("_item_block", hash_to_block("_item_blocks", *search.item_key))
        .withColumn("_question_block", explode_block_ids("_question_blocks"))
    )
    item_columns = items.columns

    def compare(question_block: pa.Table, item_block: pa.Table) -> pa.Table:
        batches = item_block.select(item_columns).to_batches()
        return pa.Table.from_batches(
            search.candidates(question_block, batches), search.schema
        )

    return (
        left.groupBy(*block_keys)
        .cogroup(right.groupBy(*block_keys))
        .applyInArrow(compare, schema)
    )


def _flatten_sparse_vectors(
    vectors: pa.MapArray,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the row index, term and weight of every entry in the sparse vectors."""
    offsets = vectors.offsets.to_numpy()
    row_indices = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    entries = slice(offsets[0], offsets[-1])
    return (
        row_indices,
        vectors.keys[entries],
        vectors.items[entries].to_numpy().astype(np.float64),
    )


def _to_normalized_matrix(vectors: pa.Array, terms: pa.Array | None) -> np.ndarray:
    """Return the L2-normalized vectors as matrix rows; a zero vector becomes NaN.

    Sparse vectors get a column for each of ``terms``. Other terms only contribute to the norm.
    """
    if terms is None:
        matrix = as_matrix(vectors)
        norms = np.linalg.norm(matrix, axis=1)
    else:
        row_indices, entry_terms, weights = _flatten_sparse_vectors(vectors)
        norms = np.sqrt(np.bincount(row_indices, weights**2, len(vectors)))
        col_indices = pc.index_in(entry_terms, terms).fill_null(-1).to_numpy()
        in_vocabulary = col_indices >= 0
        matrix = np.zeros((len(vectors), len(terms)))
        matrix[row_indices[in_vocabulary], col_indices[in_vocabulary]] = weights[
            in_vocabulary
        ]
    with np.errstate(invalid="ignore"):
        return matrix / norms[:, None]
