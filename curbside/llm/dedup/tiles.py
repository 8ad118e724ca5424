"""Pairwise matching within groups of any size, without materializing all pairs.

Each group is split into blocks, which tasks process in tiles of at most two blocks. A task skips
pairs that are already connected and emits fewer edges than it has input rows.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from curbside.llm.batches import (
    chunk_slices,
    sizes_to_offsets,
    local_indices,
    starts_run,
)
from curbside.llm.dedup.components import connected_components
from curbside.operators.joins import (
    WEIGHT,
    broadcast_if_small,
    key_weight,
    skew_aware_join,
    salted_join,
)
from curbside.session import shuffle_partitions
from curbside.workspace import materialize

# Marks a row that is compared with every row in its tile, not just those on the opposite side.
ANY_SIDE = -1
BLOCK_BYTES = 4 << 20
# Pairing all blocks replicates each row once per block. Beyond this many blocks, increase the
# block size instead, up to a limit.
PAIRED_BLOCKS, MAX_BLOCK_ROWS = 32, 4096
# Fan-out of a group's block tree, which bounds how many times a row is replicated.
CHILD_BLOCKS = 64


class PairMatcher(Protocol):
    """Determines which pairs of rows in a batch match."""

    def screen(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the pairs that may match."""

    def confirm(self, row: int, other_row: int) -> bool:
        """Check whether a candidate pair from :meth:`screen` is a match."""


def connect_within_groups(
    members: DataFrame,
    node_attributes: DataFrame,
    test_for: Callable[[pa.RecordBatch], PairMatcher],
    block_rows: int,
) -> DataFrame:
    """Return connected components (``node``, ``parent``) of the matching pairs within groups.

    ``members`` has ``group``, ``node`` and ``bytes``, the node's size in a task.
    ``node_attributes`` has ``node`` and the columns that the matcher reads.

    The first pass compares each block with its parent in the group's block tree. This resolves
    groups of up to two blocks and connects any number of near-duplicates in linear time. The second
    pass compares only members outside a group's largest component with all of its blocks, so no
    match is missed and bucket sizes need no cap. Its cost is proportional to the number of those
    members times the group size.
    """
    num_blocks = _num_blocks(F.count("*"), F.sum("bytes"), block_rows).alias("blocks")
    groups = (
        members.groupBy("group").agg(key_weight(), num_blocks).filter(col(WEIGHT) > 1)
    )
    grouped = materialize(salted_join(members, materialize(groups), ["group"]))

    tiles = _build_parent_tiles(grouped.join(node_attributes, "node"))
    components = connected_components(_find_edges(tiles, test_for))
    large_groups = grouped.filter(col("blocks") > 2)
    if large_groups.isEmpty():
        return components

    labelled = large_groups.join(broadcast_if_small(components), "node", "left").select(
        "group", "node", "bytes", coalesce("parent", "node").alias("label")
    )
    unresolved = _find_unresolved_members(materialize(labelled), block_rows)
    edges = _find_edges(
        _build_cross_component_tiles(unresolved.join(node_attributes, "node")), test_for
    )
    return connected_components(components.unionByName(edges))


def _num_blocks(
    num_rows: Column, num_bytes: Column, block_rows: Column | int
) -> Column:
    return ceil(greatest(num_rows / block_rows, num_bytes / BLOCK_BYTES))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("group", "node"), num_blocks)


def _build_parent_tiles(members: DataFrame) -> DataFrame:
    """Assign block ``t`` and its parent to tile ``t``. Single-block groups use tile 1."""
    block = _assign_block(col("blocks"))
    last_tile = greatest(col("blocks") - 1, lit(1))
    first_child = block * CHILD_BLOCKS + 1
    children = sequence(first_child, least(first_child + CHILD_BLOCKS - 1, last_tile))
    tile_ids = (
        when(block == 0, children)
        .when(first_child <= last_tile, array_prepend(children, block))
        .otherwise(array(block))
    )
    return members.withColumn("tile", explode(tile_ids)).withColumns(
        {"label": col("node"), "side": lit(ANY_SIDE)}
    )


def _find_unresolved_members(labelled: DataFrame, min_block_rows: int) -> DataFrame:
    """Return members of multi-component groups, with block counts and the ``main`` label."""
    components = labelled.groupBy("group", "label").agg(
        key_weight(), F.sum("bytes").alias("bytes")
    )
    num_rows = F.sum(WEIGHT)
    num_bytes = F.sum("bytes")
    largest = F.max(struct(WEIGHT, "bytes", "label"))
    scaled_block_rows = least(num_rows / PAIRED_BLOCKS, lit(MAX_BLOCK_ROWS))
    block_rows = greatest(scaled_block_rows, lit(min_block_rows))
    groups = components.groupBy("group").agg(
        largest["label"].alias("main"),
        _num_blocks(largest[WEIGHT], largest["bytes"], block_rows).alias("main_blocks"),
        _num_blocks(
            num_rows - largest[WEIGHT], num_bytes - largest["bytes"], block_rows
        ).alias("outer_blocks"),
        num_rows.alias(WEIGHT),
    )
    return skew_aware_join(
        labelled, materialize(groups.filter("outer_blocks > 0")), ["group"]
    )


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Pair the blocks outside the largest component, which are numbered first, with every block."""
    is_main = col("label") == col("main")
    num_outer = col("outer_blocks")
    num_blocks = num_outer + col("main_blocks")
    block = when(is_main, num_outer + _assign_block(col("main_blocks"))).otherwise(
        _assign_block(num_outer)
    )
    other_blocks = sequence(lit(0), when(is_main, num_outer).otherwise(num_blocks) - 1)
    other_block = col("other")
    return members.withColumn("other", explode(other_blocks)).withColumns(
        {
            "tile": least(block, other_block) * num_blocks
            + greatest(block, other_block),
            "side": when(block == other_block, ANY_SIDE).otherwise(block),
        }
    )


def _find_edges(
    tiles: DataFrame, test_for: Callable[[pa.RecordBatch], PairMatcher]
) -> DataFrame:
    # Near-duplicates compress so well that sizing by shuffle bytes would give too few partitions.
    num_partitions = shuffle_partitions(tiles.sparkSession)
    partition_id = pmod(F.hash("group") + col("tile"), lit(num_partitions)).cast("int")
    partitioned = tiles.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("group", "tile", "node")
    return partitioned.mapInArrow(
        partial(_find_tile_edges, test_for=test_for), "node long, parent long"
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], test_for: Callable[[pa.RecordBatch], PairMatcher]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        tile_sizes = _tile_sizes(batch)
        offsets = sizes_to_offsets(tile_sizes)
        for tile_slice in chunk_slices(
            np.add.reduceat(batch["bytes"].to_numpy(), offsets[:-1])
        ):
            chunk = batch[offsets[tile_slice.start] : offsets[tile_slice.stop]]
            yield _find_spanning_edges(chunk, tile_sizes[tile_slice], test_for(chunk))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align batches to tile boundaries by buffering the last tile until it is complete."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_tile_start = len(combined) - _tile_sizes(combined)[-1]
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = combined[last_tile_start:]
    if pending is not None:
        yield pending


def _tile_sizes(batch: pa.RecordBatch) -> np.ndarray:
    is_tile_start = starts_run(batch["group"].to_numpy()) | starts_run(
        batch["tile"].to_numpy()
    )
    return np.diff(np.flatnonzero(is_tile_start), append=len(batch))


def _find_spanning_edges(
    batch: pa.RecordBatch, tile_sizes: np.ndarray, matcher: PairMatcher
) -> pa.RecordBatch:
    """Merge the labels of matching rows in each tile by union-find and return label-to-root edges.

    Most tiles are small, so iteration ``d`` compares rows ``d`` apart across all tiles at once.
    """
    labels, label_indices = np.unique(batch["label"].to_numpy(), return_inverse=True)
    sides = batch["side"].to_numpy()
    roots = np.arange(len(labels))
    rows_after = np.repeat(tile_sizes, tile_sizes) - local_indices(tile_sizes) - 1

    def find_root(row: int) -> int:
        label = label_indices[row]
        while roots[label] != label:
            roots[label] = roots[roots[label]]
            label = roots[label]
        return label

    left_rows = np.arange(len(batch))
    for offset in count(1):
        left_rows = left_rows[rows_after[left_rows] >= offset]
        if not len(left_rows):
            break
        is_eligible = (sides[left_rows] != sides[left_rows + offset]) | (
            sides[left_rows] == ANY_SIDE
        )
        roots_differ = (
            roots[label_indices[left_rows]] != roots[label_indices[left_rows + offset]]
        )
        candidates = left_rows[is_eligible & roots_differ]
        for row in candidates[matcher.screen(candidates, candidates + offset)].tolist():
            root = find_root(row)
            other_root = find_root(row + offset)
            if root != other_root and matcher.confirm(row, row + offset):
                roots[max(root, other_root)] = min(root, other_root)
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]

    has_parent = roots != np.arange(len(labels))
    return pa.record_batch(
        {"node": labels[has_parent], "parent": labels[roots[has_parent]]}
    )
