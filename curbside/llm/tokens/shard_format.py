"""Binary file format of a token shard. All numbers are little-endian.

    payload       each document's Huffman codes, starting on a byte boundary
    doc_ids       int64 per document, ascending
    has_id        one byte per document, 0 if its id is null
    counts        int64 per document: its token count
    checkpoints   int64 per block: its bit offset in the payload; then the payload's end offset
    code_lengths  one byte per token id, 0 if it is unused
    trailer       int64 each: payload bytes, document count, block count, tokens per block,
                  vocabulary size; then MAGIC

Each shard is self-contained, and each block can be decoded independently.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbside.llm.batches import chunk_slices, sizes_to_offsets
from curbside.llm.tokens.huffman import HuffmanCode, block_sizes
from curbside.llm.tokens.packed import concat_bytes, pack

MAGIC = b"HUFTOK01"
TRAILER = "<5q8s"
INDEX_TYPES = ("<i8", "?", "<i8", "<i8")


def write_shard(
    file: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    code_lengths: np.ndarray,
    block_tokens: int,
) -> tuple[int, int]:
    """Stream encoded documents into ``file`` and return the document and token counts.

    Each batch has ``doc_id``, ``n_tokens``, ``payload`` and ``checkpoints`` relative to that payload.
    """
    index, bytes_written = [], 0
    for batch in batches:
        offsets = bytes_written + sizes_to_offsets(
            pc.binary_length(batch["payload"]).to_numpy()
        )
        block_counts = batch["checkpoints"].value_lengths().to_numpy()
        checkpoints = batch["checkpoints"].flatten().to_numpy() + np.repeat(
            8 * offsets[:-1], block_counts
        )
        ids = batch["doc_id"]
        # Copy the index columns so that the batch and its payload can be freed.
        columns = (ids.fill_null(0), ids.is_valid(), batch["n_tokens"], checkpoints)
        index.append(
            [np.array(*args) for args in zip(columns, INDEX_TYPES, strict=True)]
        )
        file.write(concat_bytes(batch["payload"]))
        bytes_written = int(offsets[-1])

    doc_ids, has_id, counts, checkpoints = map(np.concatenate, zip(*index, strict=True))
    for section in (
        doc_ids,
        has_id,
        counts,
        np.append(checkpoints, 8 * bytes_written),
        code_lengths,
    ):
        file.write(section.tobytes())
    sizes = (
        bytes_written,
        len(doc_ids),
        len(checkpoints),
        block_tokens,
        len(code_lengths),
    )
    file.write(struct.pack(TRAILER, *sizes, MAGIC))
    return len(doc_ids), int(counts.sum())


def read_shard(file: pa.NativeFile, start_offset: int = 0) -> Iterator[pa.RecordBatch]:
    """Yield batches of decoded documents. ``start_offset`` is the shard's token offset in the corpus."""
    trailer_bytes = struct.calcsize(TRAILER)
    trailer = file.read_at(trailer_bytes, max(file.size() - trailer_bytes, 0))
    if len(trailer) < trailer_bytes or not trailer.endswith(MAGIC):
        raise ValueError("Not a complete token file")
    payload_bytes, n_docs, n_blocks, block_tokens, vocab_size, _ = struct.unpack(
        TRAILER, trailer
    )

    file.seek(payload_bytes)
    sections = zip(
        (*INDEX_TYPES, "u1"),
        (n_docs, n_docs, n_docs, n_blocks + 1, vocab_size),
        strict=True,
    )
    doc_ids, has_id, counts, checkpoints, code_lengths = (
        np.frombuffer(file.read(size * np.dtype(dtype).itemsize), dtype)
        for dtype, size in sections
    )
    codec = HuffmanCode(code_lengths)
    block_counts, block_lengths = block_sizes(counts, block_tokens)
    block_offsets = sizes_to_offsets(block_counts)
    token_offsets = start_offset + sizes_to_offsets(counts)

    for doc_slice in chunk_slices(counts):
        block_slice = slice(
            block_offsets[doc_slice.start], block_offsets[doc_slice.stop]
        )
        start_byte = checkpoints[block_slice.start] // 8
        end_byte = checkpoints[block_slice.stop] // 8
        data = file.read_at(end_byte - start_byte, start_byte)
        ids = codec.decode(
            data, checkpoints[block_slice] - 8 * start_byte, block_lengths[block_slice]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[doc_slice], mask=~has_id[doc_slice]),
                "start": token_offsets[doc_slice],
                "n_tokens": counts[doc_slice],
                "packed_ids": pack(ids, counts[doc_slice]),
            }
        )
