"""Pack a document's token ids into one binary value of little-endian unsigned 32-bit integers.

Spark copies a binary value in bulk, whereas it would process an array element by element.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbside.llm.batches import list_array, sizes_to_offsets

ID_TYPE = np.dtype("<u4")


def pack(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack the flat ``ids`` array into one binary value per document."""
    return split_bytes(ids.astype(ID_TYPE, copy=False), counts * ID_TYPE.itemsize)


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the token count of each document."""
    counts = pc.binary_length(packed).to_numpy().astype(np.int64) // ID_TYPE.itemsize
    return np.frombuffer(concat_bytes(packed), ID_TYPE), counts


def unpack_lists(packed: pa.Array) -> pa.ListArray:
    ids, counts = unpack(packed)
    return list_array(sizes_to_offsets(counts), ids.view(np.int32))


def split_bytes(data: np.ndarray | pa.Buffer, sizes: np.ndarray) -> pa.Array:
    """Split ``data`` into consecutive binary values of the given sizes, without copying."""
    offsets = pa.array(sizes_to_offsets(sizes), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(data)]
    )


def concat_bytes(values: pa.Array) -> pa.Buffer:
    single_list = list_array(np.array([0, len(values)]), values.cast(pa.binary()))
    return pc.binary_join(single_list, b"")[0].as_buffer()
