"""Canonical, length-limited Huffman coding for token ids, vectorized across blocks."""

import numpy as np

from curbside.llm.batches import sizes_to_offsets, local_indices

# A code must fit in a 32-bit word even when it starts up to 7 bits into the first byte.
MAX_CODE_LENGTH = 25


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return each id's optimal code length, limited to ``max_length`` bits, or 0 if it is unused.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_length} bits"
        )

    leaf_masks, packages = [], np.empty(0, np.int64)
    for _ in range(max_length):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    # If only one id is used, it still needs a one-bit code.
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def block_sizes(
    token_counts: np.ndarray, tokens_per_block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of blocks in each document and the number of tokens in each block."""
    block_counts = -(-token_counts // tokens_per_block)
    remaining = (
        np.repeat(token_counts, block_counts)
        - local_indices(block_counts) * tokens_per_block
    )
    return block_counts, np.minimum(remaining, tokens_per_block)


class HuffmanCode:
    """A canonical Huffman code, assigned in (length, id) order so the lengths fully define it."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # The lookup table maps every `_width`-bit string to the id whose code is its prefix.
        entry_counts = 1 << (self._width - lengths[used_ids].astype(np.int64))
        self._table = np.repeat(used_ids.astype(np.uint32), entry_counts)
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[used_ids] = sizes_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << (64 - self._width)

    def encode(
        self, ids: np.ndarray, token_counts: np.ndarray, tokens_per_block: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode documents of ``token_counts`` ids, MSB first, with each document byte-aligned.

        Returns the encoded bytes, each document's size in bytes, and a checkpoint for every block
        of ``tokens_per_block`` ids: the block's bit offset within its document.
        """
        lengths = self._lengths[ids]
        if not lengths.all():
            raise ValueError("An id has no code")
        unpadded_offsets = sizes_to_offsets(lengths)
        doc_bit_offsets = unpadded_offsets[sizes_to_offsets(token_counts)]
        byte_sizes = (np.diff(doc_bit_offsets) + 7) // 8
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * sizes_to_offsets(byte_sizes) - doc_bit_offsets)[:-1], token_counts
        )

        # A code spans at most two adjacent 32-bit words. Codes never overlap, so a sum acts as OR.
        shifted_codes = self._left_aligned[ids] >> (bit_offsets & 31).view(np.uint64)
        word_indices = bit_offsets >> 5
        n_words = int(byte_sizes.sum()) // 4 + 2
        words = np.bincount(word_indices, shifted_codes >> 32, n_words)
        words[1:] += np.bincount(
            word_indices, shifted_codes.astype(np.uint32), n_words - 1
        )

        block_counts, block_lengths = block_sizes(token_counts, tokens_per_block)
        checkpoints = unpadded_offsets[
            sizes_to_offsets(block_lengths)[:-1]
        ] - np.repeat(doc_bit_offsets[:-1], block_counts)
        return (
            words.astype(">u4").view(np.uint8)[: byte_sizes.sum()],
            byte_sizes,
            checkpoints,
        )

    def decode(
        self, data: bytes, checkpoints: np.ndarray, token_counts: np.ndarray
    ) -> np.ndarray:
        """Decode blocks of ``token_counts`` ids starting at the bit offsets in ``checkpoints``.

        Blocks are independent, so each step decodes one id per block in a single table lookup.
        """
        words = np.ndarray(len(data), ">u4", data + bytes(3), strides=1).astype(
            np.uint32
        )
        ids = np.empty(token_counts.sum(), np.uint32)
        longest_first = np.argsort(-token_counts, kind="stable")
        bit_offsets = checkpoints[longest_first]
        output_offsets = sizes_to_offsets(token_counts)[longest_first]
        active_counts = len(token_counts) - np.cumsum(np.bincount(token_counts))
        for step, n_active in enumerate(active_counts[:-1]):
            bit_offsets = bit_offsets[:n_active]
            lookahead = words[bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint32)
            decoded_ids = self._table.take(lookahead >> (32 - self._width))
            ids[output_offsets[:n_active] + step] = decoded_ids
            bit_offsets += self._lengths.take(decoded_ids)
        return ids
