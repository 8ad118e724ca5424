"""A character-level BiLSTM-CRF that tags spans in texts of any length."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from curbside.llm.adam import Adam
from curbside.llm.batches import sizes_to_offsets, local_indices, starts_run
from curbside.llm.sensitive.crf import (
    OUTSIDE,
    viterbi_decode,
    likelihood_gradients,
    may_contain_span,
)
from curbside.llm.sensitive.lstm import BiLstm
from curbside.llm.sensitive.spans import Span

# Each window has a core that it scores, plus context on both sides that overlaps adjacent windows.
CORE_CHARS, CONTEXT_CHARS = 272, 24
WINDOWS_PER_PASS = 1000
TRAINING_CHARS, TRAINING_WINDOWS = 96, 32

# One character class per symbol id. Other characters map to OTHER; padding maps to whitespace.
ALPHABET = (
    string.whitespace,
    string.digits,
    *string.punctuation,
    *string.ascii_lowercase,
)
PADDING, OTHER = 0, len(ALPHABET)
SYMBOL_OF_BYTE = bytes(
    next((i for i, chars in enumerate(ALPHABET) if chr(byte).lower() in chars), OTHER)
    for byte in range(256)
)
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class SpanTagger:
    """A BIO tagger. The kind at index ``k`` uses tags ``2k + 1`` (begin), ``2k + 2`` (inside)."""

    kinds: tuple[str, ...]
    network: BiLstm
    transitions: np.ndarray

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted spans for each text, sorted by start offset.

        The model scores the full text in sliding windows, whose predictions may conflict where they
        overlap. Each character therefore takes its scores from the window whose core contains it,
        and one Viterbi path is decoded over each run of adjacent candidate windows, of any length.
        """
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        window_counts = -(-lengths // CORE_CHARS)
        # Pad between texts so that no window covers more than one text.
        text_starts = CONTEXT_CHARS + sizes_to_offsets(
            window_counts * CORE_CHARS + CONTEXT_CHARS
        )
        symbols = np.full(text_starts[-1], PADDING, np.uint8)
        text_mask = np.zeros(text_starts[-1], bool)
        for start, text in zip(text_starts.tolist(), texts.to_pylist(), strict=False):
            symbols[start : start + len(text)] = _encode_symbols(text)
            text_mask[start : start + len(text)] = True

        core_starts = (
            np.repeat(text_starts[:-1], window_counts)
            + local_indices(window_counts) * CORE_CHARS
        )
        positions, scores = self._contested_scores(symbols, core_starts)
        positions, scores = (
            positions[text_mask[positions]],
            scores[text_mask[positions]],
        )
        run_starts = np.flatnonzero(starts_run(positions - np.arange(len(positions))))
        run_lengths = np.diff(run_starts, append=len(positions))
        tags = viterbi_decode(scores, run_lengths, self.transitions)
        return self._spans(positions, tags, run_starts, text_starts)

    def _contested_scores(
        self, symbols: np.ndarray, core_starts: np.ndarray
    ) -> list[np.ndarray]:
        """Return sorted core positions and their scores for windows that may contain a span."""
        results = [
            (np.empty(0, np.int64), np.empty((0, len(self.transitions)), np.float32))
        ]
        for offset in range(0, len(core_starts), WINDOWS_PER_PASS):
            batch_core_starts = core_starts[offset : offset + WINDOWS_PER_PASS]
            all_windows = sliding_window_view(symbols, CORE_CHARS + 2 * CONTEXT_CHARS)
            scores = self.network.scores(
                all_windows[batch_core_starts - CONTEXT_CHARS].T
            )
            candidate_windows = np.flatnonzero(
                may_contain_span(scores, self.transitions)
            )
            window = np.repeat(candidate_windows, CORE_CHARS)
            step = np.tile(np.arange(CORE_CHARS), len(candidate_windows))
            results.append(
                (
                    batch_core_starts[window] + step,
                    scores[CONTEXT_CHARS + step, :, window],
                )
            )
        return [np.concatenate(parts) for parts in zip(*results, strict=True)]

    def _spans(
        self,
        positions: np.ndarray,
        tags: np.ndarray,
        run_starts: np.ndarray,
        text_starts: np.ndarray,
    ) -> list[list[Span]]:
        """Convert decoded tags to spans per text. Characters not in ``positions`` are OUTSIDE."""
        kind_ids = (tags + 1) // 2
        boundaries = np.union1d(
            np.flatnonzero(starts_run(kind_ids) | (tags % 2 == 1)), run_starts
        )
        spans = [[] for _ in text_starts[1:]]
        for first, end in pairwise([*boundaries.tolist(), len(tags)]):
            if tags[first] != OUTSIDE:
                row = np.searchsorted(text_starts, positions[first], side="right") - 1
                kind = self.kinds[kind_ids[first] - 1]
                start = int(positions[first] - text_starts[row])
                spans[row].append(Span(kind, start, start + end - first))
        return spans


def fit_tagger(
    examples: Sequence[Example],
    n_hidden: int = 8,
    n_features: int = 6,
    n_steps: int = 600,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger on short labelled texts. If they contain no spans, it predicts none."""
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    rng = np.random.default_rng(seed)
    n_tags = 2 * len(kinds) + 1
    network = BiLstm.initial(OTHER + 1, n_features, n_hidden, n_tags, rng)
    transitions = np.zeros((n_tags, n_tags), np.float32)
    if not kinds:
        return SpanTagger(kinds, network, transitions)

    # Concatenate the examples; each training step samples windows at random offsets.
    symbols = _encode_symbols("".join(f"{text} " for text, _ in examples))
    tags = np.concatenate(
        [_encode_tags(len(text) + 1, spans, kinds) for text, spans in examples]
    )
    optimizer = Adam([*network, transitions], 0.03, n_steps)
    for window_starts in rng.integers(len(symbols), size=(n_steps, TRAINING_WINDOWS)):
        positions = (window_starts + np.arange(TRAINING_CHARS)[:, None]) % len(symbols)
        scores, cache = network.traced_scores(symbols[positions])
        d_scores, d_transitions = likelihood_gradients(
            scores, transitions, tags[positions]
        )
        gradients = [
            *network.gradients(symbols[positions], cache, d_scores),
            d_transitions,
        ]
        # Clip gradients by global norm so that an outlier batch cannot destabilize training.
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        optimizer.step([gradient / max(norm, 1) for gradient in gradients])
    return SpanTagger(kinds, network, transitions)


def _encode_symbols(text: str) -> np.ndarray:
    """Map each code point to a symbol id using its first UTF-8 byte."""
    return np.frombuffer(
        text.encode().translate(SYMBOL_OF_BYTE, CONTINUATION_BYTES), np.uint8
    )


def _encode_tags(
    length: int, spans: Sequence[Span], kinds: tuple[str, ...]
) -> np.ndarray:
    tags = np.full(length, OUTSIDE, np.uint8)
    for kind, start, end in spans:
        tags[start:end] = 2 * kinds.index(kind) + 2
        tags[start] -= 1
    return tags
