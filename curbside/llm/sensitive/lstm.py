"""A bidirectional LSTM that computes per-position tag scores for a batch of windows.

Arrays have shape (step, direction, feature, window). With the window axis last, one time step in
both directions takes one matrix multiplication and a few passes over contiguous memory.
"""

from typing import NamedTuple

import numpy as np


class ForwardCache(NamedTuple):
    """Activations saved during the forward pass for backpropagation."""

    states: np.ndarray
    gates: list[np.ndarray]
    cells: list[np.ndarray]


class BiLstm(NamedTuple):
    embedding: np.ndarray  # (feature, symbol)
    recurrent: np.ndarray  # (direction, 4 gates x hidden, hidden + feature + 1)
    output: np.ndarray  # (direction, tag, hidden)
    bias: np.ndarray  # (tag, 1)

    @classmethod
    def initial(
        cls,
        n_symbols: int,
        n_features: int,
        n_hidden: int,
        n_tags: int,
        rng: np.random.Generator,
    ) -> "BiLstm":
        recurrent = rng.normal(0, 0.2, (2, 4 * n_hidden, n_hidden + n_features + 1))
        # Initialize the forget gates with a positive bias to limit vanishing gradients.
        recurrent[:, n_hidden : 2 * n_hidden, -1] = 0.5
        embedding = rng.normal(0, 0.3, (n_features, n_symbols))
        output = rng.normal(0, 0.2, (2, n_tags, n_hidden))
        params = (embedding, recurrent, output, np.zeros((n_tags, 1)))
        return cls(*(param.astype(np.float32) for param in params))

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return scores of shape (step, tag, window) for ``symbols`` of shape (step, window).

        Only the current step is stored, as (feature, direction, window), and updated in place. Each
        gate is then contiguous across both directions, and the working set stays in the CPU cache.
        """
        (n_steps, n_windows), (_, n_tags, n_hidden) = symbols.shape, self.output.shape
        state = np.zeros((self.recurrent.shape[2], 2, n_windows), self.bias.dtype)
        state[-1] = 1
        buffer = np.zeros((n_tags + 5 * n_hidden, 2, n_windows), state.dtype)
        prev_scores, gates, cell = np.split(buffer, [n_tags, -n_hidden])
        sigmoid_gates = gates[: 3 * n_hidden]
        output_gate = gates[2 * n_hidden : 3 * n_hidden]
        input_and_forget_gates = gates[: 2 * n_hidden]
        candidate_and_cell = buffer[-2 * n_hidden :]
        gated_candidate, gated_cell = np.split(input_and_forget_gates, 2)
        hidden_state = state[:n_hidden]
        embedded = state[n_hidden:-1]
        inputs = state.swapaxes(0, 1)
        projections = buffer[:-n_hidden].swapaxes(0, 1)

        # Scores lag by one step, so add an extra step and a padding row at each end.
        bidir_symbols = np.zeros((n_steps + 1, 2, n_windows), symbols.dtype)
        bidir_symbols[:-1, 0] = symbols
        bidir_symbols[:-1, 1] = bidir_symbols[-2::-1, 0]
        weights = self._step_weights()
        scores = np.empty((n_steps + 2, n_tags, n_windows), state.dtype)
        forward, backward = prev_scores.swapaxes(0, 1)
        for step, step_symbols in enumerate(bidir_symbols):
            self.embedding.take(step_symbols, axis=1, out=embedded, mode="clip")
            np.matmul(weights, inputs, out=projections)
            # Each direction initializes its rows before the midpoint and accumulates after it.
            if 2 * step <= n_steps:
                scores[step], scores[-1 - step] = forward, backward
            elif 2 * step == n_steps + 1:
                scores[step] = forward + backward
            else:
                scores[step] += forward
                scores[-1 - step] += backward
            np.tanh(gates, out=gates)
            sigmoid_gates += 1
            input_and_forget_gates *= candidate_and_cell
            gated_cell += gated_candidate
            np.multiply(gated_cell, 0.5, out=cell)
            np.tanh(cell, out=hidden_state)
            hidden_state *= output_gate
        return scores[1:-1]

    def _step_weights(self) -> np.ndarray:
        """Build one fused matrix per direction that maps a state to tag scores and the next gates.

        The weights compensate for :meth:`scores` leaving its sigmoid gates and outputs doubled.
        """
        _, n_tags, n_hidden = self.output.shape
        weights = np.pad(self.recurrent, ((0, 0), (n_tags, 0), (0, 0)))
        weights[:, :n_tags, :n_hidden], weights[0, :n_tags, -1:] = (
            self.output,
            self.bias,
        )
        weights[:, :, :n_hidden] *= 0.5
        return weights

    def traced_scores(self, symbols: np.ndarray) -> tuple[np.ndarray, ForwardCache]:
        """Compute the same result as :meth:`scores`, caching activations for :meth:`gradients`."""
        (n_steps, n_windows), n_hidden = symbols.shape, self.output.shape[2]
        # State layout: previous hidden state, symbol embedding, constant 1 for the gate bias.
        states = np.empty(
            (n_steps + 1, 2, self.recurrent.shape[2], n_windows), self.bias.dtype
        )
        embedded = self.embedding.take(symbols, axis=1).transpose(1, 0, 2)
        states[:-1, 0, n_hidden:-1], states[:-1, 1, n_hidden:-1] = (
            embedded,
            embedded[::-1],
        )
        states[0, :, :n_hidden], states[:, :, -1] = 0, 1

        cell = np.zeros((2, n_hidden, n_windows), states.dtype)
        cache = ForwardCache(states, [], [cell])
        for step in range(n_steps):
            gates = self.recurrent @ states[step]
            np.tanh(gates, out=gates)
            # (1 + tanh(x)) / 2 equals sigmoid(2x), so one tanh call covers all gates.
            sigmoid_gates = gates[:, : 3 * n_hidden]
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = forget_gate * cell
            cell += input_gate * candidate
            np.multiply(output_gate, np.tanh(cell), out=states[step + 1, :, :n_hidden])
            cache.gates.append(gates)
            cache.cells.append(cell)

        scores = self.output[0] @ states[1:, 0, :n_hidden]
        scores += self.output[1] @ states[:0:-1, 1, :n_hidden]
        scores += self.bias
        return scores, cache

    def gradients(
        self, symbols: np.ndarray, cache: ForwardCache, d_scores: np.ndarray
    ) -> "BiLstm":
        """Backpropagate through time, given the loss gradient with respect to the scores."""
        n_hidden = self.output.shape[2]
        d_bidir_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = self.output.mT @ d_bidir_scores

        gates = np.stack(cache.gates)
        cells = np.stack(cache.cells)
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        tanh_cells = np.tanh(cells[1:])
        d_output_d_cell = output_gate * (1 - tanh_cells**2)
        # Local derivatives for each gate; the loop multiplies them by the cell or output gradient.
        d_gates = np.concatenate(
            [
                2 * input_gate * (1 - input_gate) * candidate,
                2 * forget_gate * (1 - forget_gate) * cells[:-1],
                2 * output_gate * (1 - output_gate) * tanh_cells,
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        d_states = np.zeros_like(cache.states)
        d_cell = np.zeros_like(cells[0])
        for step in reversed(range(len(symbols))):
            d_output = d_outputs[step] + d_states[step + 1, :, :n_hidden]
            d_cell += d_output * d_output_d_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=1)
            np.matmul(self.recurrent.mT, d_gates[step], out=d_states[step])
            d_cell *= forget_gate[step]

        d_embedded = d_states[:-1, 0, n_hidden:-1] + d_states[-2::-1, 1, n_hidden:-1]
        d_embedding = [
            np.bincount(symbols.ravel(), d_feature.ravel(), self.embedding.shape[1])
            for d_feature in d_embedded.transpose(1, 0, 2)
        ]
        return BiLstm(
            np.array(d_embedding, d_scores.dtype),
            (d_gates @ cache.states[:-1].mT).sum(axis=0),
            (d_bidir_scores @ cache.states[1:, :, :n_hidden].mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
        )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    """Split ``gates`` into the input, forget and output gates and the candidate cell state."""
    n_hidden = gates.shape[-2] // 4
    return [
        gates[..., start : start + n_hidden, :]
        for start in range(0, 4 * n_hidden, n_hidden)
    ]
