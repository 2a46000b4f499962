"""A GRU language model with a class-factored softmax, trained with truncated backpropagation through time (BPTT).

Symbol s is member s % members of class s // members, and P(s) = P(class) * P(member | class), so each step computes
classes + members outputs instead of their product. `END_SYMBOL` terminates a document and resets the hidden state.
Sequences are batched into parallel lanes; the batch dimension is the last axis of the recurrent arrays.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallylake.llm.arrays import counts_to_offsets, concat_ranges, run_sums

END_SYMBOL = 0
_SCORING_LANES = 384
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. `window` is the number of time steps used for truncated BPTT."""

    classes: int = 32
    members: int = 48
    embedding: int = 16
    hidden: int = 16
    window: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.members

    def shapes(self) -> list[tuple[int, ...]]:
        """Return the parameter shapes. All but the first two matrices store a bias in their last column."""
        gate_dim = 3 * self.hidden
        output_dim = self.hidden + 1
        return [
            (self.symbols, self.embedding),
            (gate_dim, self.hidden),
            (gate_dim, self.embedding + 1),
            (self.classes, output_dim),
            (self.classes, self.members, output_dim),
        ]


def _softmax(
    logits: np.ndarray, targets: np.ndarray, compute_gradient: bool
) -> np.ndarray:
    """Return the log probability of the target row in each column.

    Overwrites `logits`. With `compute_gradient`, it holds the gradient of the negative log-likelihood on return.
    """
    target_indices = targets * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.ravel()[target_indices]
    sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_gradient:
        logits *= 1 / sums
        logits.ravel()[target_indices] -= 1
    return target_logits - np.log(sums)


class Network:
    """A GRU that processes one window of time steps at a time. Its parameters are views into one flat vector."""

    def __init__(self, sizes: NetworkConfig, flat: np.ndarray | None = None):
        offsets = counts_to_offsets([math.prod(shape) for shape in sizes.shapes()])
        self.sizes = sizes
        self.flat = (
            np.zeros(offsets[-1], np.float32)
            if flat is None
            else flat.astype(np.float32)
        )
        self.embeddings, self.recurrent, self.entry, self.to_class, self.to_member = (
            self.flat[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(offsets), sizes.shapes())
        )

    @classmethod
    def untrained(
        cls, sizes: NetworkConfig, frequencies: np.ndarray, seed: int = 0
    ) -> Network:
        """Initialize a network to predict the unigram distribution given by `frequencies`, which must be positive."""
        network = cls(sizes)
        rng = np.random.default_rng(seed)
        for weights in (network.embeddings, network.recurrent, network.entry[:, :-1]):
            weights[:] = rng.normal(0, weights.shape[1] ** -0.5, weights.shape)
        # Bias the update gates from half open to nearly closed so that some units retain long-range context.
        network.entry[: sizes.hidden, -1] = np.linspace(0, -2, sizes.hidden)
        by_class = frequencies.reshape(sizes.classes, sizes.members)
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def run(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: Network | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the natural log probabilities of a (steps, lanes) window of targets and the final hidden state.

        If given, `gradient` receives the gradient of the total negative log-likelihood. Gates use the logistic
        activation (1 + tanh) / 2.
        """
        (steps, lanes), dim = inputs.shape, self.sizes.hidden
        embedded = np.ones((steps, self.sizes.embedding + 1, lanes), np.float32)
        embedded[:, :-1] = self.embeddings.take(inputs, axis=0).transpose(0, 2, 1)
        gates = self.entry @ embedded
        sigmoid_gates = gates[:, :-dim]
        update = gates[:, :dim]
        reset = gates[:, dim:-dim]
        candidate = gates[:, -dim:]
        state_mask = (inputs != END_SYMBOL).astype(np.float32)
        prev_states, states = np.empty((2, steps, dim, lanes), np.float32)
        hidden_proj = np.empty_like(gates)
        for t in range(steps):
            h_prev = np.multiply(state, state_mask[t], out=prev_states[t])
            gate = sigmoid_gates[t]
            h_new = candidate[t]
            proj = np.matmul(self.recurrent, h_prev, out=hidden_proj[t])
            gate += proj[:-dim]
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
            h_new += reset[t] * proj[-dim:]
            np.tanh(h_new, out=h_new)
            state = np.add(h_prev, update[t] * (h_new - h_prev), out=states[t])
        log_probs, grad_outputs = self._predict(states, targets, gradient)
        if gradient is None:
            return log_probs, state

        grad_state = np.zeros_like(state)
        for t in reversed(range(steps)):
            # Overwrite the gates and hidden projections in place with their pre-activation gradients.
            grad_state += grad_outputs[t]
            grad_candidate = grad_state * update[t]
            grad_state -= grad_candidate
            grad_preact = grad_candidate * (1 - candidate[t] ** 2)
            grad_proj = grad_preact * reset[t]
            update[t] *= 2 * grad_state * (candidate[t] - prev_states[t])
            reset[t] *= 2 * (grad_preact - grad_proj) * hidden_proj[t, -dim:]
            candidate[t], hidden_proj[t, :-dim], hidden_proj[t, -dim:] = (
                grad_preact,
                sigmoid_gates[t],
                grad_proj,
            )
            grad_state += self.recurrent.T @ hidden_proj[t]
            grad_state *= state_mask[t]
        gradient.recurrent[:] = (hidden_proj @ prev_states.transpose(0, 2, 1)).sum(
            axis=0
        )
        gradient.entry[:] = (gates @ embedded.transpose(0, 2, 1)).sum(axis=0)
        grad_embedded = self.entry[:, :-1].T @ gates
        for column in range(self.sizes.embedding):
            values = grad_embedded[:, column].ravel()
            gradient.embeddings[:, column] = np.bincount(
                inputs.ravel(), values, self.sizes.symbols
            )
        return log_probs, state

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Network | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log probabilities and, when training, the gradient with respect to the hidden states."""
        steps, dim, lanes = states.shape
        classes, members = np.divmod(targets.ravel(), self.sizes.members)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        hidden = np.ones((steps, lanes, dim + 1), np.float32)
        hidden[:, :, :-1] = states.transpose(0, 2, 1)
        hidden = hidden.reshape(-1, dim + 1).take(order, axis=0)
        offsets = counts_to_offsets(
            np.bincount(classes, minlength=self.sizes.classes)
        ).tolist()
        class_slices = [slice(start, end) for start, end in pairwise(offsets)]

        class_logits = self.to_class @ hidden.T
        member_logits = np.empty((self.sizes.members, len(order)), np.float32)
        for weights, class_slice in zip(self.to_member, class_slices):
            np.matmul(weights, hidden[class_slice].T, out=member_logits[:, class_slice])
        training = gradient is not None
        log_probs = _softmax(class_logits, classes[order], training) + _softmax(
            member_logits, members[order], training
        )
        log_probs = log_probs[inverse].reshape(steps, lanes)
        if not training:
            return log_probs, None

        gradient.to_class[:] = class_logits @ hidden
        grad_hidden = class_logits.T @ self.to_class
        for weights, grad_weights, class_slice in zip(
            self.to_member, gradient.to_member, class_slices
        ):
            np.matmul(
                member_logits[:, class_slice], hidden[class_slice], out=grad_weights
            )
            grad_hidden[class_slice] += member_logits[:, class_slice].T @ weights
        return (
            log_probs,
            grad_hidden.take(inverse, axis=0)
            .reshape(steps, lanes, -1)
            .transpose(0, 2, 1)[:, :-1],
        )

    def _windows(
        self, targets: np.ndarray, gradient: Network | None = None
    ) -> Iterable[np.ndarray]:
        """Yield log probabilities for each window of the (steps, lanes) targets, carrying the hidden state forward."""
        state = np.zeros((self.sizes.hidden, targets.shape[1]), np.float32)
        symbols = np.vstack((np.full_like(targets[:1], END_SYMBOL), targets))
        for start in range(0, len(targets), self.sizes.window):
            window = symbols[start : start + self.sizes.window + 1].astype(
                np.int64, order="C"
            )
            log_probs, state = self.run(window[:-1], window[1:], state, gradient)
            yield log_probs

    def learn(self, streams: Iterable[np.ndarray], lanes: int, rate: float) -> int:
        """Train on streams of whole documents with one Adam step per window. Return the number of symbols read."""
        gradient = Network(self.sizes)
        steps = 0
        num_symbols = 0
        first_moment = np.zeros_like(self.flat)
        second_moment = np.zeros_like(self.flat)
        for stream in streams:
            num_symbols += len(stream)
            batch_size = min(lanes, math.ceil(len(stream) / self.sizes.window))
            for _ in self._windows(
                np.resize(stream, (batch_size, math.ceil(len(stream) / batch_size))).T,
                gradient,
            ):
                steps += 1
                # The epsilon keeps the moment estimates of unused symbols from becoming subnormal, which is slow.
                gradient.flat += 1e-12
                first_moment += (1 - _MOMENTUM) * (gradient.flat - first_moment)
                second_moment += (1 - _SQUARE_MOMENTUM) * (
                    gradient.flat**2 - second_moment
                )
                bias_correction = math.sqrt(1 - _SQUARE_MOMENTUM**steps) / (
                    1 - _MOMENTUM**steps
                )
                self.flat -= (
                    rate
                    * bias_correction
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-2)
                )
        return num_symbols

    def log_likelihoods(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each concatenated document. Documents are never split across lanes."""
        lane_heap = [
            (0, lane)
            for lane in range(min(_SCORING_LANES, len(symbols) // counts.max()))
        ]
        starts, lanes = np.empty((2, len(counts)), np.int64)
        for doc_index in np.argsort(-counts, kind="stable").tolist():
            lane_length, lane = starts[doc_index], lanes[doc_index] = lane_heap[0]
            heapq.heapreplace(lane_heap, (lane_length + int(counts[doc_index]), lane))
        packed = np.full((len(lane_heap), max(lane_heap)[0]), END_SYMBOL, symbols.dtype)
        indices = concat_ranges(lanes * packed.shape[1] + starts, counts)
        packed.ravel()[indices] = symbols
        log_probs = np.concatenate(list(self._windows(packed.T)))
        return run_sums(log_probs.T.ravel()[indices].astype(np.float64), counts)
