"""A small neural network that predicts a masked symbol from its left and right context.

The context embeddings pass through one tanh layer. The output is a two-level hierarchical softmax
(class, then member of that class), so a prediction costs 64 exponentials instead of one per symbol.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

N_CLASSES = N_MEMBERS = 32
N_SYMBOLS = N_CLASSES * N_MEMBERS
# The padding symbol used beyond the ends of a text, and the number of context symbols per side.
PAD_SYMBOL = N_SYMBOLS
CONTEXT_RADIUS = 2

_EMBEDDING, _HIDDEN = 8, 32
_BATCH_SIZE = 4096


class Layers(NamedTuple):
    """Per-layer views into a flat parameter or gradient vector."""

    embedding: np.ndarray
    to_hidden: np.ndarray
    hidden_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_member: np.ndarray
    member_bias: np.ndarray


_LAYER_SHAPES = (
    (N_SYMBOLS + 1, _EMBEDDING),
    (2 * CONTEXT_RADIUS * _EMBEDDING, _HIDDEN),
    (_HIDDEN,),
    (_HIDDEN, N_CLASSES),
    (N_CLASSES,),
    (N_CLASSES, _HIDDEN, N_MEMBERS),
    (N_CLASSES, N_MEMBERS),
)
_LAYER_END_OFFSETS = np.cumsum([prod(shape) for shape in _LAYER_SHAPES])


def split_layers(vector: np.ndarray) -> Layers:
    return Layers(
        *(
            part.reshape(shape)
            for part, shape in zip(np.split(vector, _LAYER_END_OFFSETS), _LAYER_SHAPES)
        )
    )


def init_parameters(symbol_counts: np.ndarray, seed: int) -> np.ndarray:
    """Initialize the network to a context-independent unigram model. Counts must be positive."""
    parameters = np.zeros(_LAYER_END_OFFSETS[-1], np.float32)
    rng = np.random.default_rng(seed)
    layers = split_layers(parameters)
    counts = symbol_counts.reshape(N_CLASSES, N_MEMBERS)
    layers.embedding[:] = rng.normal(0, 0.3, layers.embedding.shape)
    layers.to_hidden[:] = rng.normal(0, 0.2, layers.to_hidden.shape)
    layers.class_bias[:] = np.log(counts.sum(axis=1) / counts.sum())
    layers.member_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return parameters


class ForwardPass:
    """A forward pass over the symbols at `positions`, each masked independently."""

    def __init__(
        self, parameters: np.ndarray, symbols: np.ndarray, positions: np.ndarray
    ) -> None:
        self.parameters = parameters
        layers = split_layers(parameters)
        # Sort rows by class so that member logits need only one matrix multiplication per class.
        self.order = np.argsort(symbols[positions], kind="stable")
        positions = positions[self.order]
        classes, members = np.divmod(symbols[positions], N_MEMBERS)
        class_offsets = np.searchsorted(classes, np.arange(N_CLASSES + 1)).tolist()
        self.class_rows = [slice(*bounds) for bounds in pairwise(class_offsets)]
        rows = np.arange(len(positions))
        self.true_class = rows * N_CLASSES + classes
        self.true_member = rows * N_MEMBERS + members

        self.context = symbols[
            positions[:, None]
            + [*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)]
        ]
        self.inputs = layers.embedding.take(self.context, axis=0).reshape(
            len(positions), -1
        )
        self.hidden = np.tanh(self.inputs @ layers.to_hidden + layers.hidden_bias)
        member_logits = layers.member_bias.take(classes, axis=0)
        for weights, class_slice in zip(layers.to_member, self.class_rows):
            member_logits[class_slice] += self.hidden[class_slice] @ weights
        self.class_chances = _softmax(self.hidden @ layers.to_class + layers.class_bias)
        self.member_chances = _softmax(member_logits)

    def log_chances(self) -> np.ndarray:
        """Return the log-probability of each target symbol, in the original order of `positions`."""
        class_log_probs = np.log(self.class_chances.take(self.true_class))
        log_probs = np.empty(len(self.order))
        log_probs[self.order] = class_log_probs + np.log(
            self.member_chances.take(self.true_member)
        )
        return log_probs

    def gradient(self) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood."""
        gradient = np.empty_like(self.parameters)
        layers = split_layers(self.parameters)
        grads = split_layers(gradient)
        ones = np.ones(len(self.hidden), gradient.dtype)
        class_errors = self.class_chances.copy()
        member_errors = self.member_chances.copy()
        class_errors.ravel()[self.true_class] -= 1
        member_errors.ravel()[self.true_member] -= 1

        grads.to_class[:], grads.class_bias[:] = (
            self.hidden.T @ class_errors,
            ones @ class_errors,
        )
        hidden_errors = class_errors @ layers.to_class.T
        for class_id, class_slice in enumerate(self.class_rows):
            grads.to_member[class_id] = (
                self.hidden[class_slice].T @ member_errors[class_slice]
            )
            grads.member_bias[class_id] = ones[class_slice] @ member_errors[class_slice]
            hidden_errors[class_slice] += (
                member_errors[class_slice] @ layers.to_member[class_id].T
            )
        hidden_errors *= 1 - self.hidden**2

        grads.to_hidden[:], grads.hidden_bias[:] = (
            self.inputs.T @ hidden_errors,
            ones @ hidden_errors,
        )
        input_errors = (hidden_errors @ layers.to_hidden.T).reshape(-1, _EMBEDDING)
        context_symbols = self.context.ravel().astype(np.intp)
        for column, values in zip(grads.embedding.T, input_errors.T):
            column[:] = np.bincount(context_symbols, values, N_SYMBOLS + 1)
        return gradient


def log_chances(
    parameters: np.ndarray, symbols: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    batches = np.array_split(positions, len(positions) // _BATCH_SIZE + 1)
    batch_log_probs = [
        ForwardPass(parameters, symbols, batch).log_chances()
        for batch in batches
        if len(batch)
    ]
    return np.concatenate([np.zeros(0), *batch_log_probs])


def train(
    parameters: np.ndarray,
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rate: float,
) -> tuple[np.ndarray, int]:
    """Run one RMSProp epoch over `(symbols, positions)` chunks.

    Return the updated parameters and the number of positions processed.
    """
    parameters, mean_squared_grad, n_steps, n_examples = (
        parameters.copy(),
        np.zeros_like(parameters),
        0,
        0,
    )
    for symbols, positions in chunks:
        # Use strided positions so that each mini-batch covers many texts.
        stride = -(-len(positions) // _BATCH_SIZE)
        for offset in range(stride):
            gradient = ForwardPass(
                parameters, symbols, positions[offset::stride]
            ).gradient()
            n_steps += 1
            mean_squared_grad += (gradient**2 - mean_squared_grad) / min(n_steps, 100)
            parameters -= (
                learning_rate
                / (1 + n_steps / 100) ** 0.5
                * gradient
                / np.sqrt(mean_squared_grad + 0.1)
            )
        n_examples += len(positions)
    return parameters, n_examples


def _softmax(logits: np.ndarray) -> np.ndarray:
    probs = np.exp(np.clip(logits, -30, 30, out=logits), out=logits)
    probs *= 1 / (probs @ np.ones((probs.shape[1], 1), probs.dtype))
    return probs
