"""A bidirectional GRU (Cho et al., 2014) for per-byte classification.

Byte windows are processed in batches: a ``windows`` array has one row per position and one column
per window. Gates and candidate states use the softsign activation, which costs a quarter as much
as tanh.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from salesmart.llm.adam import minimize
from salesmart.llm.arrays import softmax

# Pads short windows; this byte never occurs in valid UTF-8.
PADDING = b"\xff"

_DIRECTION_SLICES = (slice(None), slice(None, None, -1))
_TRAINING_WINDOWS = 96
_TRAINING_WIDTH = 48
_LEARNING_RATE = 0.06


class Network(NamedTuple):
    """GRU weights. The gate axis is ordered update, reset, candidate."""

    inputs: np.ndarray  # shape: (direction, gate, byte, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    outputs: np.ndarray  # shape: (direction, class, unit)
    bias: np.ndarray  # shape: (class, 1)


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_network(classes: int, units: int, random: np.random.Generator) -> Network:
    """Initialize the weights, biasing the update gate towards preserving the hidden state."""
    shapes = (
        (2, 3, 256, units),
        (2, 3, units, units),
        (2, classes, units),
        (classes, 1),
    )
    network = Network(
        *(random.normal(0, 0.15, shape).astype(np.float32) for shape in shapes)
    )
    network.inputs[:, 0], network.inputs[:, 1:] = 2, 0
    return network


def as_windows(padded: bytes, width: int) -> np.ndarray:
    """Reshape bytes padded to a multiple of ``width`` into a (position, window) array."""
    return np.frombuffer(padded, np.uint8).reshape(-1, width).T


def _softsign_in_place(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _forward_steps(
    network: Network, direction: int, windows: np.ndarray
) -> Iterator[_Step]:
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    state = np.zeros(
        (windows.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    for byte_ids in windows[_DIRECTION_SLICES[direction]]:
        input_proj = input_weights.take(byte_ids, axis=1, mode="clip")
        hidden_proj = state @ recurrent_weights
        gates = _softsign_in_place(input_proj[:2] + hidden_proj[:2])
        gates += 1
        gates *= 0.5
        update, reset = gates
        candidate = _softsign_in_place(input_proj[2] + reset * hidden_proj[2])
        prev_state = state
        state = candidate + update * (state - candidate)
        yield _Step(prev_state, gates, hidden_proj[2], candidate, state)


def _concat_hidden_states(
    steps: Iterator[_Step] | list[_Step], direction: int
) -> np.ndarray:
    return np.concatenate([step.after for step in steps][_DIRECTION_SLICES[direction]])


def _classify(network: Network, states: Sequence[np.ndarray]) -> np.ndarray:
    forward_logits, backward_logits = (
        weights @ state.T for weights, state in zip(network.outputs, states)
    )
    return softmax(forward_logits + backward_logits + network.bias)


def byte_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return per-byte class probabilities with shape (class, position, window)."""
    states = [
        _concat_hidden_states(_forward_steps(network, direction, windows), direction)
        for direction in (0, 1)
    ]
    return _classify(network, states).reshape(-1, *windows.shape)


def _backprop_through_time(
    recurrent_weights: np.ndarray, steps: list[_Step], grad_states: np.ndarray
) -> tuple:
    """Backpropagate hidden state gradients to each step's inputs and the recurrent weights."""
    grad_inputs = []
    grad_recurrent = np.zeros_like(recurrent_weights)
    grad_next = 0
    transposed = recurrent_weights.transpose(0, 2, 1).copy()
    for step, grad_output in zip(steps[::-1], grad_states[::-1]):
        grad_state, (update, reset) = grad_output + grad_next, step.gates
        grad_candidate = grad_state * (1 - update) * (1 - np.abs(step.candidate)) ** 2
        grad_input_proj = np.stack(
            [
                grad_state * (step.before - step.candidate),
                grad_candidate * step.recalled,
                grad_candidate,
            ]
        )
        grad_input_proj[:2] *= (1 - np.abs(2 * step.gates - 1)) ** 2 / 2
        grad_hidden_proj = grad_input_proj.copy()
        grad_hidden_proj[2] *= reset
        grad_inputs.append(grad_input_proj)
        grad_recurrent += step.before.T @ grad_hidden_proj
        grad_next = grad_state * update + (grad_hidden_proj @ transposed).sum(axis=0)
    return np.concatenate(grad_inputs[::-1], axis=1), grad_recurrent


def loss_gradients(
    network: Network, windows: np.ndarray, classes: np.ndarray
) -> Network:
    """Return the mean cross-entropy gradient over non-padding bytes, given one class per window."""
    steps = [list(_forward_steps(network, direction, windows)) for direction in (0, 1)]
    states = [
        _concat_hidden_states(steps[direction], direction) for direction in (0, 1)
    ]
    loss_mask = (windows != ord(PADDING)).ravel()
    grad_logits = _classify(network, states)
    grad_logits[np.tile(classes, len(windows)), np.arange(windows.size)] -= 1
    grad_logits *= loss_mask / max(loss_mask.sum(), 1)
    gradients = Network(*map(np.zeros_like, network))
    gradients.bias[:] = grad_logits.sum(axis=1, keepdims=True)
    for direction, order in enumerate(_DIRECTION_SLICES):
        gradients.outputs[direction] = grad_logits @ states[direction]
        grad_states = (grad_logits.T @ network.outputs[direction]).reshape(
            *windows.shape, -1
        )
        grad_inputs, gradients.recurrent[direction] = _backprop_through_time(
            network.recurrent[direction], steps[direction], grad_states[order]
        )
        byte_ids = windows[order].ravel()
        for gate, unit in np.ndindex(3, grad_inputs.shape[-1]):
            grad_per_byte = np.bincount(
                byte_ids, grad_inputs[gate, :, unit], minlength=256
            )
            gradients.inputs[direction, gate, :, unit] = grad_per_byte
    return gradients


def train_network(
    examples: Sequence[Sequence[bytes]], *, units: int, steps: int
) -> Network:
    """Train a network on random windows of each class's ``examples``, sampling classes uniformly."""
    rng = np.random.default_rng(0)
    network = init_network(len(examples), units, rng)

    def sample_window(
        texts: Sequence[bytes], text_draw: float, offset_draw: float, width: int
    ) -> bytes:
        text = texts[int(text_draw * len(texts))]
        start = int(offset_draw * max(len(text) - width + 1, 1))
        return text[start : start + width].ljust(_TRAINING_WIDTH, PADDING)

    def compute_batch_gradients() -> Network:
        classes = rng.integers(len(examples), size=_TRAINING_WINDOWS)
        # Truncate a quarter of the windows to mimic the partial window at the end of a text.
        widths = rng.integers(1, 4 * _TRAINING_WIDTH, len(classes)).clip(
            max=_TRAINING_WIDTH
        )
        draws = rng.random((2, len(classes)))
        padded = b"".join(
            map(
                sample_window,
                (examples[class_id] for class_id in classes),
                *draws,
                widths
            )
        )
        return loss_gradients(network, as_windows(padded, _TRAINING_WIDTH), classes)

    minimize(network, compute_batch_gradients, steps=steps, rate=_LEARNING_RATE)
    return network
