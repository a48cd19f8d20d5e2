"""Mini-batch operations that run in Spark tasks: forward pass, backpropagation and Adam update.

Weights are stored as one flat vector so that Spark can broadcast and average them. Windows have
shape samples x steps x features. Multi-output networks have labels and predictions of shape
samples x outputs, and ignore NaN labels. Computations use the precision of the weights.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, batched, pairwise

import numpy as np

from marketframe.shipping import register_module_by_value

register_module_by_value(__name__)

# Adam's published defaults (Kingma and Ba, 2015), with an epsilon that suits single precision.
ADAM_BETA1, ADAM_BETA2, ADAM_EPSILON = 0.9, 0.999, 1e-7

# Upper bound on dense activations (ReLU6; Krizhevsky, 2010). A feature that was nearly constant in
# training can scale to billions at inference, and an unbounded ReLU would blow up the prediction.
RELU_CEILING = 6

LSTM_LAYERS = 3
HEAD_UNITS = 25


class Network(ABC):
    """Base class for network architectures. The weights are stored separately."""

    @abstractmethod
    def shapes(self) -> list[tuple[int, int]]:
        """Return the shape of each weight matrix and bias column."""

    @abstractmethod
    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return randomly initialized weights."""

    @abstractmethod
    def predict(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return one prediction per window and output, with dropout disabled."""

    @abstractmethod
    def gradient(
        self,
        weights: np.ndarray,
        windows: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[float, np.ndarray]:
        """Return the batch loss (mean squared error plus weight penalty) and its gradient."""

    def gradient_function(self) -> Callable[..., tuple[float, np.ndarray]]:
        """Return a :meth:`gradient` callable that may reuse buffers. Not thread-safe."""
        return self.gradient

    def prediction_function(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a :meth:`predict` callable that may reuse buffers. Not thread-safe."""
        return self.predict

    def prediction_shape(self, samples: int) -> tuple[int, ...]:
        """Return the shape of the predictions and labels for ``samples`` windows."""
        num_outputs = self.shapes()[-1][0]
        return (samples,) if num_outputs == 1 else (samples, num_outputs)

    def initial_state(
        self, rng: np.random.Generator, dtype: type = np.float32
    ) -> np.ndarray:
        """Return the three :func:`adam_step` state rows: initial weights and two zeroed moments."""
        weights = self.initial_weights(rng).astype(dtype)
        return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])

    def penalty(self, weights: np.ndarray) -> float:
        """Return the regularization term of the loss."""
        return 0.0

    def unpack(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the flat weight vector into views matching the network's ``shapes``."""
        shapes = self.shapes()
        bounds = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return [
            weights[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, shapes)
        ]


@dataclass(frozen=True)
class Dense(Network):
    """Fully connected layers of the given ``widths``, input first, with ReLU6 between them."""

    widths: tuple[int, ...]

    def shapes(self) -> list[tuple[int, int]]:
        return _linear_shapes(self.widths)

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        return _flatten(_init_linear_weights(self.widths, rng))

    def predict(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        outputs = self._activations(self.unpack(weights), windows)[-1]
        return outputs.T.reshape(self.prediction_shape(len(windows)))

    def gradient(self, weights, windows, labels, rng) -> tuple[float, np.ndarray]:
        params = self.unpack(weights)
        *inputs, output = self._activations(params, windows)
        (loss, delta), gradients = _squared_error(output, labels), []
        for layer in reversed(range(len(inputs))):
            gradients[:0] = _linear_gradients(delta, inputs[layer])
            if layer:
                is_linear = (inputs[layer] > 0) & (inputs[layer] < RELU_CEILING)
                delta = (params[2 * layer].T @ delta) * is_linear
        return loss, _flatten(gradients)

    def solve_output_layer(self, weights, windows, labels, penalty: float) -> None:
        """Refit the output layer in place by ridge regression of the labels on its inputs."""
        *_, matrix, bias = params = self.unpack(weights)
        hidden = self._activations(params, windows)[-2]
        centred = hidden - hidden.mean(axis=1, keepdims=True)
        gram = centred @ centred.T + penalty * np.eye(len(hidden))
        matrix[:] = np.linalg.solve(gram, centred @ (labels - labels.mean()))
        bias[:] = labels.mean() - matrix @ hidden.mean(axis=1)

    def _activations(
        self, params: list[np.ndarray], windows: np.ndarray
    ) -> list[np.ndarray]:
        *hidden_layers, (output_matrix, output_bias) = batched(params, 2)
        activations = [windows.reshape(-1, self.widths[0]).T]
        for matrix, bias in hidden_layers:
            activations.append(
                np.clip(matrix @ activations[-1] + bias, 0, RELU_CEILING)
            )
        return [*activations, output_matrix @ activations[-1] + output_bias]


@dataclass(frozen=True)
class StackedLstm(Network):
    """Three LSTM layers and a linear head over the last step (Hochreiter and Schmidhuber, 1997).

    The gate order is output, input, forget, candidate.
    """

    features: int
    units: int
    dropout_rate: float
    weight_penalty: float
    outputs: int = 1

    def shapes(self) -> list[tuple[int, int]]:
        gate_dim = 4 * self.units
        lstm_shapes = [
            (gate_dim, n)
            for fan_in in self._input_widths()
            for n in (fan_in, self.units, 1)
        ]
        return lstm_shapes + _linear_shapes((self.units, HEAD_UNITS, self.outputs))

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        params = []
        for fan_in in self._input_widths():
            orthogonal, _ = np.linalg.qr(rng.normal(size=(4 * self.units, self.units)))
            unit_forget_bias = np.repeat([0.0, 0.0, 1.0, 0.0], self.units)
            params += [
                _glorot_uniform(4 * self.units, fan_in, rng),
                orthogonal,
                unit_forget_bias,
            ]
        return _flatten(
            params + _init_linear_weights((self.units, HEAD_UNITS, self.outputs), rng)
        )

    def penalty(self, weights: np.ndarray) -> float:
        kernels = self.unpack(weights)[: 3 * LSTM_LAYERS : 3]
        return self.weight_penalty * sum(
            float(np.vdot(kernel, kernel)) for kernel in kernels
        )

    def predict(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return self._predict(_Sweep, weights, windows)

    def prediction_function(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        return partial(self._predict, cache(_Sweep))

    def _predict(
        self, get_workspace, weights: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        *layers, head, head_bias, output_matrix, output_bias = self.unpack(weights)
        workspace = get_workspace(
            windows.shape, self.units, np.result_type(weights, windows), False
        )
        outputs = (
            output_matrix @ (head @ workspace.forward(layers, windows) + head_bias)
            + output_bias
        )
        return outputs.T.reshape(self.prediction_shape(len(windows)))

    def gradient(self, weights, windows, labels, rng) -> tuple[float, np.ndarray]:
        return self._gradient(_Sweep, weights, windows, labels, rng)

    def gradient_function(self) -> Callable[..., tuple[float, np.ndarray]]:
        return partial(self._gradient, cache(_Sweep))

    def _gradient(
        self, get_workspace, weights, windows, labels, rng
    ) -> tuple[float, np.ndarray]:
        *layers, head, head_bias, output_matrix, output_bias = self.unpack(weights)
        dtype = np.result_type(weights, windows)
        has_dropout = bool(self.dropout_rate)
        workspace = get_workspace(windows.shape, self.units, dtype, True, has_dropout)
        if has_dropout:
            workspace.drop_out(self.dropout_rate, rng)
        last_hidden = workspace.forward(layers, windows)
        head_output = head @ last_hidden + head_bias
        loss, delta = _squared_error(output_matrix @ head_output + output_bias, labels)
        head_delta = output_matrix.T @ delta
        gradients = workspace.backward(layers, head.T @ head_delta)
        for gradient, kernel in zip(gradients[::3], layers[::3]):
            gradient += 2 * self.weight_penalty * kernel
        gradients += _linear_gradients(head_delta, last_hidden) + _linear_gradients(
            delta, head_output
        )
        return loss + self.penalty(weights), _flatten(gradients)

    def _input_widths(self) -> list[int]:
        return [self.features] + [self.units] * (LSTM_LAYERS - 1)


class _Sweep:
    """Preallocated workspace for LSTM forward and backward passes over batches of one shape.

    Layers run in wavefront order: in each *wave*, every layer is one time step behind the layer
    below it. This needs a third of the array operations and keeps the data in the CPU cache. When
    ``training``, every wave is stored for the backward pass; otherwise states are double-buffered.
    Slicing overhead is significant for arrays this small, so each wave's views are created once
    and reused across batches.
    """

    def __init__(
        self,
        shape: tuple[int, ...],
        units: int,
        dtype: np.dtype,
        training: bool,
        has_dropout: bool = False,
    ) -> None:
        samples, self.steps, num_features = shape
        num_waves = self.steps + LSTM_LAYERS - 1
        state_shape = (LSTM_LAYERS, units, samples)
        num_slots = num_waves + 1 if training else 2
        self.inputs = np.empty((self.steps, num_features, samples), dtype)
        self.hidden, self.cells, self.squashed = np.zeros(
            (3, num_slots, *state_shape), dtype
        )
        self.gates = np.empty((num_slots, 4, *state_shape), dtype)
        # The backward pass overwrites each wave's gate activations with their gradients.
        self.deltas = self.gates.reshape(num_slots, LSTM_LAYERS, 4 * units, samples)
        self.totals = np.empty((3, LSTM_LAYERS, 4 * units, samples), dtype)
        self.spare = np.empty((8, *state_shape), dtype)
        # Weight buffers for the current pass.
        self.bottom = np.empty((4 * units, num_features), dtype)
        self.kernels = np.empty((LSTM_LAYERS - 1, 4 * units, units), dtype)
        self.recurrents = np.empty((LSTM_LAYERS, 4 * units, units), dtype)
        # sigmoid(x) = (tanh(x / 2) + 1) / 2, so one tanh call computes all four gates.
        self.halves = np.repeat([0.5, 0.5, 0.5, 1], units).astype(dtype)[:, None]
        self.one = np.array(1, dtype)
        self.half = np.array(0.5, dtype)
        # Each layer's output to the next layer. Without dropout, this aliases the hidden state.
        self.passed, self.masks = self.hidden, None
        if has_dropout:
            self.passed, self.masks = np.zeros((2, *self.hidden[:, 1:].shape), dtype)
        self.last = self.hidden[num_waves % num_slots, -1]
        self.advances = [self._advance(wave) for wave in range(num_waves)]
        self.retreats = [
            self._retreat(wave) for wave in reversed(range(num_waves)) if training
        ]

    def drop_out(self, rate: float, rng: np.random.Generator) -> None:
        """Sample the next pass's dropout masks for every layer except the top one."""
        for layer in range(LSTM_LAYERS - 1):
            mask = self.masks[layer + 1 : layer + 1 + self.steps, layer]
            mask[:] = rng.random(mask.shape, dtype=np.float32) >= rate
        self.masks *= 1 / (1 - rate)

    def forward(self, layers: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
        """Run the forward pass and return the top layer's last hidden state (units x samples)."""
        self.bottom[:], self.kernels[:] = (
            layers[0] * self.halves,
            layers[3::3] * self.halves,
        )
        self.recurrents[:], self.totals[2] = (
            layers[1::3] * self.halves,
            layers[2::3] * self.halves,
        )
        self.inputs[:] = windows.transpose(1, 2, 0)
        if not self.retreats:
            # Reset the double buffers, which still hold the previous batch's final states.
            self.hidden[:] = self.cells[:] = 0
        for forward_step in self.advances:
            forward_step()
        return self.last

    def backward(
        self, layers: list[np.ndarray], d_last_hidden: np.ndarray
    ) -> list[np.ndarray]:
        """Return the layers' weight gradients, given the gradient of the :meth:`forward` output."""
        self.kernels[:], self.recurrents[:] = layers[3::3], layers[1::3]
        self.spare[4:] = 0
        _, d_hidden, _, _ = self.spare[4:]
        d_hidden[-1] = d_last_hidden
        for backward_step in self.retreats:
            backward_step()
        return [
            grad
            for layer in range(LSTM_LAYERS)
            for grad in self._weight_gradients(layer)
        ]

    def _places(self, wave: int) -> tuple[int, int, slice, slice, slice]:
        """Return a wave's current and next slots and its active, source and target layer slices.

        Each source layer provides the input of the target layer directly above it.
        """
        start = max(0, wave - self.steps + 1)
        end = min(LSTM_LAYERS, wave + 1)
        source = slice(max(start, 1) - 1, end - 1)
        target = slice(max(start, 1), end)
        num_slots = len(self.hidden)
        return (
            wave % num_slots,
            (wave + 1) % num_slots,
            slice(start, end),
            source,
            target,
        )

    def _advance(self, wave: int) -> Callable[[], None]:
        """Build a closure that runs one wave of the forward pass."""
        slot, next_slot, active, source, target = self._places(wave)
        all_logits, (_, _, units, samples) = self.totals[0], self.hidden.shape
        bottom_kernel, kernels, recurrent_kernels = (
            self.bottom,
            self.kernels[source],
            self.recurrents[active],
        )
        inputs = self.inputs[wave] if wave < self.steps else None
        mask = None if self.masks is None else self.masks[slot, source]
        source_hidden, target_inputs = (
            self.hidden[slot, source],
            self.passed[slot, source],
        )
        (logits, product, biases), bottom_logits, target_logits = (
            self.totals[:, active],
            all_logits[0],
            all_logits[target],
        )
        logits_by_gate = logits.reshape(-1, 4, units, samples).swapaxes(0, 1)
        output_gate, input_gate, forget_gate, candidate = gates = self.gates[
            slot, :, active
        ]
        sigmoids, cell_tanh, one, half = (
            gates[:3],
            self.squashed[slot, active],
            self.one,
            self.half,
        )
        hidden, next_hidden = self.hidden[slot, active], self.hidden[next_slot, active]
        cell, next_cell = self.cells[slot, active], self.cells[next_slot, active]

        def forward_step() -> None:
            nonlocal logits, sigmoids, next_cell
            if inputs is not None:
                np.matmul(bottom_kernel, inputs, out=bottom_logits)
            if mask is not None:
                np.multiply(source_hidden, mask, out=target_inputs)
            np.matmul(kernels, target_inputs, out=target_logits)
            logits += biases
            logits += np.matmul(recurrent_kernels, hidden, out=product)
            gates[...] = logits_by_gate
            np.tanh(gates, out=gates)
            sigmoids += one
            sigmoids *= half
            np.multiply(forget_gate, cell, out=next_cell)
            next_cell += np.multiply(input_gate, candidate, out=cell_tanh)
            np.multiply(output_gate, np.tanh(next_cell, out=cell_tanh), out=next_hidden)

        return forward_step

    def _retreat(self, wave: int) -> Callable[[], None]:
        """Build a closure that runs one wave of the backward pass."""
        slot, _, active, source, target = self._places(wave)
        kernels, recurrent_kernels = self.kernels[source].mT, self.recurrents[active].mT
        mask = None if self.masks is None else self.masks[slot, source]
        output_gate, input_gate, forget_gate, candidate = gates = self.gates[
            slot, :, active
        ]
        d_output, d_input, d_forget, d_candidate = deltas = self.spare[:4, active]
        d_upstream, d_hidden, d_cell, scratch = self.spare[4:, active]
        sigmoids, d_sigmoids, d_source = gates[:3], deltas[:3], self.spare[4, source]
        cell, cell_tanh, one = (
            self.cells[slot, active],
            self.squashed[slot, active],
            self.one,
        )
        active_deltas, target_deltas = (
            self.deltas[slot, active],
            self.deltas[slot, target],
        )
        deltas_by_gate = active_deltas.reshape(-1, 4, *cell.shape[1:]).swapaxes(0, 1)

        def backward_step() -> None:
            nonlocal d_hidden, d_cell, d_sigmoids, d_output, d_input, d_forget, d_source
            d_hidden += d_upstream
            d_cell_from_hidden = _tanh_gradient(cell_tanh, output_gate, one, scratch)
            d_cell_from_hidden *= d_hidden
            d_cell += d_cell_from_hidden
            np.subtract(one, sigmoids, out=d_sigmoids)
            d_sigmoids *= sigmoids
            d_output *= cell_tanh
            d_output *= d_hidden
            d_input *= candidate
            d_forget *= cell
            for delta in (
                d_input,
                d_forget,
                _tanh_gradient(candidate, input_gate, one, d_candidate),
            ):
                delta *= d_cell
            d_cell *= forget_gate
            deltas_by_gate[...] = deltas
            np.matmul(recurrent_kernels, active_deltas, out=d_hidden)
            np.matmul(kernels, target_deltas, out=d_source)
            if mask is not None:
                d_source *= mask

        return backward_step

    def _weight_gradients(self, layer: int) -> list[np.ndarray]:
        waves = slice(layer, layer + self.steps)
        deltas = self.deltas[waves, layer]
        return [
            _sum_over_steps(
                deltas, self.passed[waves, layer - 1] if layer else self.inputs
            ),
            _sum_over_steps(deltas, self.hidden[waves, layer]),
            deltas.sum(axis=0).sum(axis=1),
        ]


def mini_batches(
    rows: np.ndarray, size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Shuffle the rows and split them into batches of at most ``size``.

    Batches are evenly sized because a very small final batch would give a noisy gradient.
    """
    return (
        np.array_split(rng.permutation(rows), math.ceil(len(rows) / size))
        if len(rows)
        else []
    )


def adam_step(
    state: np.ndarray, gradient: np.ndarray, step: float, learning_rate: float
) -> None:
    """Apply one Adam update in place. The rows of ``state`` are the weights and the two moments."""
    weights, mean, variance = state
    mean += (1 - ADAM_BETA1) * (gradient - mean)
    variance += (1 - ADAM_BETA2) * (gradient * gradient - variance)
    step_size = learning_rate * math.sqrt(1 - ADAM_BETA2**step) / (1 - ADAM_BETA1**step)
    weights -= step_size * mean / (np.sqrt(variance) + ADAM_EPSILON)


def _squared_error(outputs: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the MSE over non-NaN labels and its gradient with respect to the outputs."""
    has_label = ~np.isnan(labels.T)
    errors = np.where(has_label, outputs - labels.T, 0)
    count = int(has_label.sum())
    return float(np.vdot(errors, errors)) / count, errors * (2 / count)


def _tanh_gradient(
    values: np.ndarray, factors: np.ndarray, one: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Compute the derivative of tanh from its output ``values``, multiplied by ``factors``."""
    np.subtract(one, np.multiply(values, values, out=out), out=out)
    return np.multiply(out, factors, out=out)


def _sum_over_steps(deltas: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Sum the weight gradient over time steps, using whichever equivalent form copies less data."""
    _, width, samples = inputs.shape
    if samples >= width:
        return (deltas @ inputs.transpose(0, 2, 1)).sum(axis=0)
    return np.tensordot(deltas, inputs, axes=([0, 2], [0, 2]))


def _linear_shapes(widths: tuple[int, ...]) -> list[tuple[int, int]]:
    return [(fan_out, n) for fan_in, fan_out in pairwise(widths) for n in (fan_in, 1)]


def _init_linear_weights(
    widths: tuple[int, ...], rng: np.random.Generator
) -> list[np.ndarray]:
    layers = (
        (_glorot_uniform(fan_out, fan_in, rng), np.zeros(fan_out))
        for fan_in, fan_out in pairwise(widths)
    )
    return [param for layer in layers for param in layer]


def _linear_gradients(delta: np.ndarray, inputs: np.ndarray) -> list[np.ndarray]:
    return [delta @ inputs.T, delta.sum(axis=1)]


def _glorot_uniform(fan_out: int, fan_in: int, rng: np.random.Generator) -> np.ndarray:
    limit = math.sqrt(6 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, (fan_out, fan_in))


def _flatten(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([array.ravel() for array in arrays])
