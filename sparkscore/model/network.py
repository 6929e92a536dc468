"""Feed-forward network with parameters stored in one flat vector, which is cheap to broadcast and average."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

ACTIVATIONS = ("ReLU", "LeakyReLU", "GELU")
LEAKY_SLOPE = 0.01
NORM_EPSILON = 1e-5

# Rows are processed in fixed-size, padded blocks. Every row takes the same path through the matrix kernels,
# so identical rows give bitwise-identical results regardless of position, and each block fits in the CPU cache.
BLOCK_ROWS = 128

CACHE_LINE_BYTES = 64

# Hart's (1968) rational approximation of the normal tail, accurate to double precision; highest degree first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Beyond this cutoff the tail probability underflows in double precision.
_TAIL_CUTOFF = 40


def aligned_array(
    shape: tuple[int, ...], dtype: np.dtype, fill_value: np.ndarray | float = 0
) -> np.ndarray:
    """Allocate a cache-line-aligned array. With NumPy's default alignment, SIMD loads and stores can span two lines."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + CACHE_LINE_BYTES, np.uint8)
    array = np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)
    array[...] = fill_value
    return array


def _evaluate_polynomial(
    coefficients: tuple[np.ndarray, ...], x: np.ndarray, out: np.ndarray
) -> np.ndarray:
    highest, *middle, lowest = coefficients
    result = np.multiply(x, highest, out=out)
    for coefficient in middle:
        result += coefficient
        result *= x
    result += lowest
    return result


@lru_cache(maxsize=256)
def constants(dtype: np.dtype, *numbers: float) -> tuple[np.ndarray, ...]:
    """Return ``numbers`` as cached 0-d arrays. Converting a Python scalar costs more than scaling a short vector."""
    return tuple(np.array(number, dtype) for number in numbers)


def make_block_normal_cdf(
    shape: tuple[int, ...], dtype: np.dtype
) -> Callable[[np.ndarray], tuple[np.ndarray, ...]]:
    """Build ``normal_cdf_and_gaussian`` for a fixed block shape. Each call overwrites the previous results."""
    abs_values, gaussian, tail, divisor = (
        aligned_array(shape, dtype) for _ in range(4)
    )
    numerator = constants(dtype, *_TAIL_NUMERATOR)
    denominator = constants(dtype, *_TAIL_DENOMINATOR)
    half, minus_half = constants(dtype, 0.5, -0.5)
    sign_bit = np.array(-0.0, dtype).view(f"u{dtype.itemsize}")
    tail_bits = tail.view(sign_bit.dtype)
    signs = divisor.view(sign_bit.dtype)

    def evaluate(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not np.abs(values, out=abs_values).max(initial=0) <= _TAIL_CUTOFF:
            np.minimum(abs_values, _TAIL_CUTOFF, out=abs_values)
        np.multiply(abs_values, minus_half, out=gaussian)
        np.exp(np.multiply(gaussian, abs_values, out=gaussian), out=gaussian)
        np.divide(
            _evaluate_polynomial(numerator, abs_values, tail),
            _evaluate_polynomial(denominator, abs_values, divisor),
            out=tail,
        )
        np.subtract(half, np.multiply(tail, gaussian, out=tail), out=tail)
        # Bitwise equivalent of ``np.copysign``, which is not vectorised.
        np.abs(tail, out=tail)
        np.bitwise_or(
            tail_bits,
            np.bitwise_and(values.view(signs.dtype), sign_bit, out=signs),
            out=tail_bits,
        )
        return np.add(tail, half, out=tail), gaussian

    return evaluate


def normal_cdf_and_gaussian(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the standard normal CDF and the intermediate Gaussian term ``exp(-values ** 2 / 2)``."""
    return make_block_normal_cdf(values.shape, values.dtype)(values)


def normal_cdf(values: np.ndarray) -> np.ndarray:
    """Compute the standard normal CDF, which NumPy does not provide."""
    return normal_cdf_and_gaussian(values)[0]


class LayerShape(NamedTuple):
    """Specification of a linear layer, optionally followed by batch normalisation and an activation."""

    n_inputs: int
    n_units: int
    normalised: bool
    activation: str | None

    @property
    def n_trainable(self) -> int:
        """The number of trainable parameters: weights, biases, and batch norm gains and shifts."""
        return self.n_units * (self.n_inputs + (3 if self.normalised else 1))

    @property
    def n_values(self) -> int:
        """The number of stored values: ``n_trainable`` plus the batch norm means and variances."""
        return self.n_trainable + 2 * self.n_units * self.normalised


class Layer(NamedTuple):
    """A layer's arrays, as views into the network's flat vector. ``weights`` has one row per unit."""

    weights: np.ndarray
    bias: np.ndarray
    norm_mean: np.ndarray | None
    norm_var: np.ndarray | None
    norm_gain: np.ndarray | None
    norm_shift: np.ndarray | None
    activation: str | None

    def for_blocks(self, n_rows: int) -> Callable[[np.ndarray], np.ndarray]:
        """Build the inference forward pass for blocks of ``n_rows``. Each call overwrites the previous result."""
        steps = [(np.add, self.bias)]
        if self.norm_mean is not None:
            scale = self.norm_gain / np.sqrt(self.norm_var + NORM_EPSILON)
            steps += [
                (np.subtract, self.norm_mean),
                (np.multiply, scale),
                (np.add, self.norm_shift),
            ]
        if self.activation not in (None, "LeakyReLU", "GELU"):
            steps.append((np.maximum, np.zeros_like(self.bias)))
        weights = self.weights.T
        outputs = aligned_array((n_rows, len(self.bias)), self.bias.dtype)
        # Expand each vector to the block shape once, instead of having NumPy broadcast it for every block.
        steps = [
            (operation, aligned_array(outputs.shape, outputs.dtype, vector))
            for operation, vector in steps
        ]
        block_cdf = (
            make_block_normal_cdf(outputs.shape, outputs.dtype)
            if self.activation == "GELU"
            else None
        )

        def forward(inputs: np.ndarray) -> np.ndarray:
            np.matmul(inputs, weights, out=outputs)
            for operation, operand in steps:
                operation(outputs, operand, out=outputs)
            if self.activation == "LeakyReLU":
                np.maximum(outputs, LEAKY_SLOPE * outputs, out=outputs)
            elif self.activation == "GELU":
                np.multiply(outputs, block_cdf(outputs)[0], out=outputs)
            return outputs

        return forward


@dataclass(frozen=True, eq=False)
class Network:
    """Feed-forward network. ``values`` holds all trainable parameters, followed by the batch norm statistics."""

    shapes: tuple[LayerShape, ...]
    values: np.ndarray

    @classmethod
    def zeros(cls, shapes: Sequence[LayerShape], dtype: type = np.float64) -> Network:
        """Create a zero-initialised network with the given layer shapes."""
        return cls(
            tuple(shapes),
            aligned_array((sum(shape.n_values for shape in shapes),), dtype),
        )

    @classmethod
    def from_records(cls, records: Sequence[Mapping]) -> Network:
        """Build a network from the ``layers`` of a model bundle."""
        shapes = [
            LayerShape(
                len(record["weights"][0]),
                len(record["bias"]),
                record["norm_mean"] is not None,
                record["activation"],
            )
            for record in records
        ]
        network = cls.zeros(shapes)
        for layer, record in zip(network.layers(), records):
            for name, view in layer._asdict().items():
                if isinstance(view, np.ndarray):
                    view[...] = record[name]
        return network

    def to_records(self) -> list[dict]:
        """Serialise the layers to the format read by ``from_records``."""
        return [
            {
                name: value.tolist() if isinstance(value, np.ndarray) else value
                for name, value in layer._asdict().items()
            }
            for layer in self.layers()
        ]

    @property
    def input_width(self) -> int:
        """The number of inputs to the first layer."""
        return self.shapes[0].n_inputs

    @property
    def trainable(self) -> np.ndarray:
        """A view of the trainable parameters."""
        return self.values[: sum(shape.n_trainable for shape in self.shapes)]

    def layers(self) -> list[Layer]:
        """Return the layers in order. Their arrays are views, so writing to them modifies the network."""
        trainable = self.trainable
        statistics = self.values[len(self.trainable) :]
        layers = []
        for shape in self.shapes:
            weights, vectors, trainable = np.split(
                trainable, [shape.n_units * shape.n_inputs, shape.n_trainable]
            )
            moments, statistics = np.split(
                statistics, [shape.n_values - shape.n_trainable]
            )
            bias, *affine = vectors.reshape(-1, shape.n_units)
            norm = (
                (*moments.reshape(2, -1), *affine) if shape.normalised else (None,) * 4
            )
            layers.append(
                Layer(weights.reshape(shape.n_units, -1), bias, *norm, shape.activation)
            )
        return layers

    def logits(self, inputs: np.ndarray, block_rows: int = BLOCK_ROWS) -> np.ndarray:
        """Compute each row's logit in inference mode (no dropout, stored batch norm statistics)."""
        layers = [layer.for_blocks(block_rows) for layer in self.layers()]
        padded = np.pad(
            np.ascontiguousarray(inputs, self.values.dtype),
            ((0, -len(inputs) % block_rows), (0, 0)),
        )
        logits = np.empty(len(padded), self.values.dtype)
        for start in range(0, len(padded), block_rows):
            activations = padded[start : start + block_rows]
            for layer in layers:
                activations = layer(activations)
            logits[start : start + block_rows] = activations[:, 0]
        return logits[: len(inputs)]
