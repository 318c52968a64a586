"""Forward and backward passes of a small convolutional classifier, for one batch within a task."""

from __future__ import annotations

import io
import math
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class Network:
    """Strided convolutions with ReLU, followed by mean pooling over time and a softmax layer.

    Inputs are decibels with shape ``(examples, time steps, bands)``. With no convolutions and a
    single time step of band levels as input, this reduces to softmax regression.

    Attributes:
        classes: The label id of each output.
        center: Per-band offset subtracted from the input.
        scale: Per-band multiplier applied after centering.
        convolutions: ``(kernel steps, kernel bands, filter count)`` for each layer. The stride
            equals the kernel size.
        parameters: All layer matrices flattened into one vector. Each matrix's last row is its bias.
    """

    classes: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    convolutions: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls,
        classes: Sequence[int],
        center: Sequence[float],
        scale: Sequence[float],
        convolutions: Sequence[tuple[int, int, int]],
    ) -> Network:
        """Initialize a network with seeded random filters and uniform class probabilities."""
        layers = np.array(convolutions, dtype=int).reshape(-1, 3)
        *conv_shapes, output_shape = _layer_shapes(layers, len(center), len(classes))
        rng = np.random.default_rng(0)
        matrices = [
            rng.normal(0, math.sqrt(2 / rows), rows * n) for rows, n in conv_shapes
        ]
        parameters = np.concatenate(
            [*matrices, np.zeros(math.prod(output_shape))], dtype=np.float32
        )
        return cls(
            np.int64(classes), np.float32(center), np.float32(scale), layers, parameters
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Network:
        """Deserialize a network from the contents of a weights file."""
        with np.load(io.BytesIO(content), allow_pickle=False) as arrays:
            return cls(*(arrays[field.name] for field in fields(cls)))

    def to_bytes(self) -> bytes:
        """Serialize the attributes to a NumPy archive, the weights file format."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    def with_parameters(self, parameters: Sequence[float] | np.ndarray) -> Network:
        """Return a network with the same architecture and a copy of ``parameters``."""
        return replace(self, parameters=np.array(parameters, np.float32))

    def as_linear(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each class's bias and weights for raw band levels. Only valid without convolutions."""
        (matrix,) = self._matrices
        weights = matrix[:-1].T.astype(np.float64) * self.scale
        return matrix[-1] - weights @ self.center, weights

    def prepare(self, decibels: np.ndarray) -> np.ndarray:
        """Build the first layer's normalized input patches, which do not depend on ``parameters``."""
        values = (decibels.astype(np.float32, copy=False) - self.center) * self.scale
        kernel = self.convolutions[0, :2] if len(self.convolutions) else (1, 1)
        return _to_patches(values[..., None], *kernel)

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return probabilities with shape ``(examples, classes)`` for prepared inputs."""
        return self._forward(inputs)[0]

    def gradient(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy with respect to ``parameters``."""
        probabilities, pooled, layer_cache = self._forward(inputs)
        error = (probabilities - (labels[:, None] == self.classes)) / len(labels)
        error = error.astype(pooled.dtype)
        gradients = [(pooled.T @ error).ravel(), error.sum(axis=0)]
        if layer_cache:
            n, steps, bands, channels = layer_cache[-1][1].shape
            error = (error @ self._matrices[-1][:-1].T).reshape(
                n, 1, bands, channels
            ) / steps
        for ix, (patches, activations) in reversed(list(enumerate(layer_cache))):
            error = (error * (activations > 0)).reshape(*patches.shape[:2], -1)
            gradients = _filter_gradient(patches, error) + gradients
            if ix:
                patch_grad = (error @ self._matrices[ix][:-1].T).reshape(
                    *activations.shape[:3], -1
                )
                error = _from_patches(
                    patch_grad, *self.convolutions[ix, :2], layer_cache[ix - 1][1].shape
                )
        return np.concatenate(gradients)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Return probabilities, pooled features, and each convolution's patches and activations."""
        *conv_matrices, output_matrix = self._matrices
        values, layer_cache = inputs, []
        for ix, matrix in enumerate(conv_matrices):
            if ix:
                values = _to_patches(values, *self.convolutions[ix, :2])
            patches = values.reshape(len(values), -1, len(matrix) - 1)
            values = (patches @ matrix[:-1]).reshape(*values.shape[:3], -1)
            bias = np.tile(matrix[-1], (*values.shape[1:3], 1))
            values += bias
            np.maximum(values, np.zeros_like(bias), out=values)
            layer_cache.append((patches, values))
        by_step = values.reshape(*values.shape[:2], -1)
        pooled = by_step[:, 0] if by_step.shape[1] == 1 else by_step.mean(axis=1)
        logits = (pooled @ output_matrix[:-1] + output_matrix[-1]).astype(np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True), pooled, layer_cache

    @cached_property
    def _matrices(self) -> list[np.ndarray]:
        """Per-layer views of ``parameters``, which reflect in-place updates."""
        shapes = _layer_shapes(self.convolutions, len(self.center), len(self.classes))
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        chunks = np.split(self.parameters, ends[:-1])
        return [
            chunk.reshape(shape) for chunk, shape in zip(chunks, shapes, strict=True)
        ]


def _layer_shapes(
    convolutions: np.ndarray, n_bands: int, n_classes: int
) -> list[tuple[int, int]]:
    shapes, channels = [], 1
    for steps, bands, filters in convolutions.tolist():
        shapes.append((steps * bands * channels + 1, filters))
        n_bands = math.ceil(n_bands / bands)
        channels = filters
    return [*shapes, (n_bands * channels + 1, n_classes)]


def _filter_gradient(patches: np.ndarray, error: np.ndarray) -> list[np.ndarray]:
    """Sum weight and bias gradients computed per example, as small matrix products are fastest."""
    bias_grad = np.ones(error.shape[1], error.dtype) @ error
    return [(error.mT @ patches).sum(axis=0).T.ravel(), bias_grad.sum(axis=0)]


def _to_patches(values: np.ndarray, steps: int, bands: int) -> np.ndarray:
    """Flatten each kernel-sized patch onto the last axis, zero-padding incomplete patches."""
    n, n_steps, n_bands, channels = values.shape
    if n_steps % steps or n_bands % bands:
        values = np.pad(
            values, [(0, 0), (0, -n_steps % steps), (0, -n_bands % bands), (0, 0)]
        )
    rows = values.shape[1] // steps
    columns = values.shape[2] // bands
    grid = values.reshape(n, rows, steps, columns, bands * channels)
    return grid.swapaxes(2, 3).reshape(n, rows, columns, steps * bands * channels)


def _from_patches(
    patches: np.ndarray, steps: int, bands: int, shape: tuple
) -> np.ndarray:
    """Invert ``_to_patches``, restoring an array of the given ``shape``."""
    n, rows, columns, _ = patches.shape
    grid = patches.reshape(n, rows, columns, steps, -1).swapaxes(2, 3)
    return grid.reshape(n, rows * steps, columns * bands, -1)[:, : shape[1], : shape[2]]
