"""A small character-level CNN in NumPy that classifies variable-length spans in context.

Each character is embedded with its character class and its segment (before, inside or after the
span). The embeddings pass through one convolution, max pooling over the window and mean pooling
over the span, and one hidden layer. Windows in a batch are concatenated, so none is padded or
truncated to a fixed length.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from accesslens.llm.arrays import sizes_to_offsets, find_runs

KERNEL_SIZE = 5
EMBEDDING_DIM = 12
NUM_FILTERS = 40
HIDDEN_DIM = 24
MAX_CHARS = 1 << 14

_CHAR_CLASSES = [
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase,
    string.ascii_uppercase,
]
_CHAR_CLASS_LOOKUP = np.array(
    [
        next((i for i, chars in enumerate(_CHAR_CLASSES, 1) if chr(c) in chars), 0)
        for c in range(129)
    ]
)
_PADDING = "\0" * (KERNEL_SIZE - 1)


class Window(NamedTuple):
    before: str
    span: str
    after: str


class CharNetwork:
    """A CNN that maps windows to logits. All non-ASCII characters share one embedding."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        shapes = {
            "characters": (len(_CHAR_CLASS_LOOKUP), EMBEDDING_DIM),
            "classes": (3 * (len(_CHAR_CLASSES) + 1), EMBEDDING_DIM),
            "filters": (KERNEL_SIZE * EMBEDDING_DIM, NUM_FILTERS),
            "hidden": (2 * NUM_FILTERS, HIDDEN_DIM),
            "output": (HIDDEN_DIM, 1),
        }
        self.weights = {
            name: self._random.normal(0, (2 / shape[0]) ** 0.5, shape).astype(
                np.float32
            )
            for name, shape in shapes.items()
        }
        for name in ("filters", "hidden", "output"):
            self.weights[f"{name}_bias"] = np.zeros(shapes[name][1], np.float32)

    def logits(
        self, windows: Sequence[Window], max_chars: int = MAX_CHARS
    ) -> np.ndarray:
        """Compute logits in batches of about `max_chars`, pooling longer windows in chunks."""
        sizes = np.array(
            [sum(map(len, window)) + len(_PADDING) for window in windows], np.int64
        )
        logits = np.empty(len(windows))
        short_indices = np.flatnonzero(sizes <= max_chars)
        for start, size in zip(
            *find_runs(np.cumsum(sizes[short_indices]) // max_chars)
        ):
            batch = short_indices[start : start + size]
            logits[batch] = self._forward([windows[i] for i in batch])["logits"]
        for i in np.flatnonzero(sizes > max_chars):
            (logits[i],) = self._head(self._pool_in_chunks(windows[i], max_chars))[
                "logits"
            ]
        return logits

    def fit(
        self,
        windows: Sequence[Window],
        labels: np.ndarray,
        steps: int,
        batch_size: int = 48,
    ) -> None:
        """Minimise the logistic loss using Adam, with the learning rate decaying to zero."""
        exp_avg = {name: np.zeros_like(value) for name, value in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch = self._random.integers(len(windows), size=batch_size)
            lr = (
                0.012
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in self.gradients(
                [windows[i] for i in batch], labels[batch]
            ).items():
                exp_avg[name] += 0.1 * (grad - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
                update = exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                self.weights[name] -= lr * (update + 0.05 * self.weights[name])

    def gradients(
        self, windows: Sequence[Window], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean logistic loss with respect to each weight."""
        w, cache = self.weights, self._forward(windows)
        d_output = ((sigmoid(cache["logits"]) - labels) / len(labels)).astype(
            np.float32
        )[:, None]
        d_hidden = d_output @ w["output"].T * (cache["hidden"] > 0)
        d_max, d_mean = np.hsplit((d_hidden @ w["hidden"].T)[cache["window"]], 2)
        is_max = cache["maps"] == cache["pooled"][cache["window"], :NUM_FILTERS]
        d_conv = (d_max * is_max + d_mean * cache["share"]) * (cache["maps"] > 0)
        d_patches = d_conv @ w["filters"].T
        d_embeddings = np.zeros((len(cache["characters"]), EMBEDDING_DIM), np.float32)
        for shift, d_slice in enumerate(np.hsplit(d_patches, KERNEL_SIZE)):
            d_embeddings[shift : shift + len(d_slice)] += d_slice
        grads = {}
        for name in ("characters", "classes"):
            grads[name] = (
                np.eye(len(w[name]), dtype=np.float32)[cache[name]].T @ d_embeddings
            )
        for name, input_name, grad in (
            ("filters", "taps", d_conv),
            ("hidden", "pooled", d_hidden),
            ("output", "hidden", d_output),
        ):
            grads[name], grads[f"{name}_bias"] = cache[input_name].T @ grad, grad.sum(
                axis=0
            )
        return grads

    def _forward(self, windows: Sequence[Window]) -> dict[str, np.ndarray]:
        parts = [
            part
            for before, span, after in windows
            for part in (_PADDING + before, span, after)
        ]
        sizes = np.array([len(part) for part in parts]).reshape(-1, 3)
        segment_ids = np.repeat(np.tile([0, 1, 2], len(windows)), sizes.ravel())
        window_ids = np.repeat(np.arange(len(windows)), sizes.sum(axis=1))
        starts = sizes_to_offsets(sizes.sum(axis=1))[:-1]
        span_weights = (
            (segment_ids == 1) / np.maximum(sizes[window_ids, 1], 1)
        ).astype(np.float32)[:, None]
        cache = self._convolve(
            "".join([*parts, _PADDING]), np.pad(segment_ids, (0, len(_PADDING)))
        )
        maxima = np.maximum.reduceat(cache["maps"], starts)
        means = np.add.reduceat(cache["maps"] * span_weights, starts)
        return (
            cache
            | {"window": window_ids, "share": span_weights}
            | self._head(np.hstack([maxima, means]))
        )

    def _pool_in_chunks(self, window: Window, chunk_size: int) -> np.ndarray:
        """Pool a window in chunks that overlap by KERNEL_SIZE - 1, so results merge exactly."""
        parts = _PADDING + window.before, window.span, window.after, _PADDING
        offsets = sizes_to_offsets(list(map(len, parts)))
        maxima, sums = np.zeros((2, NUM_FILTERS))
        for start in range(0, offsets[3], chunk_size):
            end = min(start + chunk_size + len(_PADDING), offsets[4])
            slices = (
                p[max(start - offset, 0) : max(end - offset, 0)]
                for p, offset in zip(parts, offsets)
            )
            segment_ids = (
                np.searchsorted(offsets, np.arange(start, end), "right") - 1
            ) % 3
            feature_maps = self._convolve("".join(slices), segment_ids)["maps"]
            maxima = np.maximum(maxima, feature_maps.max(axis=0))
            sums += (segment_ids[: len(feature_maps)] == 1).astype(
                np.float32
            ) @ feature_maps
        return np.hstack([maxima, sums / max(len(window.span), 1)])[None]

    def _convolve(self, text: str, segment_ids: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        code_points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        char_ids = np.minimum(code_points, len(_CHAR_CLASS_LOOKUP) - 1)
        class_ids = 3 * _CHAR_CLASS_LOOKUP[char_ids] + segment_ids
        embeddings = w["characters"][char_ids] + w["classes"][class_ids]
        output_length = len(text) - len(_PADDING)
        patches = np.hstack(
            [embeddings[shift : shift + output_length] for shift in range(KERNEL_SIZE)]
        )
        feature_maps = np.maximum(patches @ w["filters"] + w["filters_bias"], 0)
        return {
            "characters": char_ids,
            "classes": class_ids,
            "taps": patches,
            "maps": feature_maps,
        }

    def _head(self, pooled: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        logits = (hidden @ w["output"] + w["output_bias"]).ravel()
        return {"pooled": pooled, "hidden": hidden, "logits": logits}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
