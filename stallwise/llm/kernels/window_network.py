"""A small network that predicts a masked token from its context window: first its class, then its tree path."""

from dataclasses import dataclass
from math import prod

import numpy as np

from stallwise.llm.kernels.arrays import segment_sums, sizes_to_offsets
from stallwise.llm.kernels.word_tree import TreePaths

PADDING_ID = 0
_MOMENTUM, _DECAY = 0.9, 0.99
# AdaGrad's step size decays with every update of a tree node, so it starts at this multiple of Adam's learning rate.
_NODE_LEARNING_RATE = 10


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions.

    The input is ``radius`` tokens on each side, each mapped to one of ``symbols`` embeddings of size ``width``.
    ``forks`` is the number of internal nodes in the vocabulary's tree. Each has a vector of the same size, whose dot
    product with the projected context shifts the node's log-odds.
    """

    radius: int = 2
    symbols: int = 4096
    width: int = 8
    hidden: int = 32
    classes: int = 64
    forks: int = 0

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """The shapes of the embeddings, hidden and output weights and biases, context projection and node vectors."""
        input_dim = 2 * self.radius * self.width
        hidden = (input_dim, self.hidden)
        output = (self.hidden, self.classes)
        projection = (self.hidden, self.width)
        nodes = (self.forks, self.width)
        return [
            (self.symbols, self.width),
            hidden,
            (self.hidden,),
            output,
            (self.classes,),
            projection,
            nodes,
        ]


def windows(input_ids: np.ndarray, offsets: np.ndarray, radius: int) -> np.ndarray:
    """Build each token's context window, excluding the token itself and using ``PADDING_ID`` past text boundaries."""
    padded = np.insert(input_ids, np.repeat(offsets, radius), PADDING_ID)
    positions = np.arange(len(input_ids)) + np.repeat(
        radius * np.arange(1, len(offsets)), np.diff(offsets)
    )
    return np.column_stack(
        [padded[positions + shift] for shift in range(-radius, radius + 1) if shift]
    )


class WindowNetwork:
    """Embeddings, one ReLU hidden layer and a hierarchical softmax, stored as views of one flat ``weights`` array."""

    def __init__(self, config: NetworkConfig, weights: np.ndarray):
        self.shape = config
        self.weights = weights.astype(np.float32)

    @classmethod
    def untrained(
        cls, config: NetworkConfig, class_priors: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize a network that predicts the prior of every class and entry, regardless of context."""
        rng = np.random.default_rng(seed)
        network = cls(config, np.zeros(sum(map(prod, config.layers))))
        embeddings, hidden, _, _, output_bias, projection, _ = network._layers()
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden[:] = rng.normal(0, np.sqrt(2 / len(hidden)), hidden.shape)
        projection[:] = rng.normal(0, np.sqrt(1 / len(projection)), projection.shape)
        output_bias[:] = np.log(np.maximum(class_priors, 1e-12))
        return network

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray, paths: TreePaths | None = None
    ) -> np.ndarray:
        """Return the natural log-probability of each class given its context, or of each entry if ``paths`` is set."""
        _, activations, logits = self._forward(contexts)
        log_probs = logits[classes, np.arange(len(classes))]
        log_probs -= np.log(np.exp(logits, out=logits).sum(axis=0))
        if paths is not None:
            _, _, log_odds = self._turns(activations, paths)
            log_probs += segment_sums(
                np.minimum(log_odds, 0) - np.log1p(np.exp(-np.abs(log_odds))),
                paths.offsets,
                np.float32,
            )
        return log_probs

    def gradient(
        self, contexts: np.ndarray, classes: np.ndarray, paths: TreePaths | None = None
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood, in the same layout as the weights.

        The trailing node gradients are sparse: one row per step in ``paths`` instead of one per tree node.
        """
        embeddings, hidden, _, output, _, projection, _ = self._layers()
        inputs, activations, logits = self._forward(contexts)
        d_logits = np.exp(logits, out=logits)
        d_logits /= d_logits.sum(axis=0) * len(classes)
        d_logits[classes, np.arange(len(classes))] -= 1 / len(classes)
        d_context, d_nodes = np.zeros(
            (len(classes), self.shape.width), np.float32
        ), np.empty(0)
        if paths is not None:
            context_vecs, node_vecs, log_odds = self._turns(activations, paths)
            d_scores = (paths.signs * (np.tanh(log_odds / 2) - 1) / (2 * len(classes)))[
                :, None
            ]
            nonempty = np.flatnonzero(np.diff(paths.offsets))
            d_context[nonempty], d_nodes = (
                np.add.reduceat(d_scores * node_vecs, paths.offsets[nonempty]),
                d_scores * context_vecs,
            )
        d_hidden = (d_logits.T @ output.T + d_context @ projection.T) * (
            activations > 0
        )
        d_embeddings = _scatter_add_rows(
            contexts, d_hidden @ hidden.T, embeddings.shape
        )
        grads = [
            d_embeddings,
            inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            activations.T @ d_logits.T,
            d_logits.sum(axis=1),
        ]
        return np.concatenate(
            [grad.ravel() for grad in (*grads, activations.T @ d_context, d_nodes)],
            dtype=np.float32,
        )

    def _turns(
        self, activations: np.ndarray, paths: TreePaths
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the projected context, node vector and branch log-odds for each step in ``paths``."""
        *_, projection, node_weights = self._layers()
        context_vecs = np.repeat(
            activations @ projection, np.diff(paths.offsets), axis=0
        )
        node_vecs = node_weights.take(paths.forks, axis=0)
        return (
            context_vecs,
            node_vecs,
            paths.log_odds
            + paths.signs * np.einsum("ij,ij->i", context_vecs, node_vecs),
        )

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs, hidden activations and logits (one column per context, shifted so its maximum is 0)."""
        embeddings, hidden, hidden_bias, output, output_bias, _, _ = self._layers()
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        activations = np.maximum(inputs @ hidden + hidden_bias, 0)
        logits = output.T @ activations.T
        logits += output_bias[:, None]
        logits -= logits.max(axis=0)
        return inputs, activations, logits

    def _layers(self) -> list[np.ndarray]:
        offsets = sizes_to_offsets([prod(layer) for layer in self.shape.layers])
        return [
            chunk.reshape(layer)
            for chunk, layer in zip(
                np.split(self.weights, offsets[1:-1]), self.shape.layers
            )
        ]


class Trainer:
    """Trains a copy of a network, using Adam (Kingma and Ba, 2015) for dense weights and AdaGrad for visited nodes."""

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self.network = WindowNetwork(network.shape, network.weights)
        self.steps = 0
        self._rate = learning_rate
        *dense_shapes, node_shape = network.shape.layers
        self._dense, node_weights = np.split(
            self.network.weights, [sum(map(prod, dense_shapes))]
        )
        self._forks = node_weights.reshape(node_shape)
        self._fork_squares = np.ones(network.shape.forks, np.float32)
        self._mean, self._square = np.zeros((2, len(self._dense)), np.float32)

    def step(self, contexts: np.ndarray, classes: np.ndarray, paths: TreePaths) -> None:
        """Run one optimizer step on a batch."""
        dense_grad, path_grads = np.split(
            self.network.gradient(contexts, classes, paths), [len(self._dense)]
        )
        # The epsilon keeps the moving averages of unused embeddings from decaying into slow subnormal floats.
        dense_grad += 1e-15
        self.steps += 1
        self._mean += (1 - _MOMENTUM) * (dense_grad - self._mean)
        self._square += (1 - _DECAY) * (dense_grad * dense_grad - self._square)
        step_size = (
            self._rate * (1 - _DECAY**self.steps) ** 0.5 / (1 - _MOMENTUM**self.steps)
        )
        self._dense -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)

        nodes, rows = np.unique(paths.forks, return_inverse=True)
        node_grads = len(classes) * _scatter_add_rows(
            rows, path_grads, (len(nodes), self.network.shape.width)
        ).astype(np.float32)
        self._fork_squares[nodes] += (
            np.einsum("ij,ij->i", node_grads, node_grads) / self.network.shape.width
        )
        self._forks[nodes] -= (
            node_grads
            * (_NODE_LEARNING_RATE * self._rate / np.sqrt(self._fork_squares[nodes]))[
                :, None
            ]
        )


def _scatter_add_rows(
    row_indices: np.ndarray, vectors: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum ``vectors`` into a zero matrix of the given shape at ``row_indices``."""
    flat_indices = row_indices.astype(np.intp)[..., None] * shape[1] + np.arange(
        shape[1]
    )
    return np.bincount(flat_indices.ravel(), vectors.ravel(), prod(shape)).reshape(
        shape
    )
