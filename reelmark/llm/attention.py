"""Gated attention for multiple instance learning (Ilse, Tomczak and Welling, ICML 2018).

A dense layer encodes each instance, gated attention weights it within its bag, and a logistic
output unit scores the weighted mean of the encodings. Labels are provided only at the bag level.
"""

from typing import NamedTuple

import numpy as np

from reelmark.llm.arrays import Ragged

HIDDEN_UNITS, ATTENTION_UNITS = 32, 16
_STEPS = 600
_BAGS_PER_STEP = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.003


class AttentionNetwork(NamedTuple):
    """Network parameters. The same structure is used for their loss gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, bags: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-empty bag's probability and each instance's attention weight."""
        *_, weights, _, probabilities = self._forward(bags)
        return probabilities, weights

    def gradient(self, bags: Ragged, labels: np.ndarray) -> "AttentionNetwork":
        """Return the gradient of the mean cross-entropy loss."""
        encoded, content, gate, weights, pooled, probabilities = self._forward(bags)
        bag_indices = bags.owners()
        errors = (probabilities - labels) / len(labels)
        weighted_errors = errors[bag_indices] * weights
        grad_logits = weighted_errors * (
            encoded @ self.output - (pooled @ self.output)[bag_indices]
        )
        grad_gated = np.outer(grad_logits, self.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_errors, self.output) + grad_content @ self.content.T
        )
        grad_preactivation = (grad_encoded + grad_gate @ self.gate.T) * (1 - encoded**2)
        return AttentionNetwork(
            encoder=bags.values.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=(content * gate).T @ grad_logits,
            output=pooled.T @ errors,
            output_bias=errors.sum(keepdims=True),
        )

    def _forward(self, bags: Ragged) -> tuple[np.ndarray, ...]:
        bag_starts = bags.offsets[:-1]
        bag_indices = bags.owners()
        encoded = np.tanh(bags.values @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        weights = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_indices])
        weights /= np.add.reduceat(weights, bag_starts)[bag_indices]
        pooled = np.add.reduceat(weights[:, None] * encoded, bag_starts)
        probabilities = _sigmoid(pooled @ self.output + self.output_bias)
        return encoded, content, gate, weights, pooled, probabilities


def fit_network(bags: Ragged, labels: np.ndarray, seed: int = 0) -> AttentionNetwork:
    """Train with Adam on random mini-batches. With no training bags, the network predicts 0.5."""
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    network = AttentionNetwork(
        encoder=init_weights(bags.values.shape[1], HIDDEN_UNITS),
        encoder_bias=np.zeros(HIDDEN_UNITS),
        content=init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
        gate=init_weights(HIDDEN_UNITS, ATTENTION_UNITS),
        attention=init_weights(ATTENTION_UNITS),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]
    for step in range(1, _STEPS + 1 if bags.count else 0):
        batch_indices = rng.integers(bags.count, size=_BAGS_PER_STEP)
        gradients = network.gradient(bags.take(batch_indices), labels[batch_indices])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            grad += _WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
