"""A small multiple-instance learning classifier trained on bag-level labels only.

Uses the gated attention pooling of Ilse, Tomczak and Welling, "Attention-based Deep Multiple
Instance Learning" (2018).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from beatledger.llm.arrays import sizes_to_offsets
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAGS_PER_BATCH = 64
_LEARNING_RATE = 5e-3
_WEIGHT_DECAY = 1e-3
_ADAM_BETAS = (0.9, 0.999)
_MIN_STD = 0.05


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance; the last two are per bag."""

    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Gated attention model, holding feature standardisation statistics and named weights."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, features: np.ndarray, rng: np.random.Generator
    ) -> "AttentionModel":
        """Initialise a model that scores every bag 0.5, fitting its scaling to any features given."""
        samples = features if len(features) else np.zeros((1, features.shape[1]))

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        weights = {
            "encoder": init_weights(samples.shape[1], _ENCODING_SIZE),
            "encoder_bias": np.zeros(_ENCODING_SIZE),
            "signal": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            "gate": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            "attention": init_weights(_ATTENTION_SIZE),
            "output": np.zeros(_ENCODING_SIZE),
            "output_bias": np.zeros(1),
        }
        return cls(
            samples.mean(axis=0), np.maximum(samples.std(axis=0), _MIN_STD), weights
        )

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.spread

    def forward(self, bag_sizes: np.ndarray, features: np.ndarray) -> Activations:
        """Encode instances, apply attention pooling and score each bag. Bags must be non-empty."""
        w = self.weights
        starts = sizes_to_offsets(bag_sizes)[:-1]
        encodings = np.maximum(
            self._standardised(features) @ w["encoder"] + w["encoder_bias"], 0
        )
        signals = np.tanh(encodings @ w["signal"])
        gates = _sigmoid(encodings @ w["gate"])
        logits = (signals * gates) @ w["attention"]
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = _sigmoid(pooled @ w["output"] + w["output_bias"])
        return Activations(encodings, signals, gates, attention, pooled, scores)

    def gradients(
        self, bag_sizes: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag-level cross-entropy with respect to each weight."""
        w = self.weights
        encodings, signals, gates, attention, pooled, scores = self.forward(
            bag_sizes, features
        )
        errors = (scores - labels) / len(labels)
        weighted_errors = np.repeat(errors, bag_sizes) * attention
        grad_logits = weighted_errors * (
            encodings @ w["output"] - np.repeat(pooled @ w["output"], bag_sizes)
        )
        grad_products = np.outer(grad_logits, w["attention"])
        grad_signals = grad_products * gates * (1 - signals**2)
        grad_gates = grad_products * signals * gates * (1 - gates)
        grad_via_attention = grad_signals @ w["signal"].T + grad_gates @ w["gate"].T
        grad_encodings = (
            np.outer(weighted_errors, w["output"]) + grad_via_attention
        ) * (encodings > 0)
        return {
            "encoder": self._standardised(features).T @ grad_encodings,
            "encoder_bias": grad_encodings.sum(axis=0),
            "signal": encodings.T @ grad_signals,
            "gate": encodings.T @ grad_gates,
            "attention": (signals * gates).T @ grad_logits,
            "output": pooled.T @ errors,
            "output_bias": errors.sum(keepdims=True),
        }


def fit_attention(
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    steps: int,
    seed: int,
) -> AttentionModel:
    """Train on non-empty bags of instance features using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    instances = np.concatenate([np.zeros((0, n_features), np.float32), *bags])
    model = AttentionModel.untrained(instances, rng)
    bag_sizes = np.array(list(map(len, bags)))
    exp_avg, exp_avg_sq = (dict.fromkeys(model.weights, 0.0) for _ in _ADAM_BETAS)
    beta1, beta2 = _ADAM_BETAS
    for step in range(1, steps + 1) if bags else ():
        batch_idx = rng.integers(len(bags), size=_BAGS_PER_BATCH)
        features = np.concatenate([bags[index] for index in batch_idx])
        bias_correction = (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        step_size = _LEARNING_RATE * (1 - step / (steps + 1)) * bias_correction
        for name, grad in model.gradients(
            bag_sizes[batch_idx], features, labels[batch_idx]
        ).items():
            grad += _WEIGHT_DECAY * model.weights[name]
            exp_avg[name] = beta1 * exp_avg[name] + (1 - beta1) * grad
            exp_avg_sq[name] = beta2 * exp_avg_sq[name] + (1 - beta2) * grad**2
            model.weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
    return model
