"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A batch is a matrix with one row per instance, plus the ``bag_sizes`` of its contiguous, non-empty bags.
"""

from typing import NamedTuple

import numpy as np

from grossup.llm.batches import sizes_to_offsets

EMBEDDING_WIDTH = 32
ATTENTION_WIDTH = 16

BAGS_PER_STEP = 128
LEARNING_RATE = 0.01

# Gaussian prior on the weights (L2 regularisation). Its effect decreases as the number of bags grows.
PRIOR_PRECISION = 2.0

# Adam decay rates (beta1, beta2) for the first and second moments of the gradient.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999

Weights = dict[str, np.ndarray]


class Activations(NamedTuple):
    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights, zeroing the output layer so that every bag initially scores 0.5."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "embed": sample_normal(n_features, EMBEDDING_WIDTH),
        "embed_bias": np.zeros(EMBEDDING_WIDTH),
        "content": sample_normal(EMBEDDING_WIDTH, ATTENTION_WIDTH),
        "gate": sample_normal(EMBEDDING_WIDTH, ATTENTION_WIDTH),
        "attend": sample_normal(ATTENTION_WIDTH),
        "output": np.zeros(EMBEDDING_WIDTH),
        "output_bias": np.zeros(1),
    }


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    starts = sizes_to_offsets(bag_sizes)[:-1]
    embedded = np.tanh(instances @ weights["embed"] + weights["embed_bias"])
    content = np.tanh(embedded @ weights["content"])
    gate = _sigmoid(embedded @ weights["gate"])
    energy = (content * gate) @ weights["attend"]
    exp_energy = np.exp(
        energy - np.repeat(np.maximum.reduceat(energy, starts), bag_sizes)
    )
    attention = exp_energy / np.repeat(np.add.reduceat(exp_energy, starts), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * embedded, starts)
    score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(embedded, content, gate, attention, pooled, score)


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over bags."""
    embedded, content, gate, attention, pooled, score = forward(
        weights, instances, bag_sizes
    )
    d_logit = (score - labels) / len(labels)
    d_instance = attention * np.repeat(d_logit, bag_sizes)
    d_energy = d_instance * (
        embedded @ weights["output"] - np.repeat(pooled @ weights["output"], bag_sizes)
    )
    d_gated = np.outer(d_energy, weights["attend"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_via_attention = d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_embedding = (np.outer(d_instance, weights["output"]) + d_via_attention) * (
        1 - embedded**2
    )
    return {
        "embed": instances.T @ d_embedding,
        "embed_bias": d_embedding.sum(axis=0),
        "content": embedded.T @ d_content,
        "gate": embedded.T @ d_gate,
        "attend": (content * gate).T @ d_energy,
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> Weights:
    """Train with Adam on random mini-batches of bags, with the learning rate decaying linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(instances.shape[1], rng)
    bags = np.split(instances, sizes_to_offsets(bag_sizes)[1:-1])
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1 if len(labels) else 0):
        batch = rng.choice(len(labels), min(BAGS_PER_STEP, len(labels)), replace=False)
        grads = compute_gradients(
            weights,
            np.concatenate([bags[i] for i in batch]),
            bag_sizes[batch],
            labels[batch],
        )
        lr = (
            LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - SQUARE_DECAY**step)
            / (1 - MEAN_DECAY**step)
        )
        for name, grad in grads.items():
            if not name.endswith("bias"):
                grad = grad + PRIOR_PRECISION / len(labels) * weights[name]
            first_moment[name] = (
                MEAN_DECAY * first_moment[name] + (1 - MEAN_DECAY) * grad
            )
            second_moment[name] = (
                SQUARE_DECAY * second_moment[name] + (1 - SQUARE_DECAY) * grad**2
            )
            weights[name] -= (
                lr * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
