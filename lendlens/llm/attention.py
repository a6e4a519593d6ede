"""Gated attention model for multiple instance learning, trained on bag-level labels only.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning". An instance x is encoded as
h = tanh(Wx + b). Its weight is the softmax, within its bag, of w . (tanh(Vh) * sigmoid(Uh)), and a linear
classifier scores the weighted sum of the encodings.
"""

from types import SimpleNamespace

import numpy as np

from lendlens.llm.arrays import expand_runs, lengths_to_offsets
from lendlens.llm.labelled import sigmoid

_BAGS_PER_STEP = 64
_DROPOUT, _DECAY, _RATE = 0.1, 0.5, 0.004


class GatedAttention:
    """Gated attention network. Each bag is a run of consecutive instance rows and must be non-empty."""

    def __init__(self, features: int, hidden_dim: int, rng: np.random.Generator):
        shapes = {
            "encoder": (features, hidden_dim),
            "content": (hidden_dim, hidden_dim // 2),
            "gate": (hidden_dim, hidden_dim // 2),
        }
        shapes |= {"focus": (hidden_dim // 2,), "classifier": (hidden_dim,)}
        self.parameters = {
            name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
            for name, shape in shapes.items()
        }
        self.parameters |= {"encoder_bias": np.zeros(hidden_dim), "bias": np.zeros(1)}

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> SimpleNamespace:
        """Compute per-bag `log_odds`, per-instance `attention` weights and the intermediate activations."""
        params = self.parameters
        starts = lengths_to_offsets(bag_sizes)[:-1]
        encoded = np.tanh(instances @ params["encoder"] + params["encoder_bias"])
        content = np.tanh(encoded @ params["content"])
        gate = sigmoid(encoded @ params["gate"])
        scores = (content * gate) @ params["focus"]
        attention = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), bag_sizes)
        pooled = np.add.reduceat(encoded * attention[:, None], starts)
        log_odds = pooled @ params["classifier"] + params["bias"]
        return SimpleNamespace(
            encoded=encoded,
            content=content,
            gate=gate,
            attention=attention,
            pooled=pooled,
            log_odds=log_odds,
        )

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag-level log loss with respect to each parameter."""
        params = self.parameters
        outputs = self.forward(instances, bag_sizes)
        d_logits = (sigmoid(outputs.log_odds) - labels) / len(labels)
        d_instance_logits = np.repeat(d_logits, bag_sizes) * outputs.attention
        d_scores = d_instance_logits * (
            outputs.encoded @ params["classifier"]
            - np.repeat(outputs.log_odds - params["bias"], bag_sizes)
        )
        d_gated = np.outer(d_scores, params["focus"])
        d_content = d_gated * outputs.gate * (1 - outputs.content**2)
        d_gate = d_gated * outputs.content * outputs.gate * (1 - outputs.gate)
        d_encoded = (
            np.outer(d_instance_logits, params["classifier"])
            + d_content @ params["content"].T
            + d_gate @ params["gate"].T
        )
        d_encoded *= 1 - outputs.encoded**2
        return {
            "encoder": instances.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": outputs.encoded.T @ d_content,
            "gate": outputs.encoded.T @ d_gate,
            "focus": d_scores @ (outputs.content * outputs.gate),
            "classifier": d_logits @ outputs.pooled,
            "bias": d_logits.sum(keepdims=True),
        }


def train_attention(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    hidden_dim: int,
    steps: int,
    seed: int,
) -> GatedAttention:
    """Train the network using Adam with decoupled weight decay (AdamW) on class-balanced mini-batches of bags."""
    rng = np.random.default_rng(seed)
    network = GatedAttention(instances.shape[1], hidden_dim, rng)
    starts = lengths_to_offsets(bag_sizes)
    bags_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    moments = {
        name: np.zeros((2, *param.shape)) for name, param in network.parameters.items()
    }
    for step in range(1, steps + 1):
        bags = np.concatenate(
            [
                rng.choice(label_bags, _BAGS_PER_STEP // 2)
                for label_bags in bags_by_label
            ]
        )
        bag_indices, positions = expand_runs(bag_sizes[bags])
        batch = instances[starts[bags][bag_indices] + positions]
        batch = (
            batch
            * (rng.random(batch.shape, np.float32) >= _DROPOUT)
            / np.float64(1 - _DROPOUT)
        )
        learning_rate = _RATE * (1 - (step - 1) / steps)
        for name, gradient in network.gradients(
            batch, bag_sizes[bags], labels[bags]
        ).items():
            exp_avg, exp_avg_sq = moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param = network.parameters[name]
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
            if name == "encoder":
                param -= learning_rate * _DECAY * param
    return network
