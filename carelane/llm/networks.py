"""Small neural networks in numpy: a bidirectional gated recurrent one with attention, and the optimiser."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Adam:
    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.parameters[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)


class AttentiveGru:
    """Reads sequences in both directions, weighs the positions by attention, and returns one logit each.

    Inputs have the shape (time, features, sequences).
    """

    def __init__(self, features: int, hidden: int, seed: int = 0):
        draw = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

        self.hidden = hidden
        self.p = {"attend": weights(hidden, 2 * hidden), "query": weights(1, hidden), "out": weights(1, 2 * hidden),
                  "bias": np.zeros((1, 1), np.float32)}
        for way in ("f", "b"):
            self.p |= {f"in_{way}": weights(3 * hidden, features), f"back_{way}": weights(3 * hidden, hidden),
                       f"bias_{way}": np.zeros((3 * hidden, 1), np.float32)}

    def _read(self, x: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """Hidden states at every position; ``keep`` collects what the backward pass needs."""
        k = self.hidden
        into, back, bias = (self.p[f"{n}_{way}"] for n in ("in", "back", "bias"))
        state = np.zeros((k, x.shape[2]), np.float32)
        states = np.empty((len(x), k, x.shape[2]), np.float32)
        for t in (range(len(x)) if way == "f" else reversed(range(len(x)))):
            new, old = into @ x[t] + bias, back @ state
            gates = sigmoid(new[:2 * k] + old[:2 * k])
            update, reset = gates[:k], gates[k:]
            proposal = np.tanh(new[2 * k:] + reset * old[2 * k:])
            if keep is not None:
                keep.append((t, state, update, reset, proposal, old[2 * k:]))
            state = proposal + update * (state - proposal)
            states[t] = state
        return states

    def _attend(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = np.tanh(self.p["attend"] @ states)
        weight = np.exp(self.p["query"] @ seen)
        weight /= weight.sum(axis=0)
        return seen, weight, (weight * states).sum(axis=0)

    def logits(self, x: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._read(x, way, None) for way in ("f", "b")], axis=1)
        return (self.p["out"] @ self._attend(states)[2] + self.p["bias"])[0]

    def gradients(self, x: np.ndarray, target: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted mean cross-entropy, by backpropagation through time."""
        k, kept = self.hidden, {"f": [], "b": []}
        states = np.concatenate([self._read(x, way, kept[way]) for way in ("f", "b")], axis=1)
        seen, share, pooled = self._attend(states)
        error = ((sigmoid(self.p["out"] @ pooled + self.p["bias"]) - target) * weight / weight.sum()).astype(np.float32)
        d_pooled = self.p["out"].T @ error
        d_share = (states * d_pooled).sum(axis=1, keepdims=True)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        d_seen = (self.p["query"].T * d_score) * (1 - seen * seen)
        g = {"out": error @ pooled.T, "bias": error.sum(keepdims=True), "query": np.einsum("tin,tjn->ij", d_score, seen),
             "attend": np.einsum("tin,tjn->ij", d_seen, states)}
        d_states = share * d_pooled + self.p["attend"].T @ d_seen
        for way, part in (("f", slice(0, k)), ("b", slice(k, 2 * k))):
            back = self.p[f"back_{way}"]
            into_g, back_g, bias_g, after = (np.zeros_like(self.p[f"{n}_{way}"]) for n in ("in", "back", "bias", "bias"))
            after = np.zeros((k, x.shape[2]), np.float32)
            for t, state, update, reset, proposal, old in reversed(kept[way]):
                d = d_states[t, part] + after
                d_proposal = d * (1 - update) * (1 - proposal * proposal)
                d_new = np.concatenate([d * (state - proposal) * update * (1 - update), d_proposal * old * reset * (1 - reset), d_proposal])
                d_old = np.concatenate([d_new[:2 * k], d_proposal * reset])
                into_g += d_new @ x[t].T
                back_g += d_old @ state.T
                bias_g += d_new.sum(axis=1, keepdims=True)
                after = d * update + back.T @ d_old
            g |= {f"in_{way}": into_g, f"back_{way}": back_g, f"bias_{way}": bias_g}
        return g


def fit_scale(logits: np.ndarray, target: np.ndarray, weight: np.ndarray, shift: bool) -> tuple[float, float]:
    """Factor (positive) and offset that make ``sigmoid(factor * logit + offset)`` a calibrated probability."""
    log_factor, offset, share = 0.0, 0.0, weight / max(weight.sum(), 1e-9)
    for _ in range(3000):
        factor = np.exp(log_factor)
        error = (sigmoid(factor * logits + offset) - target) * share
        log_factor -= 0.1 * float(np.clip((error * logits).sum() * factor, -1, 1))
        offset -= 0.5 * float(error.sum()) if shift else 0.0
    return float(np.exp(log_factor)), offset
