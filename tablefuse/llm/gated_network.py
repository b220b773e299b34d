"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of word features (window, word, feature) and gives each
window a logit.  Gates and candidates use x / (1 + |x|) in place of the logistic
function and the hyperbolic tangent, which is as good here and much cheaper.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def new_parameters(features: int, hidden: int, seed: int = 0) -> Parameters:
    rng = np.random.default_rng(seed)
    out: Parameters = {}
    for way in "fb":  # forwards and backwards
        out[f"{way}_in"] = rng.normal(0, 0.5, (features, 3 * hidden))
        out[f"{way}_state"] = rng.normal(0, 0.5 / np.sqrt(hidden), (hidden, 3 * hidden))
        out[f"{way}_bias"] = np.zeros(3 * hidden)
    return out | {"attend": rng.normal(0, 0.3, 2 * hidden), "out": rng.normal(0, 0.3, 2 * hidden), "out_bias": np.zeros(1)}


def _soft(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def _states(p: Parameters, way: str, x: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The state after each word (word, window, hidden); x is (word, window, feature), in reading order."""
    hidden = p[f"{way}_state"].shape[0]
    state, out = np.zeros((x.shape[1], hidden), x.dtype), np.empty((*x.shape[:2], hidden), x.dtype)
    into, gates, fresh = p[f"{way}_in"], p[f"{way}_state"][:, :2 * hidden], p[f"{way}_state"][:, 2 * hidden:]
    for t in range(len(x)):
        given = x[t] @ into + p[f"{way}_bias"]
        gate_in = given[:, :2 * hidden] + state @ gates
        gate = 0.5 + 0.5 * _soft(gate_in)
        update, reset = gate[:, :hidden], gate[:, hidden:]
        new_in = given[:, 2 * hidden:] + (reset * state) @ fresh
        new = _soft(new_in)
        if trace is not None:
            trace.append((state, gate_in, gate, new_in, new))
        state = state + update * (new - state)
        out[t] = state
    return out


def _states_back(p: Parameters, way: str, x: np.ndarray, trace: list, d_out: np.ndarray, grads: Parameters) -> None:
    """Add the gradients of one direction; ``d_out`` has those of its states."""
    hidden = d_out.shape[2]
    gates, fresh = p[f"{way}_state"][:, :2 * hidden], p[f"{way}_state"][:, 2 * hidden:]
    d_state = np.zeros_like(d_out[0])
    for t in range(len(x) - 1, -1, -1):
        before, gate_in, gate, new_in, new = trace[t]
        update, reset = gate[:, :hidden], gate[:, hidden:]
        d = d_state + d_out[t]
        d_new = d * update / (1 + np.abs(new_in)) ** 2
        d_reset_state = d_new @ fresh.T
        d_gate = np.concatenate([d * (new - before), d_reset_state * before], axis=1) * 0.5 / (1 + np.abs(gate_in)) ** 2
        d_state = d * (1 - update) + d_reset_state * reset + d_gate @ gates.T
        d_given = np.concatenate([d_gate, d_new], axis=1)
        grads[f"{way}_in"] += x[t].T @ d_given
        grads[f"{way}_bias"] += d_given.sum(axis=0)
        grads[f"{way}_state"] += np.concatenate([before.T @ d_gate, (reset * before).T @ d_new], axis=1)


def _pooled(p: Parameters, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weight = states @ p["attend"]
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    return weight, (weight[:, :, None] * states).sum(axis=0)


def logits(p: Parameters, windows: np.ndarray) -> np.ndarray:
    x = np.ascontiguousarray(windows.transpose(1, 0, 2))
    states = np.concatenate([_states(p, "f", x), _states(p, "b", x[::-1])[::-1]], axis=2)
    return _pooled(p, states)[1] @ p["out"] + p["out_bias"]


def gradients(p: Parameters, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, Parameters]:
    """Weighted logistic loss and its gradients."""
    x = windows.transpose(1, 0, 2)
    traces: dict[str, list] = {"f": [], "b": []}
    forth, back = _states(p, "f", x, traces["f"]), _states(p, "b", x[::-1], traces["b"])[::-1]
    states = np.concatenate([forth, back], axis=2)
    weight, pooled = _pooled(p, states)
    score = pooled @ p["out"] + p["out_bias"]
    loss = float((weights * (np.logaddexp(0, score) - labels * score)).sum())
    d_score = weights * (1 / (1 + np.exp(-score)) - labels)
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    grads["out"], grads["out_bias"] = pooled.T @ d_score, np.array([d_score.sum()])
    d_pooled = d_score[:, None] * p["out"]
    d_weight = (states * d_pooled).sum(axis=2)
    d_attend = weight * (d_weight - (weight * d_weight).sum(axis=0))
    grads["attend"] = np.einsum("tw,twh->h", d_attend, states)
    d_states = weight[:, :, None] * d_pooled + d_attend[:, :, None] * p["attend"]
    hidden = forth.shape[2]
    _states_back(p, "f", x, traces["f"], d_states[:, :, :hidden], grads)
    _states_back(p, "b", x[::-1], traces["b"], d_states[::-1, :, hidden:], grads)
    return loss, grads


def trained(windows: np.ndarray, labels: np.ndarray, hidden: int = 8, steps: int = 250, batch: int = 256, rate: float = 0.02, seed: int = 0) -> Parameters:
    """Fit by Adam, both classes weighing the same."""
    windows = windows.astype(np.float64)
    p = new_parameters(windows.shape[2], hidden, seed)
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(labels), batch)
        _, grads = gradients(p, windows[pick], labels[pick], weights[pick] / batch)
        for k, g in grads.items():
            g = g + 1e-4 * p[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            p[k] -= rate * (1 - step / steps / 1.1) * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in p.items()}
