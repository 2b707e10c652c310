"""A bidirectional gated recurrent network over bytes, trained in NumPy by backpropagation through time.

The network reads fixed windows of bytes, ``GROUP`` bytes to a step, once from
each end. Every byte position gets class probabilities from the states of both
directions at its step. Reading several bytes a step keeps the recurrence cheap
enough to label every byte of a large corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GROUP = 4
WINDOW = 256
STEPS = WINDOW // GROUP


@dataclass
class ByteRnn:
    """Parameters: per direction byte tables and recurrent matrices, and one output layer."""

    params: dict[str, np.ndarray]

    @property
    def hidden(self) -> int:
        return self.params["f.gate"].shape[0]

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities (steps, windows, GROUP, classes) of windows given as (n, WINDOW) bytes."""
        bytes_by_step = _by_step(windows)
        states = [_run(self.params, d, bytes_by_step)[0][1:] for d in "fb"]
        return self._probabilities(states[0], states[1][::-1])

    def _probabilities(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        h = self.hidden
        flat = forward.reshape(-1, h) @ self.params["out"][:h]
        flat += backward.reshape(-1, h) @ self.params["out"][h:]
        flat += self.params["bias"]
        scores = flat.reshape(*forward.shape[:2], GROUP, -1)
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=-1, keepdims=True)
        return scores


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and row of the windows that tile every row of a text buffer."""
    lengths = np.diff(bounds)
    counts = -(-lengths // WINDOW)
    rows = np.repeat(np.arange(len(lengths)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[rows] + within * WINDOW
    return starts, np.minimum(WINDOW, bounds[rows + 1] - starts), rows


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the windows, zero after their end, and a mask of the real positions."""
    last = int(starts.max(initial=0)) + WINDOW
    padded = data if len(data) >= last else np.concatenate([data, np.zeros(last - len(data), np.uint8)])
    real = np.arange(WINDOW) < lengths[:, None]
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts] * real, real


def _by_step(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(windows.reshape(len(windows), STEPS, GROUP).transpose(1, 2, 0))


def _run(params: dict, direction: str, by_step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States, gates and candidates of one direction; ``b`` visits the steps from the last."""
    table, gate, cand = (params[f"{direction}.{k}"] for k in ("table", "gate", "cand"))
    hidden = gate.shape[0]
    steps = by_step if direction == "f" else by_step[::-1]
    states = np.zeros((STEPS + 1, steps.shape[2], hidden), np.float32)
    gates, cands = np.empty((2, STEPS, steps.shape[2], hidden), np.float32)
    for t, group in enumerate(steps):
        inputs = table[0].take(group[0], axis=0)
        for k in range(1, GROUP):
            inputs += table[k].take(group[k], axis=0)
        h, f, c = states[t], gates[t], cands[t]
        np.matmul(h, gate, out=f)
        f += inputs[:, :hidden]
        np.tanh(f * np.float32(0.5), out=f)
        f *= np.float32(0.5)
        f += np.float32(0.5)
        np.matmul(f * h, cand, out=c)
        c += inputs[:, hidden:]
        np.tanh(c, out=c)
        states[t + 1] = h + f * (c - h)
    return states, gates, cands


def _backpropagate(params: dict, direction: str, by_step: np.ndarray, run: tuple, d_states: np.ndarray) -> dict:
    """Gradients of one direction's parameters; ``d_states`` holds the loss gradient of each state."""
    states, gates, cands = run
    gate, cand = params[f"{direction}.gate"], params[f"{direction}.cand"]
    steps = by_step if direction == "f" else by_step[::-1]
    d_gate, d_cand = np.zeros_like(gate), np.zeros_like(cand)
    d_inputs = np.empty((*gates.shape[:2], 2 * gate.shape[0]), np.float32)
    carry = np.zeros_like(states[0])
    for t in range(STEPS - 1, -1, -1):
        h, f, c = states[t], gates[t], cands[t]
        d = carry + d_states[t]
        d_c = d * f * (1 - c * c)
        d_mix = d_c @ cand.T
        d_f = (d * (c - h) + d_mix * h) * f * (1 - f)
        d_cand += (f * h).T @ d_c
        d_gate += h.T @ d_f
        carry = d * (1 - f) + d_mix * f + d_f @ gate.T
        d_inputs[t] = np.concatenate([d_f, d_c], axis=1)
    flat = d_inputs.reshape(-1, d_inputs.shape[-1])
    d_table = np.zeros_like(params[f"{direction}.table"])
    for k in range(GROUP):
        values = steps[:, k].ravel()
        order = np.argsort(values, kind="stable")
        present, first = np.unique(values[order], return_index=True)
        d_table[k, present] = np.add.reduceat(flat[order], first)
    return {f"{direction}.table": d_table, f"{direction}.gate": d_gate, f"{direction}.cand": d_cand}


def train(
    windows: np.ndarray,
    real: np.ndarray,
    classes: np.ndarray,
    n_classes: int,
    hidden: int = 16,
    updates: int = 300,
    batch: int = 128,
    rate: float = 0.01,
    seed: int = 7,
) -> ByteRnn:
    """Fit the network with Adam so that every real position names its window's class."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    params = {f"{d}.table": draw(GROUP, 256, 2 * hidden, scale=0.1) for d in "fb"}
    params |= {f"{d}.{k}": draw(hidden, hidden, scale=hidden**-0.5) for d in "fb" for k in ("gate", "cand")}
    params |= {"out": draw(2 * hidden, GROUP * n_classes, scale=0.1), "bias": np.zeros(GROUP * n_classes, np.float32)}
    model = ByteRnn(params)
    first = {k: np.zeros_like(v) for k, v in params.items()}
    second = {k: np.zeros_like(v) for k, v in params.items()}
    for update in range(1, updates + 1):
        chosen = rng.integers(0, len(windows), batch)
        by_step = _by_step(windows[chosen])
        weight = _by_step(real[chosen]).transpose(0, 2, 1)[..., None].astype(np.float32)
        runs = {d: _run(params, d, by_step) for d in "fb"}
        forward, backward = runs["f"][0][1:], runs["b"][0][1:][::-1]
        error = model._probabilities(forward, backward)
        error[:, np.arange(batch), :, classes[chosen]] -= 1
        error *= weight / max(1.0, float(weight.sum()))
        flat = error.reshape(STEPS, batch, -1)
        rows = flat.reshape(-1, flat.shape[-1])
        grads = {
            "out": np.concatenate([s.reshape(-1, hidden).T @ rows for s in (forward, backward)]),
            "bias": rows.sum(axis=0),
        }
        grads |= _backpropagate(params, "f", by_step, runs["f"], flat @ params["out"][:hidden].T)
        grads |= _backpropagate(params, "b", by_step, runs["b"], (flat @ params["out"][hidden:].T)[::-1])
        for k, g in grads.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            step = first[k] / (1 - 0.9**update) / (np.sqrt(second[k] / (1 - 0.99**update)) + 1e-8)
            params[k] -= np.float32(rate * (1 - 0.9 * update / updates)) * step
    return model
