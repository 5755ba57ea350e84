"""A character-level bidirectional LSTM with a CRF on top, in numpy.

Gates are piecewise linear and the cell uses softsign, which numpy computes several
times faster than exponentials.  The network is small on purpose: it has to read
every character of a corpus.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 6
#: ASCII characters, then one code for all others, one for padding.
CODES = 130
PAD = CODES - 1


def encode(text: str) -> np.ndarray:
    """A code for each code point of ``text``."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), CODES - 2).astype(np.uint8)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Labels characters; label 0 stands for none."""

    def __init__(self, labels: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        h = HIDDEN
        self.labels = labels
        self.weights = {"cross": np.zeros((labels, labels), np.float32), "bias": np.zeros(labels, np.float32)}
        self.weights["bias"][0] = 1.0
        for side in "fb":
            self.weights[f"in_{side}"] = rng.normal(0, 0.3, (CODES, 4 * h)).astype(np.float32)
            self.weights[f"in_{side}"][:, h : 2 * h] += 1.5  # remember at first
            self.weights[f"back_{side}"] = rng.normal(0, 0.3, (h, 4 * h)).astype(np.float32)
            self.weights[f"out_{side}"] = rng.normal(0, 0.3, (h, labels)).astype(np.float32)

    def _run(self, codes: np.ndarray, side: str, trace: list | None) -> np.ndarray:
        """States of one direction (time, window, unit); ``codes`` is (time, window)."""
        h, w = HIDDEN, self.weights
        table, back = w[f"in_{side}"], w[f"back_{side}"]
        gate_table, new_table = 0.2 * table[:, : 3 * h] + np.float32(0.5), np.ascontiguousarray(table[:, 3 * h :])
        gate_back, new_back = 0.2 * back[:, : 3 * h], np.ascontiguousarray(back[:, 3 * h :])
        states = np.empty((*codes.shape, h), table.dtype)
        state = np.zeros(states.shape[1:], table.dtype)
        cell = np.zeros_like(state)
        for t in range(len(codes)) if side == "f" else range(len(codes) - 1, -1, -1):
            gates = gate_table.take(codes[t], axis=0)
            gates += state @ gate_back
            new = new_table.take(codes[t], axis=0)
            new += state @ new_back
            if trace is not None:
                trace.append((t, state, cell, np.concatenate([gates, new], axis=1)))
            np.clip(gates, 0, 1, out=gates)
            new /= np.abs(new) + 1
            new *= gates[:, :h]
            cell = gates[:, h : 2 * h] * cell
            cell += new
            state = cell / (np.abs(cell) + 1)
            state *= gates[:, 2 * h :]
            states[t] = state
        return states

    def scores(self, codes: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """Label scores (time, window, label) of windows (window, time)."""
        across = np.ascontiguousarray(codes.T).astype(np.intp)
        scores = self.weights["bias"]
        for side in "fb":
            states = self._run(across, side, None if traces is None else traces.setdefault(side, []))
            scores = scores + (states.reshape(-1, HIDDEN) @ self.weights[f"out_{side}"]).reshape(*across.shape, -1)
        return scores

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best label sequence of each window (window, time) under the CRF."""
        scores, cross = self.scores(codes), self.weights["cross"]
        labels = np.zeros(codes.shape, np.uint8)
        open_windows = np.flatnonzero(self._may_label(scores))
        if not len(open_windows):
            return labels
        scores = scores[:, open_windows]
        best, came = scores[0], []
        for row in scores[1:]:
            options = best[:, :, None] + cross
            came.append(options.argmax(axis=1))
            best = options.max(axis=1) + row
        at = best.argmax(axis=1)
        path, every = [at], np.arange(len(at))
        for step in reversed(came):
            at = step[every, at]
            path.append(at)
        labels[open_windows] = np.stack(path[::-1], axis=1)
        return labels

    def _may_label(self, scores: np.ndarray) -> np.ndarray:
        """Whether some path could beat "none" throughout, for each window: the best gain of a labelled
        stretch if it could always take the best label and the best transition."""
        cross = self.weights["cross"] - self.weights["cross"][0, 0]
        enter, stay, leave = cross[0, 1:].max(), cross[1:, 1:].max(), cross[1:, 0].max()
        lead = np.maximum.reduce([scores[:, :, k] for k in range(1, self.labels)]) - scores[:, :, 0]
        gain = lead[0].copy()
        most = gain.copy()
        for row in lead[1:]:
            gain += stay
            np.maximum(gain, enter, out=gain)
            gain += row
            np.maximum(most, gain, out=most)
        return (most + leave > 0) | (gain > 0)

    def _gradients(self, codes: np.ndarray, gold: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of ``gold`` (window, time) and its gradients."""
        w, h, traces = self.weights, HIDDEN, {}
        scores, gold = self.scores(codes, traces), gold.T
        length, count = gold.shape
        ahead, behind = [scores[0]], [np.zeros((count, self.labels), np.float32)]
        for row in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + w["cross"], 1) + row)
        for row in scores[:0:-1]:
            behind.append(_log_sum(w["cross"] + (behind[-1] + row)[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        every = np.arange(count)
        d_scores = np.exp(np.stack(ahead) + np.stack(behind) - total[:, None])
        loss = total.sum() - np.take_along_axis(scores, gold[:, :, None], 2).sum() - w["cross"][gold[:-1], gold[1:]].sum()
        cross = np.zeros_like(w["cross"])
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] + w["cross"] + (behind[t] + scores[t])[:, None, :] - total[:, None, None]
            cross += np.exp(pair).sum(axis=0)
            d_scores[t - 1, every, gold[t - 1]] -= 1
        d_scores[-1, every, gold[-1]] -= 1
        np.subtract.at(cross, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        one_hot = np.eye(CODES, dtype=np.float32)
        grads = {"cross": cross, "bias": d_scores.sum(axis=(0, 1))}
        for side in "fb":
            table, back = np.zeros_like(w[f"in_{side}"]), np.zeros_like(w[f"back_{side}"])
            out = np.zeros_like(w[f"out_{side}"])
            d_state = np.zeros((count, h), np.float32)
            d_cell = np.zeros_like(d_state)
            for t, state, cell, z in reversed(traces[side]):
                gates, raw = z[:, : 3 * h].clip(0, 1), z[:, 3 * h :]
                i, f, o = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
                new = raw / (1 + np.abs(raw))
                after = f * cell + i * new
                shown = after / (1 + np.abs(after))
                out += (o * shown).T @ d_scores[t]
                d_state += d_scores[t] @ w[f"out_{side}"].T
                d_cell += d_state * o / (1 + np.abs(after)) ** 2
                d_gates = np.concatenate([d_cell * new, d_cell * cell, d_state * shown], axis=1)
                d_gates *= 0.2 * ((z[:, : 3 * h] > 0) & (z[:, : 3 * h] < 1))
                d_z = np.concatenate([d_gates, d_cell * i / (1 + np.abs(raw)) ** 2], axis=1)
                table += one_hot[codes[:, t]].T @ d_z
                back += state.T @ d_z
                d_state, d_cell = d_z @ w[f"back_{side}"].T, d_cell * f
            grads |= {f"in_{side}": table, f"back_{side}": back, f"out_{side}": out}
        return float(loss) / count, {k: g / count for k, g in grads.items()}

    def fit(self, codes: np.ndarray, gold: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02, seed: int = 0) -> float:
        """Adam on random batches; returns the mean loss of the last tenth of the steps."""
        rng, losses = np.random.default_rng(seed), []
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(codes), batch)
            loss, grads = self._gradients(codes[chosen], gold[chosen])
            losses.append(loss)
            norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1.0, 5.0 / (norm + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                size = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                self.weights[k] -= (size * mean[k] / (np.sqrt(square[k]) + 1e-6)).astype(np.float32)
        return float(np.mean(losses[-max(1, steps // 10) :]))
