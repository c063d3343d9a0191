"""A character tagger: a bidirectional LSTM with a conditional random field on top, in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Scores a tag for every symbol of a window, and every step from one tag to the next."""

    def __init__(self, symbols: int, tags: int, width: int = 12, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        drawn = lambda *shape: rng.standard_normal(shape) / np.sqrt(shape[0])
        self.hidden = hidden
        self.p = {"symbol": drawn(symbols, width) * np.sqrt(symbols) * 0.5, "emit": drawn(2 * hidden, tags), "emit_0": np.zeros(tags), "step": np.zeros((tags, tags))}
        for way in ("right", "left"):
            self.p[way] = drawn(width + hidden, 4 * hidden)
            self.p[way + "_0"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)

    def _read(self, x: np.ndarray, way: str, training: bool) -> tuple[np.ndarray, list]:
        """The LSTM's outputs over ``x`` (window, place, width) and, in training, what its gradient needs."""
        n, length, _ = x.shape
        h, c, h_size = np.zeros((n, self.hidden)), np.zeros((n, self.hidden)), self.hidden
        out, kept = np.empty((n, length, h_size)), []
        for t in range(length):
            both = np.concatenate([x[:, t], h], 1)
            z = both @ self.p[way] + self.p[way + "_0"]
            gates, new = sigmoid(z[:, :3 * h_size]), np.tanh(z[:, 3 * h_size:])
            i, f, o = gates[:, :h_size], gates[:, h_size:2 * h_size], gates[:, 2 * h_size:]
            before, c = c, f * c + i * new
            squashed = np.tanh(c)
            out[:, t] = h = o * squashed
            if training:
                kept.append((both, i, f, o, new, before, squashed))
        return out, kept

    def _read_back(self, d_out: np.ndarray, kept: list, way: str, grads: dict) -> np.ndarray:
        n, length, h_size = d_out.shape
        d_h, d_c, width = np.zeros((n, h_size)), np.zeros((n, h_size)), self.p["symbol"].shape[1]
        d_x = np.empty((n, length, width))
        for t in reversed(range(length)):
            both, i, f, o, new, before, squashed = kept[t]
            d_h = d_h + d_out[:, t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_z = np.concatenate([d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)], 1)
            grads[way] += both.T @ d_z
            grads[way + "_0"] += d_z.sum(0)
            d_both = d_z @ self.p[way].T
            d_x[:, t], d_h, d_c = d_both[:, :width], d_both[:, width:], d_c * f
        return d_x

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores of every symbol; ``windows`` holds symbol numbers (window, place)."""
        return self._forward(windows, training=False)[0]

    def _forward(self, windows: np.ndarray, training: bool = True):
        x = self.p["symbol"][windows]
        right, kept_right = self._read(x, "right", training)
        left, kept_left = self._read(x[:, ::-1], "left", training)
        seen = np.concatenate([right, left[:, ::-1]], 2)
        return seen @ self.p["emit"] + self.p["emit_0"], seen, kept_right, kept_left

    def loss(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log likelihood of the tags per window, and its gradient."""
        scores, seen, kept_right, kept_left = self._forward(windows)
        n, length, n_tags = scores.shape
        step, rows = self.p["step"], np.arange(n)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + step, 1) + scores[:, t]
        for t in reversed(range(length - 1)):
            behind[:, t] = log_sum(step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = log_sum(ahead[:, -1], 1)
        gold = scores[rows[:, None], np.arange(length), tags].sum(1) + step[tags[:, :-1], tags[:, 1:]].sum(1)
        d_scores = np.exp(ahead + behind - total[:, None, None])
        d_scores[rows[:, None], np.arange(length), tags] -= 1
        pairs = np.exp(ahead[:, :-1, :, None] + step + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]).sum((0, 1))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        grads = {name: np.zeros_like(value) for name, value in self.p.items()}
        grads["step"], d_scores = pairs / n, d_scores / n
        grads["emit"], grads["emit_0"] = np.einsum("nth,ntk->hk", seen, d_scores), d_scores.sum((0, 1))
        d_seen = d_scores @ self.p["emit"].T
        d_x = self._read_back(d_seen[:, :, :self.hidden], kept_right, "right", grads)
        d_x = d_x + self._read_back(d_seen[:, ::-1, self.hidden:], kept_left, "left", grads)[:, ::-1]
        np.add.at(grads["symbol"], windows, d_x)
        return float((total - gold).mean()), grads

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48, rate: float = 0.02, seed: int = 0) -> float:
        """Train with Adam; returns the mean loss of the last tenth of the steps."""
        rng, losses = np.random.default_rng(seed), []
        first, second = ({name: np.zeros_like(v) for name, v in self.p.items()} for _ in range(2))
        for n in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            loss, grads = self.loss(windows[rows], tags[rows])
            losses.append(loss)
            for name, grad in grads.items():
                grad = np.clip(grad, -1, 1)
                first[name] = 0.9 * first[name] + 0.1 * grad
                second[name] = 0.99 * second[name] + 0.01 * grad**2
                self.p[name] -= rate * (1 - 0.9 * n / steps) * first[name] / (1 - 0.9**n) / (np.sqrt(second[name] / (1 - 0.99**n)) + 1e-8)
        return float(np.mean(losses[-max(1, steps // 10):]))

    def best_tags(self, scores: np.ndarray) -> list[int]:
        """The most likely tags of one text of any length, given its tag scores (place, tag)."""
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for place, row in enumerate(scores[1:], 1):
            reached = best[:, None] + self.p["step"]
            came[place] = reached.argmax(0)
            best = reached.max(0) + row
        tags = [int(best.argmax())]
        for place in range(len(scores) - 1, 0, -1):
            tags.append(int(came[place, tags[-1]]))
        return tags[::-1]
