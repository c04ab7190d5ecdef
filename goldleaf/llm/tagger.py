"""A character tagger: a bidirectional LSTM whose labels a CRF joins up.

Plain numpy, for training on a bounded sample and for tagging many windows of
text side by side. Characters beyond ASCII share one number.
"""

from __future__ import annotations

import numpy as np

CHARACTERS = 130
PADDING, OTHER = 128, 129


def codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points, OTHER).astype(np.uint8)


class Tagger:
    """For each direction: input (a row of gates per character), recurrent
    weights; then the labels' scores and the scores of label pairs. The gates
    are input, forget, output (halved: sigmoid by tanh) and candidate."""

    def __init__(self, labels: int, hidden: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.weights = [normal(CHARACTERS, 4 * hidden), normal(hidden, 4 * hidden), normal(CHARACTERS, 4 * hidden),
                        normal(hidden, 4 * hidden), normal(2 * hidden, labels), np.zeros(labels, np.float32),
                        np.zeros((labels, labels), np.float32)]
        for x in self.weights[0:3:2]:
            x[:, hidden:2 * hidden] += 0.5

    def _run(self, x: np.ndarray, side: int, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states (step, window, unit) of one direction over ``x`` (step, window)."""
        inputs, recurrent = self.weights[2 * side:2 * side + 2]
        n = self.hidden
        h = c = np.zeros((x.shape[1], n), np.float32)
        out, kept = np.empty((*x.shape, n), np.float32), []
        for t in range(len(x)) if side == 0 else range(len(x) - 1, -1, -1):
            gates = inputs[x[t]]
            gates += h @ recurrent
            np.tanh(gates, out=gates)
            gates[:, :3 * n] *= 0.5
            gates[:, :3 * n] += 0.5
            before = h, c
            c = gates[:, n:2 * n] * c + gates[:, :n] * gates[:, 3 * n:]
            squashed = np.tanh(c)
            h = out[t] = gates[:, 2 * n:3 * n] * squashed
            if keep:
                kept.append((t, gates, squashed, *before))
        return out, kept

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Each label's score at each character: (step, window, label)."""
        top, n = self.weights[4], self.hidden
        return self._run(x, 0, False)[0] @ top[:n] + self._run(x, 1, False)[0] @ top[n:] + self.weights[5]

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The best sequence of labels of each window: (step, window)."""
        scores = np.ascontiguousarray(self.scores(x).transpose(0, 2, 1))
        pairs = self.weights[6][:, :, None]
        best = np.empty_like(scores)
        best[0] = scores[0]
        for t in range(1, len(x)):
            best[t] = (best[t - 1][:, None] + pairs).max(axis=0) + scores[t]
        out = np.empty(x.shape, np.uint8)
        out[-1] = label = best[-1].argmax(axis=0)
        for t in range(len(x) - 2, -1, -1):
            out[t] = label = (best[t] + self.weights[6].T[label].T).argmax(axis=0)
        return out

    def loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log likelihood of labels ``y`` a window, and its slopes."""
        n, steps, count = self.hidden, *x.shape
        runs = [self._run(x, side, True) for side in (0, 1)]
        states = np.concatenate([r[0] for r in runs], axis=2)
        scores = (states @ self.weights[4] + self.weights[5]).astype(np.float64)
        pairs = self.weights[6].astype(np.float64)

        def log_sum(a: np.ndarray, axis: int) -> np.ndarray:
            top = a.max(axis=axis, keepdims=True)
            return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + pairs, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = log_sum(pairs + (scores[t + 1] + behind[t + 1])[:, None], 2)
        total = log_sum(ahead[-1], 1)
        share = np.exp(ahead + behind - total[:, None])
        joint = np.exp(ahead[:-1, :, :, None] + pairs + (scores[1:] + behind[1:])[:, :, None] - total[:, None, None])
        own = np.eye(self.labels)[y]
        told = np.einsum("tbi,tbj->ij", own[:-1], own[1:])
        value = (total.sum() - (own * scores).sum() - (told * pairs).sum()) / count
        slope = ((share - own) / count).astype(np.float32)
        slopes = [np.zeros_like(w) for w in self.weights]
        slopes[4] = np.einsum("tbh,tbl->hl", states, slope)
        slopes[5] = slope.sum((0, 1))
        slopes[6] = ((joint.sum((0, 1)) - told) / count).astype(np.float32)
        down = slope @ self.weights[4].T
        for side in (0, 1):
            recurrent, carry_h, carry_c = self.weights[2 * side + 1], 0, 0
            at, gate_slopes = [], []
            for t, gates, squashed, h, c in reversed(runs[side][1]):
                dh = down[t][:, side * n:(side + 1) * n] + carry_h
                i, f, o, g = (gates[:, k * n:(k + 1) * n] for k in range(4))
                dc = dh * o * (1 - squashed ** 2) + carry_c
                # A halved sigmoid s = (1 + tanh(a)) / 2 has the slope 2 s (1 - s) in a.
                d = np.concatenate([2 * i * (1 - i) * dc * g, 2 * f * (1 - f) * dc * c, 2 * o * (1 - o) * dh * squashed, (1 - g * g) * dc * i], axis=1)
                slopes[2 * side + 1] += h.T @ d
                carry_h, carry_c = d @ recurrent.T, dc * f
                at.append(x[t])
                gate_slopes.append(d)
            flat, d = np.concatenate(at), np.concatenate(gate_slopes)
            slopes[2 * side] = np.stack([np.bincount(flat, d[:, k], CHARACTERS) for k in range(4 * n)], axis=1).astype(np.float32)
        return float(value), slopes

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.02, seed: int = 0) -> "Tagger":
        """Adam over windows ``x`` (step, window) with labels ``y``."""
        rng = np.random.default_rng(seed)
        first, second, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        turns = epochs * -(-x.shape[1] // batch)
        for _ in range(epochs):
            order = rng.permutation(x.shape[1])
            for at in range(0, len(order), batch):
                _, slopes = self.loss(x[:, order[at:at + batch]], y[:, order[at:at + batch]])
                size = np.sqrt(sum(float((s * s).sum()) for s in slopes))
                step += 1
                now = rate * (1 - step / (turns + 1))
                for w, s, a, b in zip(self.weights, slopes, first, second):
                    s = s * min(1.0, 5 / (size + 1e-9))
                    a += 0.1 * (s - a)
                    b += 0.01 * (s * s - b)
                    w -= now * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-6)
        return self
