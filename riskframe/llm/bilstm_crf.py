"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

SYMBOLS = 128
HIDDEN = 24


def symbols(text: str, width: int) -> np.ndarray:
    """Characters as numbers below ``SYMBOLS``: ASCII as it is, all others as 1, padding as 0."""
    codes = np.frombuffer(text[:width].encode("utf-32-le", "surrogatepass"), "<u4")
    out = np.zeros(width, np.int64)
    out[:len(codes)] = np.where(codes < SYMBOLS, codes, 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags every character of fixed-width windows; tag 0 means none."""

    def __init__(self, tags: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        def weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"out": weights(2 * HIDDEN, tags), "bias": np.zeros(tags, np.float32),
                  "moves": np.zeros((tags, tags), np.float32)}
        for side in "fb":
            self.p |= {f"{side}x": 3 * weights(SYMBOLS, 4 * HIDDEN), f"{side}h": weights(HIDDEN, 4 * HIDDEN)}
            self.p[f"{side}b"] = np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)

    def _lstm(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        n, width = x.shape
        h = c = np.zeros((n, HIDDEN), np.float32)
        out, steps = np.empty((width, n, HIDDEN), np.float32), []
        for t in range(width) if side == "f" else range(width - 1, -1, -1):
            z = self.p[f"{side}x"][x[:, t]] + h @ self.p[f"{side}h"] + self.p[f"{side}b"]
            i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN:])
            new = f * c + i * g
            steps.append((t, h, c, i, f, o, g, np.tanh(new)))
            h, c = o * steps[-1][-1], new
            out[t] = h
        return out, steps

    def _lstm_back(self, x: np.ndarray, side: str, steps: list, d_out: np.ndarray, grads: dict) -> None:
        wh = self.p[f"{side}h"]
        dh = dc = np.zeros((len(x), HIDDEN), np.float32)
        for t, h, c, i, f, o, g, tc in reversed(steps):
            dh = dh + d_out[t]
            dc = dc + dh * o * (1 - tc * tc)
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tc * o * (1 - o),
                                 dc * i * (1 - g * g)], axis=1)
            np.add.at(grads[f"{side}x"], x[:, t], dz)
            grads[f"{side}h"] += h.T @ dz
            grads[f"{side}b"] += dz.sum(0)
            dh, dc = dz @ wh.T, dc * f

    def _states(self, x: np.ndarray, side: str) -> np.ndarray:
        """The outputs of ``_lstm`` by position, unit and window, without what only training needs."""
        # A sigmoid is a tanh of half its argument, so all gates take one call.
        half = np.repeat(np.array([0.5, 0.5, 0.5, 1], np.float32), HIDDEN)
        seen = np.ascontiguousarray(((self.p[f"{side}x"] + self.p[f"{side}b"]) * half).T)
        kept = np.ascontiguousarray((self.p[f"{side}h"] * half).T)
        width, n = x.shape
        h, c = np.zeros((2, HIDDEN, n), np.float32)
        out = np.empty((width, HIDDEN, n), np.float32)
        z, own = np.empty((2, 4 * HIDDEN, n), np.float32)
        i, f, o, g = z.reshape(4, HIDDEN, n)
        for t in range(width) if side == "f" else range(width - 1, -1, -1):
            np.matmul(kept, h, out=z)
            z += seen.take(x[t], axis=1, out=own, mode="clip")
            np.tanh(z, out=z)
            z[:3 * HIDDEN] += 1  # twice each gate; halving is exact and comes last
            c *= f
            i *= g
            c += i
            c *= 0.5
            h = np.multiply(o, np.tanh(c, out=g), out=out[t])
            h *= 0.5
        return out

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Tag scores by position, tag and window."""
        x, out = np.ascontiguousarray(x.T), self.p["out"].T
        return out[:, :HIDDEN] @ self._states(x, "f") + out[:, HIDDEN:] @ self._states(x, "b") + self.p["bias"][:, None]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tags ``y`` and its gradients."""
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        (hf, sf), (hb, sb) = self._lstm(x, "f"), self._lstm(x, "b")
        h = np.concatenate([hf, hb], axis=2)
        e, moves, (n, width) = h @ self.p["out"] + self.p["bias"], self.p["moves"], x.shape
        ahead, behind = np.empty_like(e), np.zeros_like(e)
        ahead[0] = e[0]
        for t in range(1, width):
            ahead[t] = e[t] + _logsumexp(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(width - 2, -1, -1):
            behind[t] = _logsumexp(moves + (e[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[-1], 1)
        de = np.exp(ahead + behind - total[None, :, None])
        rows, gold = np.arange(n), 0.0
        for t in range(width):
            de[t, rows, y[:, t]] -= 1
            gold += e[t, rows, y[:, t]].sum()
            if t:
                pair = ahead[t - 1][:, :, None] + moves + (e[t] + behind[t])[:, None, :] - total[:, None, None]
                grads["moves"] += np.exp(pair).sum(0)
                np.subtract.at(grads["moves"], (y[:, t - 1], y[:, t]), 1)
                gold += moves[y[:, t - 1], y[:, t]].sum()
        grads["out"] += np.einsum("tnh,tnk->hk", h, de)
        grads["bias"] += de.sum((0, 1))
        dh = de @ self.p["out"].T
        self._lstm_back(x, "f", sf, dh[:, :, :HIDDEN], grads)
        self._lstm_back(x, "b", sb, dh[:, :, HIDDEN:], grads)
        return float(total.sum() - gold) / n, {k: g / n for k, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Adam with a falling rate and clipped gradients."""
        rng = np.random.default_rng(seed)
        m, v = ({k: np.zeros_like(w) for k, w in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            _, grads = self.gradients(x[rows], y[rows])
            size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1.0, 5.0 / (size + 1e-9))
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.99 * v[k] + 0.01 * g * g
                self.p[k] -= (rate * (1 - step / (steps + 1)) * (m[k] / (1 - 0.9 ** step))
                              / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def _surely_none(self, e: np.ndarray) -> np.ndarray:
        """Windows whose likeliest tags are all 0, as a bound on every other sequence shows.

        Any other one enters or leaves tag 0 at least once.  What that costs must exceed all that its tags can gain.
        """
        moves = self.p["moves"] - self.p["moves"][0, 0]
        gain = e[:, 1:].max(1) - e[:, 0] + max(0.0, float(moves[1:, 1:].max()))
        cost = -max(float(moves[0, 1:].max()), float(moves[1:, 0].max()))
        # The margin covers rounding.  A sequence without any tag 0 may pay nothing, so it must lose by itself.
        return (np.maximum(gain, 0).sum(0) < cost - 0.1) & (gain.sum(0) < -0.1)

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of every window (Viterbi)."""
        e, tags = self.emissions(x), np.zeros(x.shape, np.int64)
        open_ = np.flatnonzero(~self._surely_none(e))
        if len(open_):
            tags[open_] = self._best_tags(e[:, :, open_])
        return tags

    def _best_tags(self, e: np.ndarray) -> np.ndarray:
        moves = self.p["moves"]
        score, back = e[0], np.zeros(e.shape, np.int8)
        for t in range(1, len(e)):
            best = score[0] + moves[0][:, None]
            for k in range(1, len(moves)):
                option = score[k] + moves[k][:, None]
                better = option > best
                back[t][better] = k
                np.maximum(best, option, out=best)
            score = best + e[t]
        tags = np.empty((e.shape[2], len(e)), np.int64)
        tags[:, -1] = score.argmax(0)
        rows = np.arange(e.shape[2])
        for t in range(len(e) - 1, 0, -1):
            tags[:, t - 1] = back[t][tags[:, t], rows]
        return tags
