"""A character tagger in numpy: a bidirectional LSTM whose tags are tied by a linear-chain CRF."""

from __future__ import annotations

import numpy as np

#: Character classes: padding, digits, small and capital letters, white space, each other ASCII sign, and all the rest.
CLASSES = np.full(129, 4, dtype=np.uint8)
CLASSES[48:58], CLASSES[97:123], CLASSES[65:91], CLASSES[128] = 1, 2, 3, 5
_signs = [c for c in range(33, 127) if not chr(c).isalnum()]
CLASSES[_signs] = np.arange(6, 6 + len(_signs))
N_CLASSES = 6 + len(_signs)


def classes(text: str) -> np.ndarray:
    """The class of each character of a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return CLASSES[np.minimum(codes, 128)]


class Tagger:
    """Tags windows of character classes, all of one length. Tag 0 is outside; 2k + 1 begins and 2k + 2 continues kind k."""

    def __init__(self, kinds: int, hidden: int = 16, seed: int = 0):
        rng, self.hidden, n = np.random.default_rng(seed), hidden, 2 * kinds + 1
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {"inputs": draw(2, N_CLASSES, 4 * hidden), "state": draw(2, hidden, 4 * hidden), "out": draw(2 * hidden, n),
                        "bias": np.zeros(n, np.float32), "moves": np.zeros((n, n), np.float32), "first": np.zeros(n, np.float32)}
        self.weights["inputs"][:, :, hidden:2 * hidden] += 1  # remember by default
        to, since = np.meshgrid(np.arange(n), np.arange(n))
        self.barred = (to > 0) & (to % 2 == 0) & (since != to) & (since != to - 1)

    def _states(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (length, 2, windows, hidden) of both directions, each in its own order, and what each step leaves for training."""
        w, h = self.weights, self.hidden
        both = np.stack([windows, windows[:, ::-1]]).transpose(2, 0, 1)
        state = cell = np.zeros((2, len(windows), h), np.float32)
        side, states, steps = np.arange(2)[:, None], np.empty((len(both), 2, len(windows), h), np.float32), []
        for t, column in enumerate(both):
            gates = w["inputs"][side, column] + state @ w["state"]
            gates[..., :3 * h] = 0.5 * np.tanh(0.5 * gates[..., :3 * h]) + 0.5
            gates[..., 3 * h:] = np.tanh(gates[..., 3 * h:])
            into, keep, out, new = np.split(gates, 4, axis=2)
            before, cell = cell, keep * cell + into * new
            shown = np.tanh(cell)
            steps.append((column, state, before, gates, shown))
            state = states[t] = out * shown
        return states, steps

    def _scores(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        return joined, joined @ self.weights["out"] + self.weights["bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The most probable tags (windows, length)."""
        _, scores = self._scores(self._states(windows)[0])
        moves = np.where(self.barred, -1e9, self.weights["moves"]).astype(np.float32)
        best, back = scores[0] + self.weights["first"], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + moves
            back[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags, rows = np.empty((len(scores), len(windows)), np.int8), np.arange(len(windows))
        tags[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = back[t][rows, tags[t]]
        return tags.T

    def _gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean negative log-likelihood of the tags changes with each weight."""
        w, h, n = self.weights, self.hidden, len(windows)
        states, steps = self._states(windows)
        joined, scores = self._scores(states)
        length, rows = len(scores), np.arange(n)
        moves, tiny = np.exp(w["moves"]), 1e-30

        def step(x: np.ndarray, by: np.ndarray) -> np.ndarray:
            top = x.max(axis=1, keepdims=True)
            return np.log(np.exp(x - top) @ by + tiny) + top

        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0] + w["first"]
        for t in range(1, length):
            ahead[t] = step(ahead[t - 1], moves) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = step(behind[t + 1] + scores[t + 1], moves.T)
        top = ahead[-1].max(axis=1, keepdims=True)
        total = np.log(np.exp(ahead[-1] - top).sum(axis=1, keepdims=True)) + top
        error = np.exp(ahead + behind - total)
        g = {"moves": np.zeros_like(moves)}
        for t in range(1, length):
            left, right = ahead[t - 1], behind[t] + scores[t]
            peak = left.max(axis=1, keepdims=True)
            g["moves"] += (np.exp(left - peak)).T @ np.exp(right + peak - total) * moves
            np.subtract.at(g["moves"], (tags[:, t - 1], tags[:, t]), 1)
        error[np.arange(length)[:, None], rows, tags.T] -= 1
        g |= {"first": error[0].sum(axis=0), "bias": error.sum(axis=(0, 1)), "out": np.einsum("tbh,tbk->hk", joined, error, optimize=True)}

        back = error @ w["out"].T
        toward = np.stack([back[:, :, :h], back[::-1, :, h:]], axis=1)
        g |= {"inputs": np.zeros_like(w["inputs"]), "state": np.zeros_like(w["state"])}
        later = later_cell = np.zeros((2, n, h), np.float32)
        for t in range(length - 1, -1, -1):
            column, state, before, gates, shown = steps[t]
            into, keep, out, new = np.split(gates, 4, axis=2)
            up = toward[t] + later
            cell = later_cell + up * out * (1 - shown ** 2)
            change = np.concatenate([cell * new * into * (1 - into), cell * before * keep * (1 - keep),
                                     up * shown * out * (1 - out), cell * into * (1 - new ** 2)], axis=2)
            later_cell, later = cell * keep, change @ w["state"].transpose(0, 2, 1)
            g["state"] += state.transpose(0, 2, 1) @ change
            for side in (0, 1):
                one = np.zeros((N_CLASSES, n), np.float32)
                one[column[side], rows] = 1
                g["inputs"][side] += one @ change[side]
        return {k: v / n for k, v in g.items()}

    def fit(self, windows: np.ndarray, tags: np.ndarray, epochs: int = 10, batch: int = 32, rate: float = 0.03, seed: int = 0) -> Tagger:
        """Learn from tagged windows with Adam steps."""
        rng, turn = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for epoch in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                own, turn = order[at:at + batch], turn + 1
                for k, g in self._gradients(windows[own], tags[own]).items():
                    g = np.clip(g, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    pace = rate * (1 - epoch / epochs)
                    self.weights[k] -= pace * (mean[k] / (1 - 0.9 ** turn)) / (np.sqrt(square[k] / (1 - 0.99 ** turn)) + 1e-6)
        return self
