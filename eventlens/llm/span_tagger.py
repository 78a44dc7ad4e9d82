"""A character-level bidirectional LSTM with CRF transitions, in numpy.

It tags spans of several kinds in text. Training and tagging work on windows of characters;
a longer text is covered by overlapping windows, whose tag scores are blended before one
best path is taken through the whole text.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 24
WINDOW, STEP = 64, 40
SYMBOLS = 98  # printable ASCII, other letters, anything else
RATE = 0.02


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    plain = np.where((codes >= 32) & (codes < 127), codes - 32, 95)
    return np.where(codes < 32, 0, plain)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class SpanTagger:
    """Tags: 0 is outside; kind k begins with tag 2k + 1 and goes on with 2k + 2."""

    def __init__(self, kinds: int, seed: int = 5):
        rng, tags = np.random.default_rng(seed), 2 * kinds + 1
        self.p = {"move": np.zeros((tags, tags)), "out": rng.normal(0, 0.2, (2 * HIDDEN, tags)),
                  "bias": np.zeros(tags)}
        for side in "fb":
            self.p[f"in_{side}"] = rng.normal(0, 0.3, (SYMBOLS, 4 * HIDDEN))
            self.p[f"in_{side}"][:, HIDDEN:2 * HIDDEN] += 1  # remember by default
            self.p[f"hid_{side}"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction for windows x (windows, characters)."""
        h = c = np.zeros((len(x), HIDDEN))
        states, kept = np.zeros((x.shape[1], len(x), HIDDEN)), []
        for t in range(x.shape[1]):
            gates = self.p[f"in_{side}"][x[:, t]] + h @ self.p[f"hid_{side}"]
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN:])
            new = f * c + i * g
            kept.append((i, f, o, g, c, new, h))
            c, h = new, o * np.tanh(new)
            states[t] = h
        return states, kept

    def _back(self, x: np.ndarray, side: str, kept: list, slope: np.ndarray, grad: dict) -> None:
        """Add the gradient of one direction, given that of its hidden states."""
        dh = dc = np.zeros((len(x), HIDDEN))
        for t in reversed(range(len(kept))):
            i, f, o, g, c, new, h = kept[t]
            dh = dh + slope[t]
            squashed = np.tanh(new)
            dc = dc + dh * o * (1 - squashed**2)
            gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f),
                                    dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            np.add.at(grad[f"in_{side}"], x[:, t], gates)
            grad[f"hid_{side}"] += h.T @ gates
            dh, dc = gates @ self.p[f"hid_{side}"].T, dc * f

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores (windows, characters, tags)."""
        forward, backward = self._run(x, "f")[0], self._run(x[:, ::-1], "b")[0][::-1]
        both = np.concatenate([forward, backward], axis=2)
        return (both @ self.p["out"] + self.p["bias"]).transpose(1, 0, 2)

    def gradient(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log likelihood of the tags, and its gradient."""
        forward, kept_f = self._run(x, "f")
        backward, kept_b = self._run(x[:, ::-1], "b")
        both = np.concatenate([forward, backward[::-1]], axis=2)
        score, move = both @ self.p["out"] + self.p["bias"], self.p["move"]
        steps, rows = len(score), np.arange(len(x))
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, steps):
            ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + move, 1)
        for t in reversed(range(steps - 1)):
            behind[t] = _log_sum(move + (score[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        slope = np.exp(ahead + behind - total[None, :, None])
        truth = score[np.arange(steps)[:, None], rows, tags.T].sum() + move[tags[:, :-1], tags[:, 1:]].sum()
        slope[np.arange(steps)[:, None], rows, tags.T] -= 1
        pairs = np.exp(ahead[:-1, :, :, None] + move + (score + behind)[1:, :, None, :]
                       - total[None, :, None, None]).sum(axis=(0, 1))
        np.add.at(pairs, (tags[:, :-1], tags[:, 1:]), -1)
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        grad["move"], grad["bias"] = pairs, slope.sum(axis=(0, 1))
        grad["out"] = np.einsum("tnh,tnk->hk", both, slope)
        hidden = slope @ self.p["out"].T
        self._back(x, "f", kept_f, hidden[:, :, :HIDDEN], grad)
        self._back(x[:, ::-1], "b", kept_b, hidden[::-1, :, HIDDEN:], grad)
        return (total.sum() - truth) / len(x), {k: v / len(x) for k, v in grad.items()}

    def fit(self, x: np.ndarray, tags: np.ndarray, epochs: int = 6, batch: int = 64) -> float:
        """Learn from windows and their tags by Adam; returns the last batches' mean loss."""
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        losses, step, steps = [], 0, epochs * -(-len(x) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for k in range(0, len(x), batch):
                loss, grad = self.gradient(x[order[k:k + batch]], tags[order[k:k + batch]])
                losses.append(loss)
                step += 1
                rate = RATE * (1 - step / (steps + 1))
                for name, g in grad.items():
                    g = np.clip(g, -5, 5)
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.99 * square[name] + 0.01 * g * g
                    self.p[name] -= rate * (mean[name] / (1 - 0.9**step)
                                            / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8))
        return float(np.mean(losses[-10:]))

    def _path(self, score: np.ndarray) -> np.ndarray:
        """The best tags for one text's scores (characters, tags)."""
        best, back = score[0], np.zeros(score.shape, np.int64)
        for t in range(1, len(score)):
            options = best[:, None] + self.p["move"]
            back[t] = options.argmax(axis=0)
            best = options.max(axis=0) + score[t]
        tags = [int(best.argmax())]
        for t in range(len(score) - 1, 0, -1):
            tags.append(int(back[t][tags[-1]]))
        return np.array(tags[::-1])

    def tag(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Spans (kind, start, end) of each text, which may be of any length above 0."""
        windows, owners = [], []
        for n, text in enumerate(texts):
            x = symbols(text)
            for start in range(0, max(1, len(x) - (WINDOW - STEP)), STEP):
                part = x[start:start + WINDOW]
                windows.append(np.pad(part, (0, WINDOW - len(part))))
                owners.append((n, start))
        totals = [np.zeros((len(text), len(self.p["bias"]))) for text in texts]
        weights = [np.zeros((len(text), 1)) for text in texts]
        inner = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(float)
        for k in range(0, len(windows), 512):
            for (n, start), score in zip(owners[k:k + 512], self.scores(np.stack(windows[k:k + 512]))):
                size = min(WINDOW, len(texts[n]) - start)
                totals[n][start:start + size] += (score * inner)[:size]
                weights[n][start:start + size] += inner[:size]
        return [spans_of(self._path(total / weight)) for total, weight in zip(totals, weights)]


def spans_of(tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) that a sequence of tags describes."""
    spans, start = [], None
    for t, tag in enumerate([*tags, 0]):
        if start is not None and tag != tags[start] + 1:
            spans.append(((int(tags[start]) - 1) // 2, start, t))
            start = None
        if tag % 2:
            start = t
    return spans


def tags_of(length: int, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """The tags of a text with these spans, which don't overlap."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start:start + 1] = 2 * kind + 1
    return tags
