"""A character tagger in numpy: a bidirectional LSTM whose labels are tied by a conditional random field.

Both directions run side by side over batches of equally long windows.
Characters select rows of an input table, so no vectors are built for them.
"""

from __future__ import annotations

import numpy as np

_ASCII = 128
CHARACTERS = _ASCII + 3  # padding, ASCII, other letters, other signs


def character_codes(text: str, length: int) -> np.ndarray:
    """Codes of a text's characters, cut or padded with zeros to ``length``."""
    text = text[:length]
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(points < _ASCII, points + 1, _ASCII + 1).astype(np.int16)
    for i in np.flatnonzero(points >= _ASCII):
        codes[i] += not text[i].isalpha()
    return np.pad(codes, (0, length - len(codes)))


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Weights: input table, recurrence, emissions (with their constant) and transitions between labels."""

    def __init__(self, labels: int, hidden: int = 20, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * shape[-2] ** -0.5).astype(np.float32)
        self.hidden = hidden
        self.weights = [random.normal(0, 0.3, (2, CHARACTERS, 4 * hidden)).astype(np.float32), draw(2, hidden, 4 * hidden), draw(2 * hidden + 1, labels), np.zeros((labels, labels), np.float32)]
        self.weights[0][:, :, hidden : 2 * hidden] += 1  # remember at first

    def _emissions(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        table, recur, out, _ = self.weights
        n, length, h = *codes.shape, self.hidden
        state, memory = np.zeros((2, n, h), np.float32), np.zeros((2, n, h), np.float32)
        states, trail = np.empty((2, length, n, h), np.float32), []
        for t in range(length):
            gates = np.stack([table[0][codes[:, t]], table[1][codes[:, length - 1 - t]]]) + state @ recur
            gates[..., : 3 * h] *= 0.5
            np.tanh(gates, out=gates)
            gates[..., : 3 * h] = 0.5 * gates[..., : 3 * h] + 0.5
            i, f, o, g = np.split(gates, 4, axis=2)
            before, former = memory, state
            memory = f * before + i * g
            squashed = np.tanh(memory)
            state = o * squashed
            states[0, t], states[1, length - 1 - t] = state
            if keep:
                trail.append((gates, before, squashed, former))
        features = np.concatenate([states[0], states[1], np.ones((length, n, 1), np.float32)], axis=2)
        return features @ out, [features, trail]

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of the labels per window, and its gradients."""
        table, recur, out, moves = self.weights
        emissions, (features, trail) = self._emissions(codes, keep=True)
        n, length, h = *codes.shape, self.hidden
        forward, backward = np.empty_like(emissions), np.zeros_like(emissions)
        forward[0] = emissions[0]
        for t in range(1, length):
            forward[t] = _log_sum(forward[t - 1][:, :, None] + moves, 1) + emissions[t]
        for t in range(length - 2, -1, -1):
            backward[t] = _log_sum(moves + (emissions[t + 1] + backward[t + 1])[:, None, :], 2)
        total = _log_sum(forward[-1], 1)
        pairs = np.exp(forward[:-1, :, :, None] + moves + (emissions[1:] + backward[1:])[:, :, None, :] - total[:, None, None])
        d_moves = pairs.sum(axis=(0, 1))
        np.subtract.at(d_moves, (labels[:, :-1], labels[:, 1:]), 1)
        d_emissions = np.exp(forward + backward - total[:, None])
        steps, rows = np.arange(length)[:, None], np.arange(n)[None, :]
        loss = total.sum() - emissions[steps, rows, labels.T].sum() - moves[labels[:, :-1], labels[:, 1:]].sum()
        d_emissions[steps, rows, labels.T] -= 1
        d_out = np.einsum("tnf,tnk->fk", features, d_emissions, optimize=True)
        d_features = d_emissions @ out.T
        d_states = np.stack([d_features[:, :, :h], d_features[::-1, :, h : 2 * h]])
        d_inputs, d_recur = np.empty((2, length, n, 4 * h), np.float32), np.zeros_like(recur)
        d_state, d_memory = np.zeros((2, n, h), np.float32), np.zeros((2, n, h), np.float32)
        for t in range(length - 1, -1, -1):
            gates, before, squashed, former = trail[t]
            i, f, o, g = np.split(gates, 4, axis=2)
            d_state = d_state + d_states[:, t]
            d_memory = d_memory + d_state * o * (1 - squashed**2)
            slopes = [d_memory * g * i * (1 - i), d_memory * before * f * (1 - f), d_state * squashed * o * (1 - o), d_memory * i * (1 - g**2)]
            d_gates = np.concatenate(slopes, axis=2)
            d_recur += former.transpose(0, 2, 1) @ d_gates
            d_inputs[:, t] = d_gates
            d_state, d_memory = d_gates @ recur.transpose(0, 2, 1), d_memory * f
        chosen = (np.arange(CHARACTERS)[:, None, None] == codes.T).astype(np.float32)
        d_table = np.stack([np.tensordot(chosen, d_inputs[0], 2), np.tensordot(chosen[:, ::-1], d_inputs[1], 2)])
        return float(loss) / n, [d / n for d in (d_table, d_recur, d_out, d_moves)]

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.01) -> float:
        """Adam over shuffled batches with a falling rate; returns the last epoch's mean loss."""
        random = np.random.default_rng(3)
        means, squares = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step, total, losses = 0, epochs * -(-len(codes) // batch), [0.0]
        for _ in range(epochs):
            order, losses = random.permutation(len(codes)), []
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                loss, found = self.gradients(codes[chosen], labels[chosen])
                losses.append(loss)
                scale = min(1.0, 5 / max(1e-9, float(np.sqrt(sum((d**2).sum() for d in found)))))
                now = rate * (1 - step / total) + 1e-4
                step += 1
                for w, d, m, s in zip(self.weights, found, means, squares):
                    d = d * scale
                    m += 0.1 * (d - m)
                    s += 0.01 * (d**2 - s)
                    w -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return float(np.mean(losses))

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest label sequence of every window."""
        emissions, _ = self._emissions(codes)
        moves = self.weights[3]
        score, back = emissions[0], []
        for t in range(1, len(emissions)):
            paths = score[:, :, None] + moves
            back.append(paths.argmax(axis=1))
            score = paths.max(axis=1) + emissions[t]
        labels = np.empty(codes.shape, np.int8)
        labels[:, -1] = score.argmax(axis=1)
        for t in range(len(emissions) - 2, -1, -1):
            labels[:, t] = back[t][np.arange(len(codes)), labels[:, t + 1]]
        return labels
