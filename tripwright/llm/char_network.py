"""A small convolutional network over characters that scores short windows of text.

A window has three parts: the text before a value, the value, and the text
after it. Filters slide over all characters; of each part the strongest answer
of every filter counts, and of the value its mean, too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BEFORE, VALUE, AFTER = 24, 48, 8
PARTS = (slice(0, BEFORE), slice(BEFORE, BEFORE + VALUE), slice(BEFORE + VALUE, BEFORE + VALUE + AFTER))
WIDTH = BEFORE + VALUE + AFTER
SYMBOLS = 128  # ASCII; the last one stands for all other characters
EMBEDDED, REACH, FILTERS = 8, 5, 24
ROUNDS, BATCH, STEP = 8, 128, 0.01
SCORED_AT_ONCE = 4096


def window(text: str, start: int, end: int) -> str:
    """The value at ``start`` to ``end`` with its surroundings, padded to a fixed layout.

    Of a long value the middle is left out.
    """
    value = text[start:end]
    if len(value) > VALUE:
        value = value[: VALUE // 2] + value[-(VALUE // 2) :]
    return text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + value.ljust(VALUE, "\0") + text[end : end + AFTER].ljust(AFTER, "\0")


def symbols(windows: list[str]) -> np.ndarray:
    codes = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, WIDTH)
    return np.minimum(codes, SYMBOLS - 1).astype(np.int64)


@dataclass
class CharNetwork:
    """Weights of the network: symbol vectors, filters and the last layer."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    last: np.ndarray
    offset: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> CharNetwork:
        return cls(
            rng.standard_normal((SYMBOLS, EMBEDDED)) * 0.5,
            rng.standard_normal((REACH * EMBEDDED, FILTERS)) / np.sqrt(REACH * EMBEDDED),
            np.zeros(FILTERS),
            rng.standard_normal((len(PARTS) + 1) * FILTERS) * 0.1,
            np.zeros(1),
        )

    def _forward(self, codes: np.ndarray):
        padded = np.pad(codes, ((0, 0), (REACH // 2, REACH // 2)))
        seen = np.lib.stride_tricks.sliding_window_view(padded, REACH, axis=1)
        inputs = self.vectors[seen].reshape(-1, REACH * EMBEDDED)
        answers = np.maximum(inputs @ self.filters + self.bias, 0).reshape(len(codes), WIDTH, FILTERS)
        strongest = [part.start + answers[:, part].argmax(axis=1) for part in PARTS]
        pooled = [np.take_along_axis(answers, at[:, None], axis=1)[:, 0] for at in strongest]
        features = np.concatenate([*pooled, answers[:, PARTS[1]].mean(axis=1)], axis=1)
        return seen, inputs, answers, strongest, features

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Log-odds that each window holds what the network was trained to find."""
        parts = [self._forward(codes[at : at + SCORED_AT_ONCE])[-1] @ self.last for at in range(0, len(codes), SCORED_AT_ONCE)]
        return np.concatenate([*parts, np.empty(0)]) + self.offset

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean logistic loss by each weight."""
        seen, inputs, answers, strongest, features = self._forward(codes)
        error = (1 / (1 + np.exp(-(features @ self.last + self.offset))) - labels) / len(codes)
        back = error[:, None] * self.last
        to_answers = np.zeros_like(answers)
        for number, at in enumerate(strongest):
            own = back[:, number * FILTERS : (number + 1) * FILTERS]
            np.put_along_axis(to_answers, at[:, None], own[:, None], axis=1)
        to_answers[:, PARTS[1]] += back[:, None, -FILTERS:] / VALUE
        to_answers = (to_answers * (answers > 0)).reshape(-1, FILTERS)
        to_inputs = (to_answers @ self.filters.T).reshape(-1, EMBEDDED).T
        to_vectors = np.stack([np.bincount(seen.reshape(-1), weights=own, minlength=SYMBOLS) for own in to_inputs], axis=1)
        return [to_vectors, inputs.T @ to_answers, to_answers.sum(axis=0), features.T @ error, error.sum(keepdims=True)]


def _weights(network: CharNetwork) -> list[np.ndarray]:
    return [network.vectors, network.filters, network.bias, network.last, network.offset]


def first_state(seed: int = 0) -> np.ndarray:
    """Where learning starts: all weights, their mean slopes and mean squares, and the number of steps, in one row."""
    flat = np.concatenate([w.reshape(-1) for w in _weights(CharNetwork.random(np.random.default_rng(seed)))])
    return np.concatenate([flat, np.zeros(2 * len(flat) + 1)])


def _networks(state: np.ndarray) -> list[CharNetwork]:
    """The weights, their mean slopes and their mean squares, each laid out as a network."""
    found = []
    shapes = [w.shape for w in _weights(CharNetwork.random(np.random.default_rng(0)))]
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
    for flat in np.split(state[:-1].copy(), 3):
        found.append(CharNetwork(*(part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes))))
    return found


def network_of(state: np.ndarray) -> CharNetwork:
    return _networks(state)[0]


def improved(state: np.ndarray, codes: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The state after one pass over the examples, by steps scaled to each weight's recent slopes (Adam)."""
    networks = _networks(state)
    weights, mean, square = map(_weights, networks)
    step = state[-1]
    order = rng.permutation(len(codes))
    for at in range(0, len(order), BATCH):
        chosen = order[at : at + BATCH]
        step += 1
        for w, m, s, slope in zip(weights, mean, square, networks[0].gradients(codes[chosen], labels[chosen])):
            m += 0.1 * (slope - m)
            s += 0.001 * (slope * slope - s)
            w -= STEP * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return np.concatenate([*(w.reshape(-1) for part in (weights, mean, square) for w in part), [step]])
