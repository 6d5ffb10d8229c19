"""A small gated recurrent language model in numpy.

The output is factored: a class is predicted from the state, then a word within its class. Frequent words are
spread over classes of equal size; all other words belong to open classes, whose members have fixed
probabilities. Training backpropagates through short windows, and the state is carried from window to window, in
training and in scoring, so a document's probability covers its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW = 16  # tokens that gradients go back
LANES = 256  # documents read side by side
HIDDEN = 16
RATE = 0.05


class Model:
    """``classes`` closed classes of ``size`` words, then open classes. Symbol s < classes * size is word
    s % size of class s // size; the others are open classes. Symbols are also the model's input."""

    def __init__(self, frequency: np.ndarray, classes: int, size: int, seed: int = 5):
        """``frequency`` of each symbol in the training text sets the biases, so training starts from plain counts."""
        rng, closed = np.random.default_rng(seed), classes * size
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        words = np.log(frequency[:closed] + 0.1).reshape(classes, size)
        by_class = np.concatenate([frequency[:closed].reshape(classes, size).sum(1), frequency[closed:]]) + 0.1
        self.classes, self.size = classes, size
        self.weights = {
            "input": draw(len(frequency) + 1, 3 * HIDDEN),  # the last row begins a document
            "state": draw(HIDDEN, 3 * HIDDEN),
            "class": draw(HIDDEN, len(by_class)), "class_bias": np.log(by_class / by_class.sum()).astype(np.float32),
            "word": draw(classes, HIDDEN, size), "word_bias": words.astype(np.float32)}
        self.squares = {k: np.full_like(v, 1e-4) for k, v in self.weights.items()}

    def _states(self, inputs: np.ndarray, begins: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
        given, steps, out = self.weights["input"][inputs], [], np.empty((*inputs.shape, HIDDEN), np.float32)
        for t in range(len(inputs)):
            state = np.where(begins[t][:, None], np.float32(0), state)
            back = state @ self.weights["state"]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (given[t][:, :2 * HIDDEN] + back[:, :2 * HIDDEN]))
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t][:, 2 * HIDDEN:] + reset * back[:, 2 * HIDDEN:])
            steps.append((state, keep, reset, new, back[:, 2 * HIDDEN:]))
            state = out[t] = new + keep * (state - new)
        return out, steps

    @staticmethod
    def _softmax(logits: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of the targets, and all probabilities."""
        logits -= logits.max(1, keepdims=True)
        odds = np.exp(logits)
        total = odds.sum(1, keepdims=True)
        return logits[np.arange(len(target)), target] - np.log(total[:, 0]), odds / total

    def _outputs(self, states: np.ndarray, targets: np.ndarray, slopes: dict | None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probabilities of the targets (-1: none) and, for training, the slope at the states."""
        w, closed = self.weights, self.classes * self.size
        found, back = np.zeros(len(targets), np.float64), np.zeros_like(states) if slopes is not None else None
        full = np.flatnonzero(targets >= 0)
        kind = np.where(targets < closed, targets // self.size, targets - closed + self.classes)[full]
        log, odds = self._softmax(states[full] @ w["class"] + w["class_bias"], kind)
        found[full] = log
        if slopes is not None:
            odds[np.arange(len(kind)), kind] -= 1
            slopes["class"], slopes["class_bias"] = states[full].T @ odds, odds.sum(0)
            back[full] = odds @ w["class"].T
        order = np.argsort(kind, kind="stable")
        cuts = np.searchsorted(kind[order], np.arange(self.classes + 1))
        for c in range(self.classes):
            rows = full[order[cuts[c]:cuts[c + 1]]]
            if len(rows):
                word = targets[rows] % self.size
                log, odds = self._softmax(states[rows] @ w["word"][c] + w["word_bias"][c], word)
                found[rows] += log
                if slopes is not None:
                    odds[np.arange(len(word)), word] -= 1
                    slopes["word"][c], slopes["word_bias"][c] = states[rows].T @ odds, odds.sum(0)
                    back[rows] += odds @ w["word"][c].T
        return found, back

    def score(self, inputs: np.ndarray, begins: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each target of a window, and the state after it."""
        states, _ = self._states(inputs, begins, state)
        return self._outputs(states.reshape(-1, HIDDEN), targets.ravel(), None)[0].reshape(targets.shape), states[-1]

    def slopes(self, inputs: np.ndarray, begins: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Slope of the targets' negative log probability at every weight, and the state after the window."""
        states, steps = self._states(inputs, begins, state)
        slopes = {k: np.zeros_like(v) for k, v in self.weights.items()}
        _, back = self._outputs(states.reshape(-1, HIDDEN), targets.ravel(), slopes)
        back, later = back.reshape(states.shape), np.zeros_like(state)
        given = np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
        for t in range(len(inputs) - 1, -1, -1):
            before, keep, reset, new, pulled = steps[t]
            now = back[t] + later
            d_new = now * (1 - keep) * (1 - new * new)
            given[t] = np.concatenate([now * (before - new) * keep * (1 - keep), d_new * pulled * reset * (1 - reset), d_new], 1)
            inner = np.concatenate([given[t][:, :2 * HIDDEN], d_new * reset], 1)
            slopes["state"] += before.T @ inner
            later = np.where(begins[t][:, None], np.float32(0), now * keep + inner @ self.weights["state"].T)
        order = np.argsort(inputs, axis=None, kind="stable")
        symbols, first = np.unique(inputs.ravel()[order], return_index=True)
        slopes["input"][symbols] = np.add.reduceat(given.reshape(-1, 3 * HIDDEN)[order], first)
        return slopes, states[-1]

    def learn(self, slopes: dict, tokens: int) -> None:
        for key, slope in slopes.items():
            slope /= max(1, tokens)
            self.squares[key] += slope * slope
            self.weights[key] -= RATE * slope / np.sqrt(self.squares[key])


def lanes(lengths: np.ndarray, count: int = LANES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows over documents laid end to end in lanes: for each place its token (-1: none), and whether a document
    begins there. ``lengths``: tokens of each document, which follow each other."""
    ends = np.cumsum(lengths)
    order, load = np.argsort(-lengths, kind="stable"), np.zeros(min(count, max(1, len(lengths))), np.int64)
    rows: list[list[int]] = [[] for _ in load]
    for part in range(0, len(order), len(load)):  # the longest documents of a part go to the emptiest lanes
        for doc, lane in zip(order[part:part + len(load)], np.argsort(load, kind="stable")):
            rows[lane].append(doc)
            load[lane] += lengths[doc]
    height = -(-int(load.max(initial=0)) // WINDOW) * WINDOW
    token = np.full((len(rows), height), -1, np.int32)
    for lane, docs in enumerate(rows):
        at = np.concatenate([np.arange(ends[d] - lengths[d], ends[d]) for d in docs]) if docs else []
        token[lane, :len(at)] = at
    first = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, bool)
    first[(ends - lengths)[lengths > 0]] = True
    for t in range(0, height, WINDOW):
        window = token[:, t:t + WINDOW]
        live = (window >= 0).any(1)
        yield np.flatnonzero(live), np.ascontiguousarray(window[live].T), first[window[live].T]


def read(symbols: np.ndarray, lengths: np.ndarray, start: int):
    """Windows of whole documents: places, lanes, inputs (the token before, ``start`` at a beginning), beginnings, targets."""
    before = np.concatenate([[start], symbols[:-1]]) if len(symbols) else symbols
    for lane, place, begins in lanes(lengths):
        none = place < 0
        yield lane, place, np.where(begins | none, start, before[place]), begins, np.where(none, -1, symbols[place])


def train(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> None:
    """One pass over the documents' symbols."""
    state, start = np.zeros((LANES, HIDDEN), np.float32), len(model.weights["input"]) - 1
    for lane, _, inputs, begins, targets in read(symbols, lengths, start):
        slopes, state[lane] = model.slopes(inputs, begins, targets, state[lane])
        model.learn(slopes, int((targets >= 0).sum()))


def log_probabilities(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of every symbol, given all before it in its document."""
    state, start = np.zeros((LANES, HIDDEN), np.float32), len(model.weights["input"]) - 1
    found = np.zeros(len(symbols))
    for lane, place, inputs, begins, targets in read(symbols, lengths, start):
        log, state[lane] = model.score(inputs, begins, targets, state[lane])
        full = place >= 0
        found[place[full]] = log[full]
    return found
