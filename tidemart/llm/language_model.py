"""A gated recurrent language model that scores whole documents.

Frequent words are symbols of their own; all other words share a symbol with the words that begin alike, inside
which a word's probability follows from its count.  So every word has a probability, and all of them sum to at most
one.  The softmax is factored: first the symbol's class, then the symbol in its class.  Training truncates the
gradient at the edge of a window, but the state goes on from window to window, in training and in scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Symbols in each class, the most frequent first: narrow classes where most tokens are, so that few outputs are worked out.
WIDTHS = np.repeat([1, 8, 32, 176], [32, 8, 15, 20])
EDGES = np.concatenate([[0], np.cumsum(WIDTHS)])
CLASSES, SYMBOLS = len(WIDTHS), int(EDGES[-1])
CLASS = np.repeat(np.arange(CLASSES, dtype=np.uint8), WIDTHS)  # of each symbol
GROUPS = 128  # symbols for groups of less frequent words
HIDDEN, WINDOW, LANES = 32, 32, 256
RATE = 0.05


def _softmax(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Log probability of each row's wanted column; exponentials and their sums, for the gradient."""
    x = states @ weights
    x += bias
    if x.max(initial=0) > 60:  # else nothing can overflow
        x -= x.max(axis=1, keepdims=True)
    chosen = x[np.arange(len(x)), wanted]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], dtype=x.dtype)
    return chosen - np.log(total), (x, total)


class Model:
    """Parameters in one flat array, so that copies trained apart can be averaged."""

    SHAPES = {"inputs": (SYMBOLS, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "classes": (HIDDEN, CLASSES),
              "class_bias": (CLASSES,), "words": (SYMBOLS, HIDDEN), "word_bias": (SYMBOLS,)}

    def __init__(self, flat: np.ndarray):
        self.flat, at = flat, 0
        self.parts = {}
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            self.parts[name] = flat[at:at + size].reshape(shape)
            at += size

    @classmethod
    def new(cls, counts: np.ndarray, seed: int = 5) -> Model:
        """A model that predicts each symbol by its count alone."""
        size = sum(int(np.prod(s)) for s in cls.SHAPES.values())
        model = cls(np.random.default_rng(seed).normal(0, 0.05, size).astype(np.float32))
        share = (counts + 0.5) / (counts + 0.5).sum()
        classes = np.add.reduceat(share, EDGES[:-1])
        model.parts["class_bias"][:] = np.log(classes)
        model.parts["word_bias"][:] = np.log(share / classes[CLASS])
        model.parts["inputs"][:, :HIDDEN] -= 1  # open the gate slowly, so that the state remembers
        return model

    def run(self, seen: np.ndarray, state: np.ndarray, learning: bool = False) -> tuple[np.ndarray, tuple | None]:
        """States after each of a window's symbols (step, unit, lane), and when learning what the gradient needs."""
        weights, steps = np.ascontiguousarray(self.parts["state"].T), len(seen)
        x = np.ascontiguousarray(self.parts["inputs"].take(seen, axis=0).transpose(0, 2, 1))  # becomes gates and new values
        states = np.empty((steps + 1, *state.shape), dtype=np.float32)
        states[0] = state
        inner = np.empty((steps if learning else 1, *state.shape), dtype=np.float32)
        for t in range(steps):
            s = weights @ states[t]
            gates, new, held = x[t, :2 * HIDDEN], x[t, 2 * HIDDEN:], inner[t if learning else 0]
            gates += s[:2 * HIDDEN]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            held[:] = s[2 * HIDDEN:]
            new += gates[HIDDEN:] * held
            np.tanh(new, out=new)
            moved = np.subtract(new, states[t], out=states[t + 1])
            moved *= gates[:HIDDEN]
            moved += states[t]
        return states[1:], (states[:-1], x, inner) if learning else None

    def output(self, states: np.ndarray, wanted: np.ndarray, real: np.ndarray, gradient: dict | None = None):
        """Log probability of each real symbol (step, lane); with ``gradient``, also adds to it and returns the states'."""
        at = np.flatnonzero(real)
        at = at[np.argsort(CLASS[wanted.ravel()[at]], kind="stable")]  # so that each class is one run of rows
        symbols = wanted.ravel()[at]
        kinds = CLASS[symbols].astype(np.int64)
        place, edges = symbols - EDGES[kinds], np.searchsorted(kinds, np.arange(CLASSES + 1))
        states = np.ascontiguousarray(states.transpose(0, 2, 1)).reshape(-1, HIDDEN).take(at, axis=0)
        p = self.parts
        found, (exps, total) = _softmax(states, p["classes"], p["class_bias"], kinds)
        if gradient is not None:
            error = np.divide(exps, total[:, None], out=exps)
            error[np.arange(len(symbols)), kinds] -= 1
            gradient["classes"] += states.T @ error
            gradient["class_bias"] += error.sum(axis=0)
            back = error @ p["classes"].T
        for k in np.flatnonzero((np.diff(edges) > 0) & (WIDTHS > 1)):  # a class of one symbol leaves no choice
            own, words = slice(edges[k], edges[k + 1]), slice(EDGES[k], EDGES[k + 1])
            logs, (exps, total) = _softmax(states[own], p["words"][words].T, p["word_bias"][words], place[own])
            found[own] += logs
            if gradient is not None:
                error = np.divide(exps, total[:, None], out=exps)
                error[np.arange(len(error)), place[own]] -= 1
                gradient["words"][words] += error.T @ states[own]
                gradient["word_bias"][words] += error.sum(axis=0)
                back[own] += error @ p["words"][words]
        logs = np.zeros(real.shape)
        logs.ravel()[at] = found
        if gradient is None:
            return logs
        errors = np.zeros((real.size, HIDDEN), dtype=np.float32)
        errors[at] = back
        return logs, np.ascontiguousarray(errors.reshape(*real.shape, HIDDEN).transpose(0, 2, 1))

    def back(self, seen: np.ndarray, kept: tuple, errors: np.ndarray, gradient: dict) -> np.ndarray:
        """Carry the states' errors back through the window; returns the symbols whose inputs have a gradient.

        ``errors`` and ``kept`` are used up.
        """
        before, x, inner = kept
        update, reset, new = x[:, :HIDDEN], x[:, HIDDEN:2 * HIDDEN], x[:, 2 * HIDDEN:]
        through = np.empty_like(x)  # slopes, then gradients, of what the state's weights give
        for t in reversed(range(len(seen))):
            stay, own = 1 - update[t], through[t].reshape(3, HIDDEN, -1)
            slope = update[t] * (1 - new[t] * new[t])
            np.multiply((new[t] - before[t]) * update[t], stay, out=own[0])
            np.multiply(slope, reset[t], out=own[2])
            np.multiply(own[2] * inner[t], 1 - reset[t], out=own[1])
            own *= errors[t]
            if t:
                stay *= errors[t]
                errors[t - 1] += stay
                errors[t - 1] += self.parts["state"] @ through[t]
            slope *= errors[t]
            new[t] = slope
        into = through.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)
        gradient["state"] += before.transpose(1, 0, 2).reshape(HIDDEN, -1) @ into
        into[:, 2 * HIDDEN:] = new.transpose(0, 2, 1).reshape(-1, HIDDEN)
        flat = seen.ravel().astype(np.uint16)
        order = np.argsort(flat, kind="stable")
        flat = flat[order]
        first = np.flatnonzero(np.diff(flat, prepend=flat[0] + 1))
        pairs = into.take(order, axis=0).view(np.complex64)  # two neighbouring values add up as one number, far faster
        gradient["inputs"][flat[first]] = np.add.reduceat(pairs, first, axis=0).view(np.float32)
        return flat[first]


def windows(symbols: np.ndarray, first: np.ndarray, end: int, size: int, least: int = 0) -> Iterator[tuple]:
    """Lanes side by side, the longest first: (lanes still going, symbols seen, symbols to predict, which are real).

    Where few lanes go on, windows are longer than ``size``, so that each holds about ``least`` symbols.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    first, length = first[:-1][order], length[order]
    at, longest = 0, int(length.max(initial=0))
    while at < longest:
        n = int(np.searchsorted(-length, -at))
        steps = min(max(size, least // n), longest - at)
        place = at + np.arange(steps)[:, None]
        real = place < length[:n]
        index = np.where(real, first[:n] + place, 0)
        wanted = symbols[index]
        seen = np.where(real & (place > 0), symbols[np.maximum(index - 1, 0)], end)
        yield order[:n], seen, wanted, real
        at += steps


def train(model: Model, symbols: np.ndarray, first: np.ndarray, end: int, squares: np.ndarray) -> None:
    """One pass over whole texts given as symbols and first indexes, with adaptive steps kept in ``squares``."""
    lengths = np.diff(first)
    alike = np.argsort(lengths, kind="stable")
    groups = [alike[i:i + LANES] for i in range(0, len(alike), LANES)]
    flat = np.zeros_like(model.flat)
    gradient, inputs = Model(flat).parts, Model(squares).parts["inputs"]
    others = slice(inputs.size, None)  # all parameters but the inputs, of which a window uses few
    for g in np.random.default_rng(len(symbols)).permutation(len(groups)):
        own = groups[g]
        lanes = np.concatenate([symbols[first[i]:first[i + 1]] for i in own])
        edges = np.concatenate([[0], np.cumsum(lengths[own])])
        state = np.zeros((HIDDEN, len(own)), dtype=np.float32)
        for going, seen, wanted, real in windows(lanes, edges, end, WINDOW, WINDOW * LANES):
            flat[others] = 0
            states, kept = model.run(seen, state[:, :len(going)], learning=True)
            _, errors = model.output(states, wanted, real, gradient)
            used = model.back(seen, kept, errors, gradient)
            for values, sums, slope, at in ((model.flat, squares, flat, others),
                                            (model.parts["inputs"], inputs, gradient["inputs"], used)):
                step = slope[at] / max(1, int(real.sum()))
                sums[at] += step * step
                values[at] -= RATE * step / np.sqrt(sums[at])
            state = states[-1]


def log_likelihood(model: Model, symbols: np.ndarray, first: np.ndarray, end: int, size: int = 8,
                   least: int = 16384) -> np.ndarray:
    """Natural log probability of each whole text's symbols."""
    total = np.zeros(len(first) - 1)
    state = np.zeros((HIDDEN, len(total)), dtype=np.float32)
    for going, seen, wanted, real in windows(symbols, first, end, size, least):
        states, _ = model.run(seen, state[:, :len(going)])
        total[going] += model.output(states, wanted, real).sum(axis=0)
        state = states[-1]
    return total
