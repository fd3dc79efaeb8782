"""A skip-chain conditional random field over the mentions of a document.

Each mention gets one of a few labels.  Neighbours in the text share a potential,
and so do a mention and the first one of the same key, however far away.  Such
graphs have loops, so chances are found by passing messages until they settle.
All documents of a batch form one graph whose parts don't touch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BUCKETS = 1 << 14  # features share weights by a checksum of their text
UNKNOWN = -1


@dataclass
class SkipChain:
    """Log potentials: of features, of neighbours and of mentions with the same key."""

    n_labels: int
    features: np.ndarray = field(init=False)
    chain: np.ndarray = field(init=False)
    skip: np.ndarray = field(init=False)

    def __post_init__(self):
        self.features = np.zeros((BUCKETS, self.n_labels))
        self.chain, self.skip = np.zeros((2, self.n_labels, self.n_labels))

    def _parameters(self) -> tuple[np.ndarray, ...]:
        return self.features, self.chain, self.skip

    def fit(self, features: np.ndarray, labels: np.ndarray, before: np.ndarray, after: np.ndarray,
            same: np.ndarray, rounds: int = 150, pull: float = 1e-4) -> None:
        """Maximize the chance of each label given its neighbours' labels.

        ``features`` has one row of bucket numbers per mention.  The last three
        arrays hold the labels next to it in the text and of its key, or ``UNKNOWN``.
        """
        if not len(labels):
            return
        want = np.eye(self.n_labels)[labels]
        # The potentials are symmetric, so one matrix serves both directions.
        links = [(1, before), (1, after), (2, same)]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self._parameters()]
        for step in range(1, rounds + 1):
            scores = self.features[features].sum(axis=1)
            for which, other in links:
                scores += np.where(other[:, None] >= 0, self._parameters()[which][other], 0)
            wrong = (_shares(scores) - want) / len(labels)
            slopes = [pull * p for p in self._parameters()]
            np.add.at(slopes[0], features.ravel(), np.repeat(wrong, features.shape[1], axis=0))
            for which, other in links:
                part = np.zeros_like(self.chain)
                np.add.at(part, other[other >= 0], wrong[other >= 0])
                slopes[which] += part + part.T
            for value, slope, (mean, square) in zip(self._parameters(), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                value -= 0.1 * (mean / (1 - 0.9 ** step)) / (
                    np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)

    def chances(self, features: np.ndarray, known: np.ndarray, neighbours: np.ndarray,
                repeats: np.ndarray, rounds: int = 30) -> np.ndarray:
        """Chance of each label for each mention.

        ``known`` has the labels that are certain, else ``UNKNOWN``.
        ``neighbours`` and ``repeats`` are pairs of mention numbers.
        """
        own = self.features[features].sum(axis=1)
        own = np.where(known[:, None] < 0, own,
                       np.where(np.eye(self.n_labels)[known] > 0, 0.0, -1e3))
        edges = np.concatenate([neighbours, repeats]).reshape(-1, 2)
        kinds = np.repeat([0, 1], [len(neighbours), len(repeats)])
        potential = np.stack([self.chain, self.skip])[np.concatenate([kinds, kinds])]
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        messages = np.zeros((len(source), self.n_labels))
        back = np.roll(np.arange(len(source)), len(edges))  # the same edge the other way
        for _ in range(rounds if len(edges) else 0):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + potential
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
            new -= new.max(axis=1, keepdims=True)
            change = np.abs(new - messages).max()
            messages = (messages + new) / 2  # half steps keep loops from swinging
            if change < 1e-3:
                break
        np.add.at(own, target, messages)
        return _shares(own)


def _shares(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
