"""Two interpolated Kneser-Ney bigram models with a shared backoff distribution."""

from __future__ import annotations

import numpy as np

DISCOUNT = 0.75


class TwoClassKneserNey:
    """One bigram model per class over token ids `0..size - 1`, fitted to the per-class bigram `counts`.

    Each model backs off from its bigrams to its own continuation counts, and then to the pooled continuation counts
    of both classes. An n-gram that is rare in both classes therefore gets its probability from the shared counts, and
    no probability is ever zero.
    """

    def __init__(self, size: int, bigrams: np.ndarray, counts: np.ndarray) -> None:
        """Fit the models. `bigrams` are distinct and encoded as `previous * size + token`; `counts` has a row per class."""
        order = np.argsort(bigrams)
        bigrams, counts = bigrams[order], counts[:, order]
        previous, token = np.divmod(bigrams, size)

        def sum_by_token(
            tokens: np.ndarray, weights_by_class: np.ndarray
        ) -> np.ndarray:
            return np.stack(
                [np.bincount(tokens, weights, size) for weights in weights_by_class]
            ).astype(float)

        shared_probs = (np.bincount(token, minlength=size) + 1) / (len(bigrams) + size)
        continuations = sum_by_token(token, counts > 0)
        class_probs = np.maximum(continuations - DISCOUNT, 0) / np.maximum(
            continuations.sum(axis=1, keepdims=True), 1
        )
        self._unigram = (
            class_probs + (1 - class_probs.sum(axis=1, keepdims=True)) * shared_probs
        )

        discounted_probs = (
            np.maximum(counts - DISCOUNT, 0)
            / np.maximum(sum_by_token(previous, counts), 1)[:, previous]
        )
        self._backoff = 1 - sum_by_token(previous, discounted_probs)
        # Append a sentinel that matches no bigram, so searchsorted results are always in bounds.
        self._bigrams = np.append(bigrams, size * size)
        self._seen = np.pad(discounted_probs, ((0, 0), (0, 1)))
        self._size = size

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(token | previous) for each bigram, with one row per class."""
        previous, token = np.divmod(bigrams, self._size)
        indices = np.searchsorted(self._bigrams, bigrams)
        discounted_probs = np.where(
            self._bigrams[indices] == bigrams, self._seen[:, indices], 0
        )
        return discounted_probs + self._backoff[:, previous] * self._unigram[:, token]

    def log_ratios(self, bigrams: np.ndarray) -> np.ndarray:
        """Return each bigram's log-likelihood ratio (natural log) of class 1 to class 0."""
        class0_probs, class1_probs = self.probabilities(bigrams)
        return np.log(class1_probs / class0_probs)
