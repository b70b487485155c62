"""Text scorers: callables from a list of texts to class probabilities.

A scorer is a picklable object with ``labels`` (class names in output order)
and ``__call__(texts: list[str]) -> numpy.ndarray`` of shape
``(len(texts), len(labels))``.  Scorers run inside Python workers, one batch of
texts at a time (see :mod:`postpulse.operators.inference`); a scorer owns any
truncation its model needs.

Two kinds are provided:

* keyword stand-ins (:class:`KeywordScorer`), which need no model files and
  are used where no model is available.  They count whole-word cues and say
  nothing about real sentiment or emotion.
* linear models given as a weight per token and class
  (:class:`TokenWeightScorer`).
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np

# Class order of the binary sentiment classifier.
SENTIMENT_LABELS = ("NEGATIVE", "POSITIVE")

# Class order of the seven-class emotion classifier.
EMOTION_LABELS = ("anger", "disgust", "fear", "joy", "neutral", "sadness", "surprise")


def cue_counts(texts: list[str], word: str) -> np.ndarray:
    """Occurrences of one space followed by ``word`` in each text, case-sensitive."""
    needle = " " + word
    return np.fromiter((t.count(needle) if t else 0 for t in texts), dtype=np.float64, count=len(texts))


@dataclass(frozen=True)
class KeywordScorer:
    """Class weight = ``base + factor * cue count``; probabilities are weights over their sum.

    ``cues`` gives, per class in ``labels`` order, ``(base, factor, word)``;
    a class with an empty word has the constant weight ``base``.
    """

    labels: tuple[str, ...]
    cues: tuple[tuple[float, float, str], ...]

    def __call__(self, texts: list[str]) -> np.ndarray:
        weights = np.empty((len(texts), len(self.labels)), dtype=np.float64)
        for j, (base, factor, word) in enumerate(self.cues):
            weights[:, j] = base + (factor * cue_counts(texts, word) if word else 0.0)
        return weights / weights.sum(axis=1, keepdims=True)


def stand_in_sentiment() -> KeywordScorer:
    """NEGATIVE weighs 1 + count(' bad'), POSITIVE 1 + count(' good')."""
    return KeywordScorer(SENTIMENT_LABELS, ((1.0, 1.0, "bad"), (1.0, 1.0, "good")))


def stand_in_emotion() -> KeywordScorer:
    """Each emotion weighs 1 + 2 x its cue count; neutral weighs 2."""
    cues = (
        (1.0, 2.0, "furious"),
        (1.0, 2.0, "gross"),
        (1.0, 2.0, "scary"),
        (1.0, 2.0, "happy"),
        (2.0, 0.0, ""),
        (1.0, 2.0, "gloomy"),
        (1.0, 2.0, "wow"),
    )
    return KeywordScorer(EMOTION_LABELS, cues)


_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class TokenWeightScorer:
    """A linear classifier: a class's logit is its constant term plus the weights of the text's tokens.

    ``weights`` gives each token's weight per class, in ``labels`` order; the
    empty token holds the constant terms.  Tokens are what ASCII white space
    separates, with A-Z in lower case, and count as often as they occur.
    """

    labels: tuple[str, ...]
    weights: dict[str, tuple[float, ...]]

    def __call__(self, texts: list[str]) -> np.ndarray:
        logits = np.zeros((len(texts), len(self.labels)))
        for own, text in zip(logits, texts):
            tokens = ["", *_TOKEN.findall(text.translate(_LOWER))]
            own += np.sum([self.weights[t] for t in tokens if t in self.weights] or [[0.0] * len(own)], axis=0)
        odds = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return odds / odds.sum(axis=1, keepdims=True)
