"""Toxicity model that treats a text as a bag of sentences, scored by logistic regression and combined by noisy-or.

The score of a sentence with known terms is independent of text length, so surrounding clean text never
lowers it. The remaining sentences share one background hazard, so length alone cannot make a text toxic.
Insults tend to cluster while chance matches do not, so an isolated ambiguous term contributes little.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np

from lakeward.llm.kernels.hashing import combine_hashes, hash_words

_SENTENCE_PATTERN = re.compile(r"\w[^.!?。！？\n]*[.!?。！？]*")
_WORD_PATTERN = re.compile(r"\w+")
# Word prefixes are also terms, acting as stems shared by inflected forms. Stem length varies by language.
_SHORTEST_STEM, _LONGEST_STEM = 4, 7
# Lower bound on the log-odds of a text with no known terms, which keeps the fit finite.
_MIN_BIAS = -5.0
# Subtracted from the text-level log-odds to get a sentence's baseline, as if a text had about 30 sentences.
_SENTENCE_OFFSET = 3.5
# Maximum distance, in sentences, at which one sentence counts as supporting evidence for another.
_CONTEXT_WINDOW = 10


def extract_sentence_terms(text: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the sentence count, and the sentence index and hash of every lowercased word and stem."""
    sentences = [
        _WORD_PATTERN.findall(sentence.lower())
        for sentence in _SENTENCE_PATTERN.findall(text)
    ]
    words = list(chain.from_iterable(sentences))
    sent_ids = np.repeat(np.arange(len(sentences)), list(map(len, sentences)))
    word_ids, stems = _hash_stems(words)
    return (
        len(sentences),
        np.append(sent_ids, sent_ids[word_ids]),
        np.append(hash_words(words), stems).view(np.int64),
    )


def _hash_stems(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every stem of every word."""
    code_points = (
        np.array(words, f"U{_LONGEST_STEM}").view(np.uint32).reshape(-1, _LONGEST_STEM)
    )
    prefix_hashes = combine_hashes(
        code_points.astype(np.uint64), np.arange(_LONGEST_STEM)
    ).cumsum(axis=1)
    has_stem = code_points[:, _SHORTEST_STEM - 1 :] > 0
    return has_stem.nonzero()[0], prefix_hashes[:, _SHORTEST_STEM - 1 :][has_stem]


def term_counts(text: str) -> dict:
    """Return the text's distinct terms and their frequencies."""
    terms, counts = np.unique(extract_sentence_terms(text)[2], return_counts=True)
    return {"term": terms, "uses": counts}


def bag(vocabulary: np.ndarray, text: str) -> dict:
    """Return the sentence count and the distinct pairs of sentence index and index into the sorted ``vocabulary``."""
    num_sentences, sent_ids, terms = extract_sentence_terms(text)
    term_ids = vocabulary.searchsorted(terms)
    known_indices = np.flatnonzero(term_ids < len(vocabulary))
    known_indices = known_indices[
        vocabulary[term_ids[known_indices]] == terms[known_indices]
    ]
    pairs = np.unique(sent_ids[known_indices] << 32 | term_ids[known_indices])
    return {
        "count": num_sentences,
        "sentences": pairs >> 32,
        "terms": pairs & 0xFFFFFFFF,
    }


def _find_supporting_evidence(
    positions: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Return the index of the supporting evidence to add to each sentence at the sorted ``positions``.

    Uses the strongest other sentence in the context window, capped at the sentence's own evidence so that an
    insult does not inflate its neighbours' scores. A sentence with no neighbour in the window gets ``len(positions)``.
    """
    self_indices = np.arange(len(positions))
    strongest = np.full(len(positions), len(positions))
    evidence = np.append(evidence, 0)
    for offset in range(1, _CONTEXT_WINDOW + 1):
        in_window = np.flatnonzero(
            positions[offset:] - positions[:-offset] <= _CONTEXT_WINDOW
        )
        if not len(in_window):
            break
        for i, j in (in_window, in_window + offset), (in_window + offset, in_window):
            strongest[i] = np.where(
                evidence[j] > evidence[strongest[i]], j, strongest[i]
            )
    return np.where(
        evidence[strongest] < evidence[self_indices], strongest, self_indices
    )


@dataclass(frozen=True)
class SentenceModel:
    """Holds one weight per term of the sorted ``vocabulary`` and a bias, the log-odds of a text with no known terms."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def judge(self, text: str, sentence_threshold: float) -> dict:
        """Return the probability that any sentence is toxic, and the sentences scoring at or above the threshold."""
        features = bag(self.vocabulary, text)
        evidence = np.bincount(
            features["sentences"], self.weights[features["terms"]], features["count"]
        )
        matched_ids = np.flatnonzero(evidence)
        support = np.append(evidence[matched_ids], 0)[
            _find_supporting_evidence(matched_ids, evidence[matched_ids])
        ]
        hazards = np.full(
            features["count"],
            np.logaddexp(0, self.bias) / (features["count"] - len(matched_ids) or 1),
        )
        hazards[matched_ids] = np.logaddexp(
            0, self.bias - _SENTENCE_OFFSET + evidence[matched_ids] + support
        )
        scores = -np.expm1(-hazards)
        toxic_ids = np.flatnonzero(scores >= sentence_threshold)
        sentence_matches = (
            list(_SENTENCE_PATTERN.finditer(text)) if len(toxic_ids) else []
        )
        toxic_spans = [(*sentence_matches[i].span(), scores[i]) for i in toxic_ids]
        return {"score": abs(np.expm1(-hazards.sum())), "sentences": toxic_spans}


def fit(
    labels: np.ndarray,
    sentence_counts: np.ndarray,
    entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    prior: np.ndarray,
    l2: float,
    num_steps: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias that maximise the likelihood of the bag ``labels``.

    ``sentence_counts`` holds the size of each bag, and ``entries`` the (bag, sentence, term) indices
    of the known terms. ``l2`` regularises the weights towards ``prior``. Term frequencies differ by
    orders of magnitude, so training uses Rprop: each parameter moves against the sign of its
    gradient, with a step size that grows while the sign is unchanged.
    """
    bag_ids, positions, terms = entries
    sentence_keys, sent_ids = np.unique(bag_ids << 32 | positions, return_inverse=True)
    sentence_bag_ids = sentence_keys >> 32
    has_background = sentence_counts > np.bincount(
        sentence_bag_ids, minlength=len(labels)
    )

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        evidence = np.bincount(sent_ids, weights[terms], len(sentence_keys))
        support_ids = _find_supporting_evidence(sentence_keys, evidence)
        hazards = np.logaddexp(
            0, bias - _SENTENCE_OFFSET + evidence + np.append(evidence, 0)[support_ids]
        )
        background = np.logaddexp(0, bias)
        total_hazards = (
            np.bincount(sentence_bag_ids, hazards, len(labels))
            + has_background * background
        )
        grad_total = np.where(labels, -1 / np.expm1(total_hazards.clip(1e-12, 50)), 1)
        grad_logit = grad_total[sentence_bag_ids] * -np.expm1(-hazards)
        grad_bias = grad_logit.sum() - grad_total @ has_background * np.expm1(
            -background
        )
        grad_evidence = (
            grad_logit
            + np.bincount(support_ids, grad_logit, len(sentence_keys) + 1)[:-1]
        )
        return np.append(
            np.bincount(terms, grad_evidence[sent_ids], len(prior))
            + l2 * (weights - prior),
            grad_bias,
        )

    lower_bounds = np.append(np.zeros(len(prior)), _MIN_BIAS)
    parameters = np.append(prior, _MIN_BIAS)
    step_sizes = np.full(len(lower_bounds), 0.1)
    prev_signs = np.zeros(len(lower_bounds))
    for _ in range(num_steps):
        signs = np.sign(compute_gradient(parameters[:-1], parameters[-1]))
        step_sizes = np.where(
            signs * prev_signs < 0, step_sizes / 2, step_sizes * 1.2
        ).clip(1e-4, 0.5)
        parameters = np.maximum(parameters - signs * step_sizes, lower_bounds)
        prev_signs = signs
    return parameters[:-1], float(parameters[-1])
