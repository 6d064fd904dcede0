"""A generalised suffix automaton over the words of test items."""

from __future__ import annotations

import math
import re
from collections.abc import Container, Iterable, Iterator, Sequence

Span = tuple[int, int]

# Lowercase ASCII letters, preserve digits and non-ASCII bytes, and treat all other bytes as word separators.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def normalised_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()


class SuffixAutomaton:
    """Recognises every word n-gram of any item, using at most two states per word.

    Each state represents the n-grams with the same set of end positions: the suffixes of its longest
    n-gram that are longer than any n-gram in the state its suffix link points to.
    """

    def __init__(self, items: Iterable[Sequence[bytes]]):
        self.edges: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

    def longest_matches(
        self, words: Iterable[bytes], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match at each exclusive ``end``, if at least ``min_length``."""
        edges = self.edges
        link = self.link
        longest = self.longest
        vocabulary, state, length = edges[0], 0, 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in edges[state]:
                state = link[state]
                length = longest[state]
            state = edges[state][word]
            length += 1
            if length >= min_length:
                yield end, length, state

    def windows(self, item: Sequence[bytes], size: int) -> Iterator[int]:
        """Yield the state for each sliding window of ``size`` words in an indexed item."""
        state = 0
        for end, word in enumerate(item, 1):
            state = self.edges[state][word]
            while self.longest[self.link[state]] >= size:
                state = self.link[state]
            if end >= size:
                yield state

    def nearest(self, marked: Container[int]) -> list[int]:
        """Map each state to its nearest ``marked`` suffix link ancestor (including itself), or 0 if none."""
        ancestors = [0] * len(self.link)
        for state in sorted(range(1, len(ancestors)), key=self.longest.__getitem__):
            ancestors[state] = state if state in marked else ancestors[self.link[state]]
        return ancestors

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.edges[state]:
            return self._successor(state, word)
        new_state = self._add({}, 0, self.longest[state] + 1)
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._successor(state, word)
        return new_state

    def _successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.edges[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, edges: dict[bytes, int], link: int, longest: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.edges) - 1


class ItemMatcher:
    """Matches item n-grams that have at least ``min_words`` words or cover ``min_coverage`` of the item."""

    def __init__(
        self, items: Iterable[tuple[str, str]], min_words: int, min_coverage: float
    ):
        tokenised_items = [
            (item_id, words)
            for item_id, text in items
            if (words := normalised_words(text))
        ]
        self._automaton = automaton = SuffixAutomaton(
            words for _, words in tokenised_items
        )
        self._shortest = min_words
        # State -> n-gram length -> ids of the items for which that n-gram exactly meets the match threshold.
        self._owners: dict[int, dict[int, set[str]]] = {}
        for item_id, words in tokenised_items:
            threshold = max(
                1, min(min_words, math.ceil(round(min_coverage * len(words), 9)))
            )
            self._shortest = min(self._shortest, threshold)
            for state in automaton.windows(words, threshold):
                self._owners.setdefault(state, {}).setdefault(threshold, set()).add(
                    item_id
                )
        # Precompute shortcuts: a repetitive item has one suffix link per word, but at most ``min_words`` are in ``_owners``.
        self._nearest_owned = automaton.nearest(self._owners)

    def find(self, words: Sequence[bytes]) -> tuple[list[Span], set[str]]:
        """Return the half-open spans of ``words`` that meet a match threshold, and the matching item ids."""
        spans, matched_ngrams = [], set()
        for end, length, state in self._automaton.longest_matches(
            words, self._shortest
        ):
            while state := self._nearest_owned[state]:
                for threshold in self._owners[state]:
                    if threshold <= length:
                        spans.append((end - threshold, end))
                        matched_ngrams.add((state, threshold))
                state = self._automaton.link[state]
        return spans, set().union(
            *(self._owners[state][threshold] for state, threshold in matched_ngrams)
        )


def inspect(matcher: ItemMatcher, text: str, earlier: list[dict] | None) -> dict:
    """Run ``matcher`` on ``text`` and merge its matches with the ``earlier`` results from other matchers.

    ``rejoined`` is true if removing the matched spans creates a new match with one of this matcher's items.
    """
    words = normalised_words(text)
    spans, item_ids = matcher.find(words)
    for result in earlier or ():
        spans += [(span["start"], span["end"]) for span in result["spans"]]
        item_ids.update(result["item_ids"])
    spans = _merged(spans)
    cleaned_text = _remove_spans(text, spans) if spans else None
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in spans),
        "item_ids": sorted(item_ids),
        "spans": spans,
        "rest": cleaned_text,
        "rejoined": bool(
            cleaned_text and matcher.find(normalised_words(cleaned_text))[0]
        ),
    }


def _merged(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str, spans: Sequence[Span]) -> str:
    raw = text.encode()
    word_offsets = [
        match.span()
        for match in re.finditer(rb"[^ ]+", raw.translate(_NORMALISATION_TABLE))
    ]
    starts = [0, *(word_offsets[end - 1][1] for _, end in spans)]
    ends = [*(word_offsets[start][0] for start, _ in spans), len(raw)]
    return b"".join(
        raw[start:end] for start, end in zip(starts, ends, strict=True)
    ).decode()
