"""A generalised suffix automaton over sequences of words.

Words are encoded as non-negative integers. Each state represents the n-grams that share the same
end positions in the indexed items. Its suffix link points to their longest suffix that also ends
at other positions.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

_ROOT = 0


class Match(NamedTuple):
    """A text's overlap with the items: longest match length, matched word ranges and item ids."""

    longest: int
    ranges: list[tuple[int, int]]
    items: set[str]


class SuffixAutomaton:
    """Matches any word n-gram of the indexed items, using flat arrays and linear space.

    A *window* is an n-gram of ``window`` words, or the entire item if it is shorter. Each state
    represents at most one window.
    """

    def __init__(self, items: Sequence[tuple[str, Sequence[int]]], window: int):
        builder = _AutomatonBuilder(words for _, words in items)
        states = range(len(builder.moves))
        self._links = array("i", builder.links)
        self._depths = array("i", builder.depths)
        self._first_move = array("i", accumulate(map(len, builder.moves), initial=0))
        self._words = array(
            "i", (word for transitions in builder.moves for word in sorted(transitions))
        )
        self._targets = array(
            "i",
            (
                transitions[word]
                for transitions in builder.moves
                for word in sorted(transitions)
            ),
        )

        self._widths = array("i", [0]) * len(states)
        items_by_state = defaultdict(list)
        for item_idx, (_, words) in enumerate(items):
            width = min(window, len(words))
            for state in set(builder.states_of_runs(words, width)):
                self._widths[state] = width
                items_by_state[state].append(item_idx)
        self._items = [item_id for item_id, _ in items]
        self._first_owner = array(
            "i", accumulate((len(items_by_state[s]) for s in states), initial=0)
        )
        self._owners = array(
            "i", (item_idx for state in states for item_idx in items_by_state[state])
        )

        # Map each state to the nearest state with a window along its suffix link chain.
        self._windows = array("i", [_ROOT]) * len(states)
        for state in sorted(states, key=self._depths.__getitem__):
            inherited = self._windows[self._links[state]]
            self._windows[state] = state if self._widths[state] else inherited

    def match(self, words: Iterable[int]) -> Match:
        """Match a stream of word ids against the items. Negative ids are out of vocabulary."""
        transition_offsets = self._first_move
        transition_words = self._words
        targets = self._targets
        suffix_links = self._links
        depths = self._depths
        window_states = self._windows
        state = length = max_length = 0
        ranges, matched_states = [], set()
        for end, word in enumerate(words, 1):
            if word < 0:
                state = length = 0
                continue
            while True:
                stop = transition_offsets[state + 1]
                transition_idx = bisect_left(
                    transition_words, word, transition_offsets[state], stop
                )
                if transition_idx < stop and transition_words[transition_idx] == word:
                    break
                state = suffix_links[state]
                length = depths[state]
            state = targets[transition_idx]
            length += 1
            if length > max_length:
                max_length = length
            window_state = window_states[state]
            while window_state:
                if length >= self._widths[window_state]:
                    ranges.append((end - self._widths[window_state], end))
                    matched_states.add(window_state)
                window_state = window_states[suffix_links[window_state]]
        return Match(
            max_length,
            ranges,
            {item_id for s in matched_states for item_id in self._items_of(s)},
        )

    def _items_of(self, state: int) -> Iterator[str]:
        item_indices = self._owners[
            self._first_owner[state] : self._first_owner[state + 1]
        ]
        return (self._items[item_idx] for item_idx in item_indices)


class _AutomatonBuilder:
    """Builds the automaton incrementally, one word at a time."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [_ROOT]
        self.depths = [0]
        for words in sequences:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

    def states_of_runs(self, words: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state of each ``width``-word n-gram in an already indexed sequence."""
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.depths[self.links[state]] >= width:
                state = self.links[state]
            if end >= width:
                yield state

    def _extend(self, last_state: int, word: int) -> int:
        if word in self.moves[last_state]:
            return self._state_after(last_state, word)
        new_state = self._add_state({}, _ROOT, self.depths[last_state] + 1)
        state = last_state
        while word not in self.moves[state]:
            self.moves[state][word] = new_state
            if state == _ROOT:
                return new_state
            state = self.links[state]
        self.links[new_state] = self._state_after(state, word)
        return new_state

    def _state_after(self, state: int, word: int) -> int:
        """Follow ``word`` from ``state``, cloning the target unless it is exactly one word deeper."""
        target = self.moves[state][word]
        depth = self.depths[state] + 1
        if self.depths[target] == depth:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], depth)
        self.links[target] = clone
        while self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, depth: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.depths.append(depth)
        return len(self.moves) - 1
