"""A generalised suffix automaton (Blumer et al., 1987) over the words of test items."""

from collections.abc import Iterator, Sequence


class ItemAutomaton:
    """Accepts every contiguous word sequence of any item, and maps each window to the items that contain it.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. Words are integer ids,
    and items are identified by their index in ``items``.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self._window = window
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._depths = [-1], [0]
        for words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.owners: dict[int, set[int]] = {}
        self._mark_windows(items)

    def windows(self, words: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, exclusive end, ``owners`` key, length of the longest match ending there) per window match."""
        for end, (state, match_length) in enumerate(self._matches(words), 1):
            if match_length >= self._window:
                yield end - self._window, end, self._full[state], match_length
            short_item_state = self._short[state]
            while short_item_state:
                if match_length >= self._depths[short_item_state]:
                    yield end - self._depths[
                        short_item_state
                    ], end, short_item_state, match_length
                short_item_state = self._short[self._links[short_item_state]]

    def _matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """After each word, yield the state and the length of the longest suffix that occurs in an item."""
        transitions = self._moves
        suffix_links = self._links
        depths = self._depths
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = depths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            yield state, match_length

    def _extend(self, state: int, word: int) -> int:
        if word in self._moves[state]:
            return self._solid_target(state, word)
        new_state = self._add_state({}, 0, self._depths[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._moves[state][word]
        if self._depths[target] == self._depths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._depths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, depth: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._depths.append(depth)
        return len(self._moves) - 1

    def _mark_windows(self, items: Sequence[Sequence[int]]) -> None:
        """Populate ``owners`` and link each state to its full-window suffix and its longest short-item suffix."""
        for item_index, words in enumerate(items):
            if 0 < len(words) < self._window:
                *_, (state, _) = self._matches(words)
                self.owners.setdefault(state, set()).add(item_index)
        self._full, self._short = [0] * len(self._moves), [0] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._depths.__getitem__):
            suffix_link = self._links[state]
            self._full[state] = self._full[suffix_link] or (
                state if self._depths[state] >= self._window else 0
            )
            self._short[state] = (
                state if state in self.owners else self._short[suffix_link]
            )
        for item_index, words in enumerate(items):
            for state, match_length in self._matches(words):
                if match_length >= self._window:
                    self.owners.setdefault(self._full[state], set()).add(item_index)
