"""A generalised suffix automaton over word sequences.

It recognises every run of words that occurs in any of a set of phrases. Streaming a text
through it gives, after each word, the length of the longest such run that ends there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: ASCII letters, digits and all non-ASCII characters."""
    return text.translate(WORD_BYTES).split() if text else []


class PhraseAutomaton:
    """States hold their longest length, suffix link and transitions.

    ``ends[state]`` maps each phrase that holds the state's runs to the position in the
    phrase where the first of them ends. ``wholes[state]`` lists (phrase, length) of the
    phrases that are themselves runs of the state.
    """

    def __init__(self, phrases: Iterable[Sequence[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        phrases = list(phrases)
        for phrase in phrases:
            last = 0
            for word in phrase:
                last = self._extend(last, word)
        self.ends: list[dict[int, int]] = [{} for _ in self.next]
        self.wholes: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for k, phrase in enumerate(phrases):
            state = 0
            for i, word in enumerate(phrase, 1):
                state = s = self.next[state][word]
                while s > 0 and k not in self.ends[s]:
                    self.ends[s][k] = i
                    s = self.link[s]
            if phrase:
                self.wholes[state].append((k, len(phrase)))

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes, child: int) -> int:
        """The state of the runs parent + word alone, taken out of ``child`` if it also has longer ones."""
        if self.length[child] == self.length[parent] + 1:
            return child
        part = self._state(self.length[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = part
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = part
            parent = self.link[parent]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, 0, {})
        parent = last
        while parent >= 0 and word not in self.next[parent]:
            self.next[parent][word] = new
            parent = self.link[parent]
        if parent >= 0:
            self.link[new] = self._split(parent, word, self.next[parent][word])
        return new

    def stream(self, words: Iterable[bytes], least: int = 1) -> Iterator[tuple[int, int, int]]:
        """(position, state, length) after each word where the longest run has ``least`` words or more."""
        moves, link, lengths = self.next, self.link, self.length
        known = moves[0]  # every word of any phrase leaves the start
        state = length = 0
        for i, word in enumerate(words):
            if word not in known:
                state = length = 0
                continue
            while word not in moves[state]:
                state = link[state]
                length = lengths[state]
            state = moves[state][word]
            length += 1
            if length >= least:
                yield i, state, length

    def whole_phrases(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """(phrase, its length) of every phrase that ends where a run of ``length`` words in ``state`` ends."""
        while state > 0:
            for phrase, n in self.wholes[state]:
                if n <= length:
                    yield phrase, n
            state = self.link[state]
