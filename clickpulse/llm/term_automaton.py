"""Look up words in a lexicon, misspelled ones included.

The lexicon is a trie. The automaton that accepts every string within one edit of a lexicon term is
the trie walked with an edit counter: a state is the set of trie nodes that the letters read so far can
have led to, each with the edits spent. States and their transitions are built when first needed and
kept, so a word costs one lookup per letter, and most words leave the automaton after a few letters.
"""

from __future__ import annotations

from typing import NamedTuple

# Shorter terms have too many innocent neighbours to be matched with an edit.
FUZZY_LETTERS = 5


class Match(NamedTuple):
    term: str
    weight: float
    edits: int


class _Node:
    __slots__ = ("next", "word", "stem", "fuzzy")

    def __init__(self):
        self.next: dict[str, _Node] = {}
        self.word = self.stem = None
        self.fuzzy = False


class _State:
    __slots__ = ("next", "word", "stem", "places")

    def __init__(self, places: dict[_Node, int]):
        self.places, self.next = places, {}
        exact = [n for n, edits in places.items() if not edits]
        words = [(edits, -n.word.weight, n.word) for n, edits in places.items() if n.word and (not edits or n.word.edits)]
        self.word = min(words, default=None)
        self.stem = max((n.stem for n in exact if n.stem), key=lambda m: m.weight, default=None)


class TermAutomaton:
    """Finds words equal to or one edit from a whole-word term, and words that begin with a stem.

    ``terms`` maps a term to its weight; a term that ends in ``*`` is a stem. An edit is a letter that is
    missing, added or replaced, the first one included. Terms without weight are never matched with one.
    """

    def __init__(self, terms: dict[str, float]):
        self.root = _Node()
        for term, weight in terms.items():
            node, letters = self.root, term.removesuffix("*")
            for c in letters:
                node = node.next.setdefault(c, _Node())
            if term.endswith("*"):
                node.stem = Match(term, weight, 0)
                continue
            # ``edits`` says here whether the term may be matched with an edit.
            node.word = Match(term, weight, int(len(letters) >= FUZZY_LETTERS and weight > 0))
            if node.word.edits:
                node = self.root
                for c in letters:
                    node = node.next[c]
                    node.fuzzy = True
                self.root.fuzzy = True
        places: dict[_Node, int] = {}
        self._reach(places, self.root, 0)
        self.start = _State(places)
        self.states: dict[frozenset, _State] = {}

    def _reach(self, places: dict[_Node, int], node: _Node, edits: int) -> None:
        """Add ``node`` to ``places``; edits are followed only towards terms that may be matched with one."""
        if edits <= int(node.fuzzy) and places.get(node, 2) > edits:
            places[node] = edits
            if not edits:
                for child in node.next.values():  # a letter of the term is missing
                    self._reach(places, child, 1)

    def _step(self, state: _State, letter: str) -> _State | None:
        places: dict[_Node, int] = {}
        for node, edits in state.places.items():
            if letter in node.next:
                self._reach(places, node.next[letter], edits)
            if not edits:
                self._reach(places, node, 1)  # an extra letter
                for child in node.next.values():  # another letter
                    self._reach(places, child, 1)
        if not places:
            return None
        return self.states.setdefault(frozenset(places.items()), _State(places))

    def find(self, word: str) -> Match | None:
        """The best match of ``word``: a whole term before a misspelled one, and either before a stem."""
        state, stem = self.start, None
        for letter in word:
            if letter not in state.next:
                state.next[letter] = self._step(state, letter)
            state = state.next[letter]
            if state is None:
                return stem
            if state.stem and (stem is None or state.stem.weight > stem.weight):
                stem = state.stem
        if state.word:
            edits, _, match = state.word
            if not edits or stem is None:
                return match._replace(edits=edits)
        return stem
