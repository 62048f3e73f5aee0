"""License template matching with word-level nondeterministic finite automata (NFAs).

Text between `<<beginOptional>>` and `<<endOptional>>` is optional, and optional regions may be nested.
`<<var;name="...";match="...">>` marks replaceable text: `match` is either a wildcard (`.+` or `.*`) or
alternatives separated by `|`. All other words are mandatory. Case and punctuation are ignored.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from topictables.llm.words import NOT_ALPHANUMERIC

_WILDCARD_TOKEN = ""
_NORMALIZATION_TABLE = bytes.maketrans(
    NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC)
).lower()


class Match(NamedTuple):
    """A match over words `[start, end)`. `score` is the matched fraction of the template's longest variant."""

    start: int
    end: int
    score: float


class TokenAutomaton:
    """A template compiled to an NFA with one state per word and a self-loop per wildcard. State 0 is the start."""

    def __init__(self, template: str) -> None:
        self._moves: list[dict[str, list[int]]] = [{}]
        self._most_words = [0]
        self.mandatory: set[str] = set()
        states, optional_stack = [0], []
        for part in re.split(r"(<<.*?>>)", template):
            if part.startswith("<<beginOptional"):
                optional_stack.append(states)
            elif part == "<<endOptional>>" and optional_stack:
                states = sorted({*states, *optional_stack.pop()})
            elif part.startswith("<<"):
                states = self._add_replaceable(states, part)
            else:
                states = self._add_words(states, _tokenize(part))
                self.mandatory.update([] if optional_stack else _tokenize(part))
        if optional_stack or not self.mandatory:
            raise ValueError(
                "a template needs mandatory wording, and an end to each optional region"
            )
        self._accepting = set(states)

    def matches(self, words: list[str]) -> Iterator[Match]:
        """Yield the highest-scoring match at each position where the automaton reaches an accepting state."""
        max_words = max(self._most_words)
        active: dict[int, tuple[int, int]] = {}
        for position, word in enumerate(words):
            active[0] = (0, position)
            next_active: dict[int, tuple[int, int]] = {}
            for state, (n_matched, start) in active.items():
                for label in (word, _WILDCARD_TOKEN):
                    for target in self._moves[state].get(label, ()):
                        next_active[target] = max(
                            next_active.get(target, (0, 0)),
                            (n_matched + bool(label), start),
                        )
            active = next_active
            if accepted := [
                active[state] for state in self._accepting.intersection(active)
            ]:
                n_matched, start = max(accepted)
                yield Match(start, position + 1, n_matched / max_words)

    def _add_words(self, states: list[int], words: list[str]) -> list[int]:
        for word in words:
            for state in states:
                self._moves[state].setdefault(word, []).append(len(self._moves))
            self._most_words.append(
                max(self._most_words[state] for state in states) + bool(word)
            )
            states = [len(self._moves)]
            self._moves.append({})
        return states

    def _add_replaceable(self, states: list[int], markup: str) -> list[int]:
        match = re.fullmatch(r'<<var;.*\bmatch="([^"]*)".*>>', markup)
        if not match:
            raise ValueError(f"unexpected markup {markup}")
        if match[1] not in (".+", ".*"):
            return [
                end
                for variant in match[1].split("|")
                for end in self._add_words(states, _tokenize(variant))
            ]
        (wildcard_state,) = self._add_words(states, [_WILDCARD_TOKEN])
        self._moves[wildcard_state][_WILDCARD_TOKEN] = [wildcard_state]
        return [*states, wildcard_state] if match[1] == ".*" else [wildcard_state]


def _tokenize(text: str) -> list[str]:
    return [
        word.decode() for word in text.encode().translate(_NORMALIZATION_TABLE).split()
    ]
