"""Word-level suffix automaton (Blumer et al., 1985) and matching statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Automaton(NamedTuple):
    """Suffix automaton storing each state's transitions, suffix link and longest string length.

    ``repeated`` is the length of that string's longest suffix that occurs at least twice.
    """

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    repeated: list[int]


def build_automaton(texts: Iterable[Sequence[bytes]]) -> Automaton:
    """Build an automaton of all contiguous word sequences in any of the texts, in linear time."""
    transitions, links, lengths = [{}], [-1], [0]
    last = 0
    for text_idx, words in enumerate(texts):
        # Prefix each text with its index as a unique separator, so matches cannot span texts.
        for word in (text_idx, *words):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while (
                state >= 0
                and (next_state := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[next_state] == lengths[state] + 1:
                links[last] = next_state
                continue
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            links.append(links[next_state])
            lengths.append(lengths[state] + 1)
            links[next_state] = links[last] = clone
            while state >= 0 and transitions[state][word] == next_state:
                transitions[state][word] = clone
                state = links[state]
    # A state's strings occur at least twice if and only if it is another state's suffix link.
    repeat_lengths = [lengths[link] for link in links]
    for state in (0, *links[1:]):
        repeat_lengths[state] = lengths[state]
    return Automaton(transitions, links, lengths, repeat_lengths)


def matching_statistics(
    automaton: Automaton, words: Iterable[bytes], require_repeat: bool
) -> list[int]:
    """Return the length of the longest match in the automaton ending at each word.

    With ``require_repeat``, a match must occur at least twice. This excludes self-matches when
    the query text is itself indexed in the automaton.
    """
    transitions, links, lengths, repeat_lengths = automaton
    max_lengths = repeat_lengths if require_repeat else lengths
    state, match_length, statistics = 0, 0, []
    for word in words:
        while (next_state := transitions[state].get(word)) is None and state:
            state = links[state]
            match_length = lengths[state]
        if next_state is not None:
            state, match_length = next_state, match_length + 1
        statistics.append(min(match_length, max_lengths[state]))
    return statistics
