"""Word-level suffix automaton (Blumer et al., 1985). Indexes all substrings of a shard's passages in linear space."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

# Parallel lists indexed by state: transitions, suffix link and length of the longest substring.
States = tuple[list[dict[Hashable, int]], list[int], list[int]]


def build_suffix_automaton(
    passages: Iterable[Sequence[bytes]],
) -> tuple[States, list[list[int]]]:
    """Return the suffix automaton and, for each passage, the state reached after each word.

    Each passage is prefixed with a unique separator so that matches cannot cross passage boundaries.
    """
    transitions, links, lengths = [{}], [-1], [0]
    last, paths = 0, []
    for separator, passage in enumerate(passages):
        path = []
        for word in (separator, *passage):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                target = transitions[state][word]
                if lengths[target] > lengths[state] + 1:
                    clone = len(transitions)
                    transitions.append(transitions[target].copy())
                    links.append(links[target])
                    lengths.append(lengths[state] + 1)
                    while state >= 0 and transitions[state][word] == target:
                        transitions[state][word] = clone
                        state = links[state]
                    links[target] = target = clone
                links[last] = target
            path.append(last)
        paths.append(path[1:])
    return (transitions, links, lengths), paths


def compute_matching_statistics(states: States, words: Iterable[bytes]) -> list[int]:
    """Return, for each word, the length of the longest substring ending there that occurs in the shard."""
    transitions, links, lengths = states
    state = length = 0
    match_lengths = []
    for word in words:
        while state and word not in transitions[state]:
            state = links[state]
            length = lengths[state]
        state = transitions[state].get(word, 0)
        length = length + 1 if state else 0
        match_lengths.append(length)
    return match_lengths


def compute_repeat_statistics(states: States, path: Iterable[int]) -> list[int]:
    """Return the matching statistics of a passage in the shard, excluding self-matches at the same position."""
    _, links, lengths = states
    return [lengths[links[state]] for state in path]
