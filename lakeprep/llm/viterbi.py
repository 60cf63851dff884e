"""Viterbi subword segmentation that reuses the forward pass across shared prefixes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class LazyCache(dict):
    """A dict that computes and caches each value on first access."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class PrefixViterbi:
    """Finds the segmentation with the highest sum of ``scores``, subject to ``is_valid_transition``.

    The predecessor of a word's first piece is the empty string. An out-of-vocabulary character
    becomes its own piece.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        is_valid_transition: Callable[[str, str], bool] | None = None,
    ) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:length] for piece in scores for length in range(2, len(piece) + 1)
        }
        self._predecessors = LazyCache(
            lambda piece: LazyCache(
                lambda prev: not is_valid_transition or is_valid_transition(prev, piece)
            )
        )
        self._states = LazyCache(self._state)

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word.

        Iterating over sorted words traverses their trie depth-first. ``path`` holds the nodes from
        the root to the current word, each with the prefix's best score, last piece, backpointer
        and transitions. Nodes for the prefix shared with the previous word are reused.
        """
        root = (0.0, "", None, self._states[""][1])
        path, prev_word = [root], ""
        for word in words:
            prefix_len = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            transitions = path[-1][3]
            for character in word[prefix_len:]:
                candidates, transitions = transitions[character]
                best_score = -math.inf
                for offset, piece, score, predecessors in candidates:
                    prev_node = path[offset]
                    if prev_node[0] + score > best_score and predecessors[prev_node[1]]:
                        best_score = prev_node[0] + score
                        best_node = (best_score, piece, prev_node, transitions)
                path.append(best_node)
            node, pieces, prev_word = path[-1], [], word
            while node is not root:
                pieces.append(node[1])
                node = node[2]
            yield pieces[::-1]

    def _state(self, suffix: str) -> tuple[list[tuple], LazyCache]:
        """Build an automaton state: the candidate pieces ending here and the outgoing transitions.

        ``suffix`` is the longest suffix of the input so far that can start a piece.
        """
        tails = (suffix[start:] for start in range(len(suffix)))
        candidates = [
            (
                -len(tail),
                tail,
                self._scores.get(tail, self._unknown_score),
                self._predecessors[tail],
            )
            for tail in tails
            if len(tail) == 1 or tail in self._scores
        ]
        return candidates, LazyCache(partial(self._next_state, suffix))

    def _next_state(self, suffix: str, character: str) -> tuple[list[tuple], LazyCache]:
        suffix += character
        while len(suffix) > 1 and suffix not in self._beginnings:
            suffix = suffix[1:]
        return self._states[suffix]


def byte_pair_viterbi(priorities: Mapping[str, float]) -> PrefixViterbi:
    """Build a Viterbi segmenter equivalent to BPE with these merge ``priorities``, leftmost first on ties.

    Priorities are not likelihoods, so summing them would produce different pieces from those a
    model was trained on. However, the BPE segmentation is the only one in which every adjacent
    pair stays split when encoded in isolation (Berglund and van der Merwe, "Formalizing BPE
    tokenization", 2023). All pieces therefore score the same, and only those transitions are allowed.
    """

    def trace_merges(piece: str) -> list[tuple[float, str, str]]:
        """Return (priority, first symbol, last symbol) before each merge in ``piece`` and after the last."""
        symbols, steps = list(piece), []
        while True:
            pair_priorities = [
                priorities.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            priority = max(pair_priorities, default=-math.inf)
            steps.append((priority, symbols[0], symbols[-1]))
            if priority == -math.inf:
                return steps
            index = pair_priorities.index(priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    steps_by_piece = LazyCache(trace_merges)

    def is_valid_transition(left: str, right: str) -> bool:
        is_reachable = steps_by_piece[right][-1][1] == right
        if not (left and is_reachable):
            return is_reachable
        left_steps = iter(steps_by_piece[left])
        right_steps = iter(steps_by_piece[right])
        (left_priority, _, left_last), (right_priority, right_first, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_priority = priorities.get(left_last + right_first, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            if left_priority >= right_priority:
                left_priority, _, left_last = next(left_steps)
            else:
                right_priority, right_first, _ = next(right_steps)

    return PrefixViterbi(dict.fromkeys(priorities, 0.0), is_valid_transition)
