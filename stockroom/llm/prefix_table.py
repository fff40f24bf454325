"""Byte-pair encoding (BPE) without the merge loop, using a table of each prefix's last token.

BPE repeatedly merges the highest-scoring adjacent pair, leftmost on ties, until no pair forms a token.
A token sequence is a BPE output if and only if every adjacent pair is compatible: running BPE on just their
characters returns the same two tokens. So exactly one of the tokens ending at a position is
compatible with the last token of the preceding prefix, and the ids can be recovered by backtracking. The running
time is linear in the text length, regardless of word length.
"""

import re
from collections.abc import Mapping, Sequence
from functools import cache, lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

MAX_CACHED_PAIRS = 1 << 18
# Sentinel for the start of the text and for out-of-vocabulary characters. It never merges.
_NO_TOKEN = ""

#: A token's first and last symbols at one merge step, and the score of its next merge.
_Stage = tuple[str, str, float]


class PrefixTable:
    """BPE encoder for a vocabulary of scored tokens, in which every character of a token is also a token.

    Tokens without a score are fixed symbols. They are matched verbatim, leftmost-longest, and never merged.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        byte_ids: Sequence[int],
    ):
        self._ids = ids
        self._scores = scores
        self._byte_ids = byte_ids
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        fixed_tokens = sorted(ids.keys() - scores.keys(), key=len, reverse=True)
        self._fixed = (
            re.compile(f"({'|'.join(map(re.escape, fixed_tokens))})")
            if fixed_tokens
            else None
        )
        self._stages = cache(self._merge_alone)
        self._may_follow = lru_cache(MAX_CACHED_PAIRS)(self.are_compatible)

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids. Out-of-vocabulary characters fall back to the ids of their UTF-8 bytes."""
        if self._fixed is None:
            return self._merged(text)
        parts = enumerate(self._fixed.split(text))
        return [
            token_id
            for i, part in parts
            for token_id in ([self._ids[part]] if i % 2 else self._merged(part))
        ]

    def _merged(self, text: str) -> list[int]:
        last_tokens = [_NO_TOKEN] * (len(text) + 1)
        are_compatible = self._may_follow
        # The extra entry at index -1 represents the empty prefix.
        for end, token in self._automaton.iter(text):
            if not last_tokens[end] and are_compatible(
                last_tokens[end - len(token)], token
            ):
                last_tokens[end] = token
        reversed_ids, end = [], len(text) - 1
        while end >= 0:
            if token := last_tokens[end]:
                reversed_ids.append(self._ids[token])
            else:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(text[end].encode())
                ]
            end -= len(token) or 1
        return reversed_ids[::-1]

    def are_compatible(self, left: str, right: str) -> bool:
        """Return whether running BPE on the characters of both tokens reproduces the same two tokens.

        Replays each token's own merges, interleaved by score, and rejects the pair if a merge across
        the token boundary would take priority.
        """
        left_stages = iter(self._stages(left))
        right_stages = iter(self._stages(right))
        if self._stages(right)[-1][0] != right:
            return False
        (_, inner_left, left_score), (inner_right, _, right_score) = next(
            left_stages
        ), next(right_stages)
        while left != _NO_TOKEN:
            boundary_score = self._scores.get(inner_left + inner_right, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                break
            if left_score >= right_score:
                _, inner_left, left_score = next(left_stages)
            else:
                inner_right, _, right_score = next(right_stages)
        return inner_left == left

    def _merge_alone(self, token: str) -> list[_Stage]:
        symbols, stages = list(token) or [_NO_TOKEN], []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            stages.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return stages
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
