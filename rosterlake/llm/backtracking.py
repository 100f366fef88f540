"""Exact byte-pair encoding of a word in linear time, without applying merges.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that re-encoding the pair yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). The encoder greedily takes the longest token that is
compatible with the previous one, and backtracks only when there is none.
"""

import math
from functools import lru_cache

import ahocorasick

PAIR_TABLE_SIZE = 2**18

_UNMERGED = -1


class BacktrackingEncoder:
    """A longest-match BPE encoder built from the merges of a ``tokenizer.json`` model."""

    def __init__(self, model: dict):
        unsupported = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
        )
        if model["type"] != "BPE" or any(
            map(model.get, (*unsupported, "ignore_merges"))
        ):
            raise ValueError(
                "Only plain BPE models, with or without word ends, are supported"
            )
        vocabulary = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""

        # Map each base token to one symbol, so a word-final character gets a distinct symbol.
        alphabet = [
            token for token in vocabulary if len(token.removesuffix(word_end)) == 1
        ]
        symbols = {token: chr(code) for code, token in enumerate(alphabet, start=1)}
        self._inner = {
            ord(token): symbols[token] for token in alphabet if len(token) == 1
        }
        self._final = {
            token[0]: symbols[token] for token in alphabet if token[1:] == word_end
        }

        vocab_size = max(vocabulary.values()) + 1
        self._rank = [_UNMERGED] * vocab_size
        self._halves = [None] * vocab_size
        self._pair_rank = {}
        patterns = {vocabulary[token]: symbol for token, symbol in symbols.items()}
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[first], vocabulary[second]
            self._learn(rank, pair, vocabulary[first + second], patterns)

        # Patterns are reversed, so scanning a reversed word finds the tokens starting at each position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, pattern in patterns.items():
            self._automaton.add_word(pattern[::-1], token)
        self._automaton.make_automaton()

        self._length = [0] * vocab_size
        self._next_shorter = [None] * vocab_size
        token_by_pattern = {pattern: token for token, pattern in patterns.items()}
        for token, pattern in patterns.items():
            prefixes = (pattern[:end] for end in range(len(pattern) - 1, 0, -1))
            longest_prefix = next(filter(token_by_pattern.__contains__, prefixes), None)
            self._length[token] = len(pattern)
            self._next_shorter[token] = token_by_pattern.get(longest_prefix)

        # A full compatibility table would have billions of entries, so cache pairs on demand.
        self._are_compatible = lru_cache(PAIR_TABLE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word in the model's alphabet."""
        symbols = word[:-1].translate(self._inner) + self._final[word[-1]]
        # Positions are offsets from the end of the word. The longest match at each is reported first.
        longest_match = {}
        for position, token in self._automaton.iter(symbols[::-1]):
            if position not in longest_match:
                longest_match[position] = token
        length = self._length
        next_shorter = self._next_shorter
        compatible = self._are_compatible

        # A prefix has a unique encoding, so a failed position never needs to be retried.
        tokens, failed_positions = [], set()
        position = len(symbols) - 1
        token = longest_match[position]
        while True:
            if token is None:
                failed_positions.add(position)
                token = tokens.pop()
                position += length[token]
            elif (
                next_position := position - length[token]
            ) not in failed_positions and (not tokens or compatible(tokens[-1], token)):
                tokens.append(token)
                if next_position < 0:
                    return tokens
                position = next_position
                token = longest_match[next_position]
                continue
            token = next_shorter[token]

    def _learn(
        self, rank: int, pair: tuple[int, int], token: int, patterns: dict
    ) -> None:
        """Register a merge, adding its token to ``patterns`` only if some word can encode to it."""
        if self._halves[token] is not None:
            raise ValueError("Every token must come from a single merge")
        left, right = pair
        if left in patterns and right in patterns and self._stay_apart(left, right):
            patterns[token] = patterns[left] + patterns[right]
        self._rank[token], self._halves[token], self._pair_rank[pair] = rank, pair, rank

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge applies across their boundary.

        Undoes their merges in reverse rank order, checking for an earlier cross-boundary merge.
        Equal-rank merges apply left to right, so the boundary merge wins a tie with ``right``.
        """
        rank = self._rank
        halves = self._halves
        rank_limit = math.inf
        while self._pair_rank.get((left, right), math.inf) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], halves[left][1]
            elif rank[right] != _UNMERGED:
                rank_limit = rank[right] + 1
                right = halves[right][0]
            else:
                return True
        return False
