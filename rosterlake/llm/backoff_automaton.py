"""An n-gram model as a weighted automaton with failure arcs, built for the texts of one task.

Each state represents a context. It has an arc for each word that followed it in training, and one
failure arc to the context without its first word (Allauzen, Mohri and Roark, "Generalized
algorithms for constructing statistical language models", 2003).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlake.llm.arrays import hash_strings, split_words

_ROOT = 0
# The boundary token ends a text and is the context for the first word of the next text.
# Words are never empty, so the empty string cannot collide with one.
_BOUNDARY, _BOUNDARY_TEXT = 0, ""
_LANE_TOKENS = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting counts to probabilities that sum to one in every state.

    The root uses additive smoothing: ``added_count`` is added for each known word and the unknown
    word. A context seen ``c`` times is interpolated with its backoff context using a pseudocount of
    ``prior * c ** growth``. This is Witten-Bell smoothing with the number of distinct successors
    estimated by Heaps' law, so no task has to collect all successors of a frequent word.
    """

    added_count: float = 0.1
    prior: float = 4.0
    growth: float = 0.8


class NGramTrie:
    """A trie of all n-grams in the texts up to a given order. Node 0 is the empty n-gram."""

    def __init__(self, texts: pa.Array, order: int):
        words, word_offsets = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        vocabulary = pa.concat_arrays(
            [pa.array([_BOUNDARY_TEXT], words.type), encoded.dictionary]
        )
        self.width = len(vocabulary)
        self.tokens = np.insert(
            encoded.indices.to_numpy() + 1, word_offsets[1:], _BOUNDARY
        )
        self.text_offsets = word_offsets + np.arange(len(word_offsets))

        # Per node: its parent and last word packed into one ascending key, and its suffix node.
        self.edges = np.arange(-1, self.width)
        self.suffixes = np.zeros(self.width + 1, np.int32)
        self._hashes = np.insert(hash_strings(vocabulary), _ROOT, 0)
        # Per order: its node range, and the node ending at each token (the root if there is none).
        self.levels = [slice(1, self.width + 1)]
        self._occurrences = [self.tokens + 1]
        for _ in range(order - 1):
            self._grow()

    def keys(self) -> np.ndarray:
        """Return a hash per non-root node, stable across tries. Only unigram hashes are odd."""
        keys = self._hashes & ~np.uint64(1)
        keys[self.levels[0]] |= np.uint64(1)
        return keys[1:]

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each non-root node in the texts selected by ``text_mask``."""
        token_mask = np.repeat(text_mask, np.diff(self.text_offsets))
        nodes = np.concatenate(
            [end_nodes[token_mask] for end_nodes in self._occurrences]
        )
        return np.bincount(nodes, minlength=len(self.edges))[1:]

    def _grow(self) -> None:
        prev_nodes = self._occurrences[-1]
        contexts = np.roll(prev_nodes, 1).astype(np.int64)
        if len(self.levels) > 1:
            contexts[self.text_offsets[:-1]] = _ROOT
        idx = np.flatnonzero(contexts)
        edges, inverse = np.unique(
            contexts[idx] * self.width + self.tokens[idx], return_inverse=True
        )

        first_node = len(self.edges)
        end_nodes = np.zeros_like(prev_nodes)
        suffixes = np.empty(len(edges), np.int32)
        end_nodes[idx], suffixes[inverse] = first_node + inverse, prev_nodes[idx]
        parents, words = np.divmod(edges, self.width)
        mixed = self._hashes[parents] * _HASH_MULTIPLIER + self._hashes[words + 1]
        self._hashes = np.concatenate(
            [self._hashes, (mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER]
        )
        self.edges = np.concatenate([self.edges, edges])
        self.suffixes = np.concatenate([self.suffixes, suffixes])
        self.levels.append(slice(first_node, len(self.edges)))
        self._occurrences.append(end_nodes)


class BackoffAutomaton:
    """The subset of the corpus automaton that is reachable from the texts of a trie.

    ``counts`` holds the corpus-wide count of each trie node. ``tokens`` and ``types`` are the total
    and distinct token counts of the corpus. Weights are log10 probabilities.
    """

    def __init__(
        self,
        trie: NGramTrie,
        counts: np.ndarray,
        tokens: int,
        types: int,
        smoothing: Smoothing,
    ):
        self._trie = trie
        counts = np.insert(counts.astype(float), _ROOT, tokens)
        prior = smoothing.prior * np.maximum(counts, 1) ** smoothing.growth
        added_count = smoothing.added_count
        probability = (counts + added_count) / (tokens + added_count * (types + 1))
        for level in trie.levels[1:]:
            context = trie.edges[level] // trie.width
            pseudocounts = prior[context] * probability[trie.suffixes[level]]
            probability[level] = (counts[level] + pseudocounts) / (
                counts[context] + prior[context]
            )

        # Highest-order n-grams are not contexts, and the context resets at text boundaries.
        targets = np.arange(len(counts), dtype=np.int32)
        targets[trie.levels[-1]] = trie.suffixes[trie.levels[-1]]
        targets[trie.edges % trie.width == _BOUNDARY] = targets[_BOUNDARY + 1]

        is_arc = counts > 0
        is_arc[_ROOT], is_arc[trie.levels[0]] = False, True
        self._arcs = trie.edges[is_arc]
        self._arc_weights = np.log10(probability[is_arc])
        self._arc_targets = targets[is_arc]
        self._failure_weights = np.log10(prior / (counts + prior))

    def root_weights(self) -> np.ndarray:
        """Return the unigram weight of each token."""
        return self._arc_weights[self._trie.tokens]

    def traverse(self) -> np.ndarray:
        """Compute each token's weight, including failure arcs, in one left-to-right pass.

        Tokens are split into vectorised lanes that advance in lockstep. A state depends only on the
        last few tokens, so each lane is initialised by replaying its preceding tokens from the root.
        """
        tokens = self._trie.tokens
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(starts), _ROOT)
        weights = np.empty((len(starts), _LANE_TOKENS))
        for column in range(1 - len(self._trie.levels), _LANE_TOKENS):
            states, weight = self._step(
                states, tokens.take(starts + column, mode="wrap")
            )
            if column >= 0:
                weights[:, column] = weight
        return weights.ravel()[: len(tokens)]

    def _step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each lane by one word, following failure arcs until a matching arc is found."""
        weights = np.zeros(len(states))
        next_states = np.empty_like(states)
        lanes = np.arange(len(states))
        while len(lanes):
            arc_keys = states * self._trie.width + words[lanes]
            arcs = np.minimum(
                np.searchsorted(self._arcs, arc_keys), len(self._arcs) - 1
            )
            found = self._arcs[arcs] == arc_keys
            failure_weights = self._failure_weights[states]
            weights[lanes] += np.where(found, self._arc_weights[arcs], failure_weights)
            next_states[lanes] = self._arc_targets[arcs]
            lanes = lanes[~found]
            states = self._trie.suffixes[states[~found]].astype(np.int64)
        return next_states, weights
