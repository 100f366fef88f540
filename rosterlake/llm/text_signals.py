"""Feature extraction for the quality classifier: ratio signals and hashed features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlake.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    offsets_to_run_ids,
    split_words,
)

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be this by at are from
    der die und den von zu das mit sich des auf für ist im nicht dem ein eine
    de la le et les en un du une que est pour qui dans au sur par pas
    el y los se del las por con no una para su es al
""".split()

# Fractions of a text's words that belong to a word category or repeat earlier content.
RATIO_SIGNALS = (
    "plain",
    "letterless",
    "decorated",
    "shouted",
    "function",
    "sentence_end",
    "commonest",
    "echo",
    "repeated_word",
    "repeated_phrase",
    "repeated_line",
)
SIGNALS = ("words", *RATIO_SIGNALS)

_WORD_PATTERNS = {
    "plain": r"""^[("'«“¿¡]?\pL[\pL\pM'’-]*[)"'»”]?[.,;:!?]?["»”]?$""",
    "letterless": r"^\PL+$",
    "decorated": r"[^\pL\pM\pN\s.,\"')(]{2}$|^[^\pL\pM\pN]+$",
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "sentence_end": r"""[\pL\pM\pN)][.!?。]["»”]?$""",
}
_PHRASE_WORDS = 4
_RATIO_BINS = 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextBatch:
    """Texts as dictionary-encoded words, so string operations run once per distinct word."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        self._text_of = offsets_to_run_ids(offsets)
        self._sizes = np.diff(offsets)
        vocab_size = max(1, len(self._vocabulary))
        keys = self._text_of * vocab_size + self._words
        unique_keys, self._entry_count = np.unique(keys, return_counts=True)
        self._entry_text, self._entry_word = np.divmod(unique_keys, vocab_size)

    def signals(self) -> dict[str, np.ndarray]:
        """Compute :data:`SIGNALS` for each text. All signals are 0 for a text without words."""
        category_masks = {
            name: pc.match_substring_regex(self._vocabulary, pattern)
            for name, pattern in _WORD_PATTERNS.items()
        }
        category_masks["function"] = pc.is_in(self._stems(), pa.array(FUNCTION_WORDS))
        counts = {
            name: self._per_text(np.asarray(mask)[self._entry_word] * self._entry_count)
            for name, mask in category_masks.items()
        }
        counts["commonest"] = np.zeros(len(self._sizes), np.int64)
        np.maximum.at(counts["commonest"], self._entry_text, self._entry_count - 1)
        counts["echo"] = self._echoes()
        counts["repeated_word"] = self._per_text(self._entry_count - 1)
        counts["repeated_phrase"] = self._repeated_phrases()
        counts["repeated_line"] = self._words_in_repeated_lines()
        ratios = {
            name: counts[name] / np.maximum(self._sizes, 1) for name in RATIO_SIGNALS
        }
        return {"words": self._sizes.astype(float), **ratios}

    def features(self, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse feature matrix in COO format: text indices, hashed columns and values.

        Word features are relative term frequencies. Each ratio signal has one feature per bin of
        width 0.1, which ramps from 0 to 1 across the bin so a linear scorer can learn thresholds.
        """
        rows = [self._entry_text]
        values = [self._entry_count / self._sizes[self._entry_text]]
        hashes = [hash_strings(self._vocabulary)[self._entry_word]]
        signals = self.signals()
        for name in RATIO_SIGNALS:
            ramps = np.clip(
                signals[name][:, None] * _RATIO_BINS - np.arange(_RATIO_BINS), 0, 1
            )
            text_ids, bin_ids = np.nonzero(ramps)
            feature_names = pa.array(
                [f"{name} {bin_id}" for bin_id in range(_RATIO_BINS)]
            )
            rows.append(text_ids)
            values.append(ramps[text_ids, bin_ids])
            hashes.append(hash_strings(feature_names)[bin_ids])
        columns = (np.concatenate(hashes) % np.uint64(dimensions)).astype(np.int32)
        return np.concatenate(rows), columns, np.concatenate(values).astype(np.float32)

    def _stems(self) -> pa.Array:
        return pc.ascii_rtrim(pc.ascii_lower(self._vocabulary), ".,;:")

    def _per_text(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._entry_text, entry_values, len(self._sizes))

    def _echoes(self) -> np.ndarray:
        is_consecutive_repeat = (np.diff(self._words) == 0) & (
            np.diff(self._text_of) == 0
        )
        return np.bincount(
            self._text_of[1:][is_consecutive_repeat], minlength=len(self._sizes)
        )

    def _repeated_phrases(self) -> np.ndarray:
        """Count repeated n-grams per text, sorting by text index and hash so they are adjacent."""
        num_ngrams = max(0, len(self._words) - _PHRASE_WORDS + 1)
        word_ids = self._words.astype(np.uint64)
        hashes = np.zeros(num_ngrams, np.uint64)
        for shift in range(_PHRASE_WORDS):
            hashes = (hashes + word_ids[shift : shift + num_ngrams]) * _HASH_MULTIPLIER
        text_ids = self._text_of[:num_ngrams]
        text_bits = np.uint64(len(self._sizes).bit_length())
        keys = (
            text_ids.astype(np.uint64) << (np.uint64(64) - text_bits)
            | hashes >> text_bits
        )
        is_same_text = text_ids == self._text_of[_PHRASE_WORDS - 1 :]
        is_repeat = np.diff(np.sort(keys[is_same_text])) == 0
        return np.bincount(
            text_ids[is_same_text][1:][is_repeat], minlength=len(self._sizes)
        )

    def _words_in_repeated_lines(self) -> np.ndarray:
        lines = pc.split_pattern(self._texts, "\n")
        encoded = pc.ascii_trim(lines.values, string.whitespace).dictionary_encode()
        num_distinct_lines = len(encoded.dictionary)
        keys = (
            offsets_to_run_ids(lines.offsets.to_numpy()) * num_distinct_lines
            + encoded.indices.to_numpy()
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        text_ids, line_ids = np.divmod(unique_keys[counts > 1], num_distinct_lines)
        _, offsets = split_words(encoded.dictionary.take(line_ids))
        return np.bincount(
            text_ids, np.diff(offsets) * (counts[counts > 1] - 1), len(self._sizes)
        )


def signal_structs(texts: pa.Array) -> pa.Array:
    """Return each text's :data:`SIGNALS` as a struct of doubles."""
    return pa.StructArray.from_arrays(
        list(TextBatch(texts).signals().values()), SIGNALS
    )


def feature_lists(texts: pa.Array, dimensions: int) -> pa.Array:
    """Return each text's sparse features as a struct of two lists, ``columns`` and ``values``."""
    text_ids, columns, values = TextBatch(texts).features(dimensions)
    order = np.argsort(text_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, array[order]) for array in (columns, values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])
