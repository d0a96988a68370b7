"""Vectorized word tokenization and dictionary encoding for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from balcao.llm.batches import lengths_to_offsets

# Larger batches contain more repeated words, which amortizes the work done per distinct word.
TEXT_BYTES_PER_BATCH = 4 << 20


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and per-text offsets. An empty string terminates each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts)).cast(pa.string())
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, "", " ")
    )
    word_lists = pc.ascii_split_whitespace(terminated)
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).to_numpy()
    )


class Words(NamedTuple):
    """Dictionary-encoded words. Text `n` is `distinct[numbers[bounds[n]:bounds[n + 1]]]`."""

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase A-Z, split on ASCII whitespace and encode. An empty string ends each text."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each text's words, given one value per distinct word."""
        return np.add.reduceat(values.take(self.numbers), self.bounds[:-1])
