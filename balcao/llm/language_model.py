"""Train a causal self-attention language model on a corpus and use it to score texts.

Texts are tokenized into subword ids once. A subword's probability is its class probability, which
the network predicts from the preceding subwords, times its relative corpus frequency within that
class (Goodman, "Classes for fast maximum entropy training"). Probabilities therefore sum to one
over the whole vocabulary.

Training runs for one epoch, split into a few phases. In each phase, every task trains the current
weights on its own partition, and Spark averages the results. A task depends only on its input and
those weights, so failed tasks can safely be retried.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from balcao.llm.attention import Adam, Network, NetworkShape, iter_window_batches
from balcao.llm.batches import (
    Batches,
    batches_of_size,
    slice_batches_evenly,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from balcao.llm.corpus import version, text_or_empty
from balcao.llm.words import TEXT_BYTES_PER_BATCH, Words

_ID_DTYPE = np.dtype("<u2")
# Matches a word with its leading space. BPE merging is quadratic, so very long words are chunked.
_WORD_PATTERN = ".[^ ]{0,100}"
_ID_BYTES_PER_BATCH = 1 << 20
_WINDOWS_PER_BATCH = 192


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Attributes:
        width: Embedding dimension.
        window: Context window size, in subwords.
        stride: Sliding window step for scoring. The rest of the window is context only.
        classes: Approximate number of subword classes.
        embedded: Number of frequent subwords with their own embedding. Others share one per class.
        rate: Learning rate.
        phases: Cumulative fraction of texts processed after each phase. Small initial phases give
            all tasks a common starting point, which weight averaging requires.
        seed: Random seed for weight initialization.
    """

    width: int = 16
    window: int = 16
    stride: int = 12
    classes: int = 48
    embedded: int = 1024
    rate: float = 0.01
    phases: tuple[float, ...] = (0.02, 0.15, 1.0)
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with each subword's embedding index, class and in-class log probability."""

    shape: NetworkShape
    stride: int
    weights: np.ndarray
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    def log_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each subword in the concatenated sequences."""
        network = Network(self.shape, self.weights)
        window = self.shape.window
        overlap = self.shape.window - self.stride
        inputs, targets = self._examples(ids)
        class_log_probs = np.empty(len(ids), self.weights.dtype)
        for positions, mask in iter_window_batches(
            lengths, window, self.stride, _WINDOWS_PER_BATCH
        ):
            target_positions = positions[:, overlap:].copy()
            mask = mask[:, overlap:].copy()
            batch = inputs.take(positions), targets.take(target_positions), mask
            class_log_probs[target_positions[mask]] = network.log_probabilities(*batch)

        # The overlap is context only, except in a sequence's first window, where it must be scored.
        prefix_lengths = np.minimum(lengths, overlap)
        prefix_positions = concat_ranges(
            lengths_to_offsets(lengths)[:-1], prefix_lengths
        )
        for indices, mask in iter_window_batches(
            prefix_lengths[prefix_lengths > 0], window, window, _WINDOWS_PER_BATCH
        ):
            target_positions = prefix_positions.take(indices)
            batch = inputs.take(target_positions), targets.take(target_positions), mask
            class_log_probs[target_positions[mask]] = network.log_probabilities(*batch)
        return class_log_probs + self.log_share.take(ids)

    def batches(
        self, ids: np.ndarray, lengths: np.ndarray, stride: int
    ) -> Iterator[tuple]:
        """Yield batches of input windows, target classes and loss masks."""
        inputs, targets = self._examples(ids)
        for positions, mask in iter_window_batches(
            lengths, self.shape.window, stride, _WINDOWS_PER_BATCH
        ):
            yield inputs.take(positions), targets.take(positions), mask

    def _examples(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input embedding index and target class at each position.

        Every sequence ends with EOS, so shifting right by one also makes EOS its start token.
        """
        return np.roll(self.input_of.take(ids), 1), self.class_of.take(ids)


def get_eos_id(ranks: dict[bytes, int]) -> int:
    """Return the end-of-sequence (EOS) id, which is one past the highest vocabulary id."""
    return max(ranks.values()) + 1


def to_subwords(docs_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokenize documents into `doc_id`, `version` and `subwords` (16-bit ids ending with EOS).

    A to Z are lowercased, text is split on ASCII whitespace, and each word is encoded with one
    leading space. Null text is treated as empty. Other columns are ignored, and empty input
    produces empty output.
    """
    eos_id = get_eos_id(ranks)
    if eos_id > np.iinfo(_ID_DTYPE).max:
        raise ValueError("the vocabulary must have fewer than 65,536 ids")
    broadcast_ranks = docs_df.sparkSession.sparkContext.broadcast(ranks)
    is_word_start = _build_word_start_mask(ranks)

    def encode_partition(batches: Batches) -> Batches:
        encoder = tiktoken.Encoding(
            "words",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        for batch in slice_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            subwords = _encode(Words.of(batch["text"]), encoder, is_word_start, eos_id)
            yield batch.drop_columns("text").append_column("subwords", subwords)

    input_df = docs_df.select("doc_id", version(), text_or_empty().alias("text"))
    schema = input_df.schema[:2].add("subwords", "binary")
    return input_df.mapInArrow(encode_partition, schema)


def _encode(
    words: Words, encoder: tiktoken.Encoding, is_word_start: np.ndarray, eos_id: int
) -> pa.Array:
    """Return the packed ids of each text, encoding all distinct words once in a single call."""
    joined_words = pc.binary_join(
        to_list_array(words.distinct, [len(words.distinct)]), " "
    )
    tokens = encoder.encode_to_numpy(
        f" {joined_words[0]}", disallowed_special=()
    ).astype(_ID_DTYPE)
    starts = np.flatnonzero(is_word_start.take(tokens))
    lengths = np.diff(starts, append=len(tokens))
    # The empty word that terminates each text was encoded as a single space. Replace it with EOS.
    tokens[starts[words.numbers[-1]]] = eos_id
    ids = tokens.take(
        concat_ranges(starts.take(words.numbers), lengths.take(words.numbers))
    )
    offsets = (lengths_to_offsets(words.totals(lengths)) * _ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_word_start_mask(ranks: dict[bytes, int]) -> np.ndarray:
    is_word_start = np.zeros(get_eos_id(ranks) + 1, bool)
    is_word_start[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = (
        True
    )
    return is_word_start


def _unpack_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's concatenated ids and the sequence length of each row."""
    ids = np.frombuffer(b"".join(batch["subwords"].to_pylist()), _ID_DTYPE)
    return ids, pc.binary_length(batch["subwords"]).to_numpy() // _ID_DTYPE.itemsize


def _sum_vectors(partials_df: DataFrame, size: int) -> np.ndarray:
    """Sum per-task sparse vectors, given as (`place`, `value`) rows, into a dense vector."""
    with batches_of_size(partials_df.sparkSession, _ID_BYTES_PER_BATCH):
        sums = partials_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size)


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"place": indices, "value": vector[indices].astype(np.float64)}
    )


def count_subwords(encoded_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each subword id."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "subwords", _ID_BYTES_PER_BATCH):
            counts += np.bincount(_unpack_sequences(batch)[0], minlength=vocab_size)
        yield _to_sparse_batch(counts)

    partials_df = encoded_df.select("subwords").mapInArrow(
        count_partition, "place long, value double"
    )
    return _sum_vectors(partials_df, vocab_size)


def init_model(
    counts: np.ndarray, is_word_start: np.ndarray, config: TrainingConfig
) -> LanguageModel:
    """Initialize a model from unigram subword counts.

    Classes have roughly equal probability mass, so the most frequent subwords get their own class.
    Word-initial subwords never share a class with continuation subwords.
    """
    probs = counts + 0.1
    probs /= probs.sum()
    order = np.lexsort((-probs, is_word_start))
    bins = np.empty(len(probs), np.intp)
    bins[order] = (probs[order].cumsum() - probs[order] / 2) * config.classes
    class_ids = np.unique(2 * bins + is_word_start, return_inverse=True)[1]
    class_probs = np.bincount(class_ids, probs)

    top_ids = np.argsort(-probs, kind="stable")[: config.embedded]
    embedding_ids = len(top_ids) + class_ids
    embedding_ids[top_ids] = np.arange(len(top_ids))

    shape = NetworkShape(
        len(top_ids) + len(class_probs), len(class_probs), config.width, config.window
    )
    weights = shape.random_weights(config.seed)
    shape.views(weights)["bias"][:, 0] = np.log(class_probs)
    in_class_log_probs = np.log(probs / class_probs[class_ids])
    return LanguageModel(
        shape, config.stride, weights, embedding_ids, class_ids, in_class_log_probs
    )


def _train_and_average(
    model: LanguageModel, encoded_df: DataFrame, learning_rate: float
) -> LanguageModel:
    """Train a model copy on each partition and average the results, weighted by token count."""

    def train_partition(batches: Batches) -> Batches:
        network = Network(model.shape, model.weights.copy())
        num_tokens = 0
        optimiser = Adam(network.weights, learning_rate)
        for batch in slice_batches_evenly(batches, "subwords", _ID_BYTES_PER_BATCH):
            ids, lengths = _unpack_sequences(batch)
            for examples in model.batches(ids, lengths, model.shape.window):
                optimiser.step(network.gradient(*examples))
            num_tokens += len(ids)
        yield _to_sparse_batch(
            np.append(network.weights.astype(np.float64), 1) * num_tokens
        )

    partials_df = encoded_df.select("subwords").mapInArrow(
        train_partition, "place long, value double"
    )
    sums = _sum_vectors(partials_df, len(model.weights) + 1)
    return (
        replace(model, weights=(sums[:-1] / sums[-1]).astype(np.float32))
        if sums[-1]
        else model
    )


def train(
    encoded_df: DataFrame,
    ranks: dict[bytes, int],
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model for one epoch on the output of `to_subwords`.

    The input is scanned once per phase and once for counting, so it should be persisted. Weights
    vary slightly with partitioning. Empty input gives a roughly uniform subword distribution.
    """
    is_word_start = _build_word_start_mask(ranks)
    model = init_model(
        count_subwords(encoded_df, len(is_word_start)), is_word_start, config
    )
    normalized_hash = pmod(xxhash64("doc_id"), lit(1000)) / 1000
    for start, stop in pairwise([0, *config.phases]):
        model = _train_and_average(
            model,
            encoded_df.filter((normalized_hash >= start) & (normalized_hash < stop)),
            config.rate,
        )
    return model


def score(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the output of `to_subwords`, replacing `subwords` with `n_subwords` and `score`.

    `score` is the log10 probability of the text. Each subword is scored once, including EOS, which
    is the only token in a null or empty text. Long texts just use more windows. Every row is
    scored, including duplicates and null ids.
    """

    def score_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "subwords", _ID_BYTES_PER_BATCH):
            ids, lengths = _unpack_sequences(batch)
            log_probs = np.add.reduceat(
                model.log_probabilities(ids, lengths), lengths_to_offsets(lengths)[:-1]
            )
            scored = batch.drop_columns("subwords")
            scored = scored.append_column("n_subwords", pa.array(lengths, pa.int64()))
            yield scored.append_column("score", pa.array(log_probs / math.log(10)))

    input_df = encoded_df.select("doc_id", "version", "subwords")
    schema = input_df.schema[:2].add("n_subwords", "long").add("score", "double")
    return input_df.mapInArrow(score_partition, schema)
