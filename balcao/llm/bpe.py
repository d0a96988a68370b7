"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark task.

Each word is represented as one row per token position. A recursive query joins these rows to the
merge table and merges each word's leftmost lowest-rank pair until no mergeable pair remains.
Decoding is an ordered aggregation. No shuffle is needed, and each task caches its encoded words.
"""

from contextlib import closing
from itertools import chain, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from balcao.llm.batches import Batches, to_list_array, lengths_to_offsets, slice_batches
from balcao.llm.corpus import select_texts
from balcao.llm.vocabulary import SPLIT_PATTERN

_ENCODE_BATCH_BYTES = 2 << 20
_DECODE_BATCH_IDS = 1 << 18
# A task clears its word cache once it exceeds this many entries.
_WORD_CACHE_SIZE = 400_000
# Words of at least this many bytes would need too many iterations to merge one pair at a time.
_LONG_WORD_THRESHOLD = 48

# Each row covers the byte range [start, stop) and carries the next token. A merge extends the right
# row of the selected pair leftwards and drops the left row. Rank and position are packed into one
# integer, so its minimum identifies the leftmost lowest-rank pair.
_MERGE_LEFTMOST_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, start + 1 AS stop, token, following, false AS settled FROM symbols
    UNION ALL
    SELECT
        word,
        if(start = pair_middle, pair_start, start),
        stop,
        if(start = pair_middle, merged, token),
        if(stop = pair_start, merged, following),
        merged IS NULL
    FROM state
    LEFT JOIN (
        SELECT
            word,
            min(merged) AS merged,
            (min((merged::BIGINT << 32) + start) & 4294967295)::INTEGER AS pair_start,
            (min((merged::BIGINT << 32) + stop) & 4294967295)::INTEGER AS pair_middle
        FROM state JOIN merges USING (token, following)
        WHERE NOT settled
        GROUP BY word
    ) USING (word)
    WHERE NOT settled AND start IS DISTINCT FROM pair_start
)
SELECT start, token FROM state WHERE settled ORDER BY start
"""

# A token always ranks after the two tokens it was trained from, so all occurrences of a word's
# lowest-rank pair are merged consecutively. This query merges them in a single iteration. In a run
# of overlapping pairs, it merges every other pair, starting from the left.
_MERGE_REPEATS_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, token, false AS settled FROM symbols
    UNION ALL (
        WITH pairs AS (
            SELECT word, start, token, lead(token) OVER along AS following,
                row_number() OVER along AS place
            FROM state WHERE NOT settled
            WINDOW along AS (PARTITION BY word ORDER BY start)
        ), ranked AS (
            FROM pairs LEFT JOIN merges USING (token, following)
        ), lowest AS (
            SELECT word, min(merged) AS merged FROM ranked GROUP BY word
        ), repeats AS (
            SELECT word, place, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run
            FROM ranked JOIN lowest USING (word, merged)
        ), chosen AS (
            SELECT word, place FROM repeats
            QUALIFY (place - min(place) OVER (PARTITION BY word, run)) % 2 = 0
        )
        SELECT word, start, if(chosen.place IS NULL, token, lowest.merged), lowest.merged IS NULL
        FROM ranked
        JOIN lowest USING (word)
        LEFT JOIN chosen USING (word, place)
        ANTI JOIN (SELECT word, place + 1 AS place FROM chosen) USING (word, place)
    )
)
SELECT start, token FROM state WHERE settled ORDER BY start
"""

_DECODE_SQL = """
SELECT sequence, list(spelling ORDER BY position) AS pieces
FROM occurrences JOIN spellings USING (token)
GROUP BY sequence
"""


def _broadcast_bpe_tables(df: DataFrame, ranks: dict[bytes, int]) -> Broadcast:
    """Broadcast the ranks, the merge table and the token-to-bytes lookup table."""
    merge_rules = [
        (ranks[token[:i]], ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    columns = np.array(merge_rules, np.int32).reshape(-1, 3).T
    merges = pa.table(list(columns), names=["token", "following", "merged"])
    vocab = {"token": pa.array(ranks.values(), pa.int32()), "spelling": [*ranks]}
    return df.sparkSession.sparkContext.broadcast((ranks, merges, pa.table(vocab)))


def _build_byte_adjacency(ranks: dict[bytes, int]) -> np.ndarray:
    """Build a 256x256 boolean matrix of the byte pairs that are adjacent in any token."""
    token_bytes = np.frombuffer(b"".join(ranks), np.uint8)
    is_continuation = np.ones(len(token_bytes), bool)
    is_continuation[lengths_to_offsets([*map(len, ranks)])[:-1]] = False
    adjacency = np.zeros((256, 256), bool)
    adjacency[
        np.roll(token_bytes, 1)[is_continuation], token_bytes[is_continuation]
    ] = True
    return adjacency


class _Codec:
    """Per-task BPE codec backed by an in-memory DuckDB database and a cache of encoded words."""

    def __init__(
        self, ranks: dict[bytes, int], merges: pa.Table, vocab: pa.Table
    ) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._inside_a_token = _build_byte_adjacency(ranks)
        self._known: dict[str, bytes] = {}
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        self._database.from_arrow(vocab).create("spellings")

    def close(self) -> None:
        self._database.close()

    def encode(self, split_texts: list[list[str]]) -> pa.ListArray:
        """Encode each list of words as token ids."""
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        self._learn(set(chain.from_iterable(split_texts)).difference(self._known))
        encoded = [
            b"".join(map(self._known.__getitem__, words)) for words in split_texts
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return to_list_array(ids, [len(packed) // ids.itemsize for packed in encoded])

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each id sequence to bytes, or to null if it is null or has an unknown id."""
        tokens = sequences.flatten()
        lengths = pc.list_value_length(sequences)
        seq_ids = np.arange(len(sequences), dtype=np.int32)
        occurrences = {
            "sequence": np.repeat(seq_ids, lengths.fill_null(0).to_numpy()),
            "position": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
        }
        result = self._query(_DECODE_SQL, "occurrences", occurrences)
        pieces = (
            result["pieces"]
            .take(pc.index_in(seq_ids, result["sequence"]))
            .combine_chunks()
        )
        pieces = pieces.fill_null([])
        is_complete = pc.equal(pc.list_value_length(pieces), lengths)
        return pc.if_else(is_complete, pc.binary_join(pieces, b""), None)

    def _learn(self, words: set[str]) -> None:
        short_words, long_words = [], []
        for word in words:
            word_bytes = word.encode()
            if word_bytes in self._ranks:
                self._known[word] = np.int32(self._ranks[word_bytes]).tobytes()
            else:
                (
                    short_words
                    if len(word_bytes) < _LONG_WORD_THRESHOLD
                    else long_words
                ).append(word_bytes)
        for batch, query in (
            (short_words, _MERGE_LEFTMOST_SQL),
            (long_words, _MERGE_REPEATS_SQL),
        ):
            if batch:
                self._known.update(
                    zip(map(bytes.decode, batch), self._merge(batch, query))
                )

    def _merge(self, words: list[bytes], query: str) -> list[bytes]:
        """Apply BPE merges and return the packed token ids of each word.

        Words are split at boundaries that no token spans, and each segment is merged independently.
        """
        word_offsets = lengths_to_offsets([*map(len, words)])
        word_bytes = np.frombuffer(b"".join(words), np.uint8)
        is_segment_start = ~self._inside_a_token[np.roll(word_bytes, 1), word_bytes]
        is_segment_start[word_offsets[:-1]] = True
        tokens = self._byte_ids[word_bytes]
        symbols = {
            "word": is_segment_start.cumsum(dtype=np.int32),
            "start": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
            "following": np.roll(np.where(is_segment_start, -1, tokens), -1),
        }
        merged = self._query(query, "symbols", symbols)
        ids = merged["token"].to_numpy()
        packed_offsets = (
            merged["start"].to_numpy().searchsorted(word_offsets) * ids.itemsize
        )
        packed = ids.tobytes()
        return [packed[start:stop] for start, stop in pairwise(packed_offsets.tolist())]

    def _query(self, sql: str, view_name: str, columns: dict) -> pa.Table:
        self._database.register(view_name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()


def encode(
    docs_df: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document and return its `doc_id` and token `ids`.

    Each match of `pattern` is encoded independently, and special tokens are treated as ordinary
    text. With `round_trip`, the same task also decodes the ids into a binary `decoded` column.

    Null or empty text yields no ids, and long texts and words are not truncated. Returns one row
    per input row, including duplicates and null ids. Other columns are ignored, and empty input
    produces empty output.
    """
    broadcast_tables = _broadcast_bpe_tables(docs_df, ranks)

    def encode_partition(batches: Batches) -> Batches:
        pretokenize = regex.compile(pattern).findall
        with closing(_Codec(*broadcast_tables.value)) as codec:
            for batch in slice_batches(batches, "text", _ENCODE_BATCH_BYTES):
                ids = codec.encode(
                    [pretokenize(text) for text in batch["text"].to_pylist()]
                )
                encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
                yield from _with_decoded(codec, [encoded]) if round_trip else [encoded]

    schema = _encoded_schema(docs_df)
    if round_trip:
        schema.add("decoded", BinaryType())
    return select_texts(docs_df).mapInArrow(encode_partition, schema)


def decode(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode token ids and return `doc_id`, `ids` and a binary `decoded` column.

    `decoded` is null if `ids` is null or contains a null or out-of-vocabulary id.
    """
    broadcast_tables = _broadcast_bpe_tables(encoded_df, ranks)

    def decode_partition(batches: Batches) -> Batches:
        with closing(_Codec(*broadcast_tables.value)) as codec:
            yield from _with_decoded(codec, batches)

    schema = _encoded_schema(encoded_df).add("decoded", BinaryType())
    input_df = encoded_df.select("doc_id", encoded_df["ids"].cast("array<int>"))
    return input_df.mapInArrow(decode_partition, schema)


def _with_decoded(codec: _Codec, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "ids", _DECODE_BATCH_IDS):
        yield batch.append_column("decoded", codec.decode(batch["ids"]))


def _encoded_schema(df: DataFrame) -> StructType:
    return StructType([df.schema["doc_id"]]).add("ids", ArrayType(IntegerType()))
