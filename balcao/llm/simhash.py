"""Near-duplicate detection using SimHash (Charikar, 2002) and vantage-point trees."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, row_number, struct, to_json

from balcao.llm.batches import apply_text_udf
from balcao.llm.corpus import pack_rows, version, text_or_empty
from balcao.llm.vantage import IndexSizes, find_spanning_edges
from balcao.operators.components import connected_components
from balcao.operators.joins import lookup
from balcao.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint from the bits set in over half of the shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. Every occurrence of a shingle counts. Text
    shorter than `shingle_words` forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def _assign_duplicate_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int, sizes: IndexSizes
) -> DataFrame:
    """Return each row's `version`, `fingerprint` and its group's canonical version (`first`)."""
    fingerprint = apply_text_udf(
        partial(simhash, shingle_words=shingle_words), "long", text_or_empty()
    )
    hashed_df = materialize(docs_df.select(version(), fingerprint.alias("fingerprint")))

    # Deduplicate fingerprints before the similarity search. Null ids sort last.
    sort_key = struct(isnull("version.doc_id").alias("unnamed"), "version")
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("order"))
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance, sizes)
    )
    members_df = materialize(
        distinct_df.join(components_df.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives_df = materialize(
        members_df.groupBy("component").agg(F.min("order").alias("leader"))
    )
    assigned_df = lookup(
        members_df.drop("order"),
        representatives_df,
        "component",
        spread_by=["fingerprint"],
    )
    canonical_df = distinct_df.join(assigned_df, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "order")["version"].alias("first")
    )
    return lookup(hashed_df, canonical_df, "fingerprint", spread_by=["version"])


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    sizes: IndexSizes = IndexSizes(),
) -> DataFrame:
    """Return each document's `doc_id`, signed 64-bit `fingerprint` and `component_id`.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`. The
    component id is the smallest id in the connected component, and is null only if all its ids are
    null. Null texts and texts with no words share fingerprint 0, so they form one group.

    Long texts are not truncated, and tied fingerprint bits are 0. Returns one row per input row,
    including duplicates. Other columns are ignored, and empty input produces an empty result.
    """
    return _assign_duplicate_groups(docs_df, shingle_words, max_distance, sizes).select(
        "version.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last. Ties between rows with the same id and text are broken by the remaining
    columns, keeping the row whose JSON encoding sorts first.
    """
    groups_df = _assign_duplicate_groups(
        docs_df, shingle_words, max_distance, IndexSizes()
    )
    canonical_df = groups_df.filter(col("version") == col("first")).select("version")
    dedup_window = Window.partitionBy("version").orderBy(
        to_json(col("row").dropFields("text"))
    )
    return (
        pack_rows(docs_df)
        .join(canonical_df, "version", "left_semi")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
        .select("row.*")
    )
