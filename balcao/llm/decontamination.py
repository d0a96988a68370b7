"""Detect benchmark contamination in training text, allowing for word substitutions.

Text is tokenized into lowercase runs of letters and digits. A spaced seed hashes the words at the
1s of a mask and ignores the rest (Ma, Tromp and Li, "PatternHunter"). Document seeds are joined to
benchmark seeds, and each hit is verified by comparing the surrounding words.

Uses only DataFrame functions. A bounded-size Bloom filter discards nearly all seeds map-side, so
only likely hits are shuffled, regardless of benchmark size.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    isnotnull,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from balcao.llm.corpus import pack_rows, version, text_or_empty
from balcao.operators.joins import BLOOM_FILTER_CELLS, apply_bloom_filter, lookup
from balcao.scratch import materialize


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: `words` consecutive words with at most `substitutions` mismatches.

    Shorter benchmark items must match exactly and in full. Items shorter than every mask are too
    short to be evidence and never match. Masks that could miss an overlap raise a `ValueError`.
    """

    words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.words - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.words), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap whose words {mismatches} differ"
                )

    @property
    def slack(self) -> int:
        """Maximum offset of a seed from the start of its overlap, in words."""
        return self.words - min(map(len, self.masks))


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _word_hashes() -> Column:
    words = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word)).alias("words")


def _word_at(offset: int) -> Column:
    return get("words", col("position") + offset)


def _with_seeds(df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode `words` into one `seed` row for each `position` and each mask that fits there."""
    seeds = [
        when(
            col("position") + len(mask) <= size("words"),
            xxhash64(lit(mask_index), *map(_word_at, _mask_offsets(mask))),
        )
        for mask_index, mask in enumerate(config.masks)
    ]
    # A plain posexplode would make Spark tokenize each text again just to check that it has words.
    positions_df = df.select("*", posexplode_outer("words").alias("position", "word"))
    return positions_df.withColumn("seed", explode(array(*seeds))).filter(
        isnotnull("seed")
    )


def _seed_context(config: OverlapConfig) -> Column:
    """Return the words of all overlaps that could contain the seed, null-padded beyond the text."""
    return array(*map(_word_at, range(-config.slack, config.words)))


def _verified_starts(config: OverlapConfig) -> Column:
    """Return the document start positions of the verified overlaps around a seed hit."""
    max_mismatches = when(
        col("length") == config.words, config.substitutions
    ).otherwise(0)

    def is_match(shift: Column) -> Column:
        doc_words, item_words = (
            F.slice(name, shift + 1, col("length")) for name in ("ours", "theirs")
        )
        mismatches = zip_with(doc_words, item_words, lambda a, b: (a != b).cast("int"))
        return aggregate(mismatches, lit(0), lambda acc, x: acc + x) <= max_mismatches

    shifts = F.filter(sequence(lit(0), lit(config.slack)), is_match)
    return transform(shifts, lambda shift: col("position") - config.slack + shift)


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    filter_cells: int = BLOOM_FILTER_CELLS,
) -> DataFrame:
    """Return each overlap's document `version`, `item_id`, and `start` and `length` in words.

    `benchmark_df` has `item_id` and `text`. Items with identical word sequences are deduplicated,
    keeping the lowest id. Texts without words never match.
    """
    items_df = benchmark_df.groupBy(_word_hashes()).agg(
        F.min("item_id").alias("item_id")
    )
    item_seeds_df = materialize(
        _with_seeds(items_df, config).select(
            "seed",
            "item_id",
            least(size("words"), lit(config.words)).alias("length"),
            _seed_context(config).alias("theirs"),
        )
    )
    doc_seeds_df = _with_seeds(docs_df.select(version(), _word_hashes()), config)
    candidates_df = materialize(
        apply_bloom_filter(doc_seeds_df, item_seeds_df, "seed", filter_cells).select(
            "seed", "version", "position", _seed_context(config).alias("ours")
        )
    )
    hits_df = lookup(
        candidates_df, item_seeds_df, "seed", "inner", spread_by=["version"]
    )
    start = explode(_verified_starts(config)).alias("start")
    return hits_df.select("version", "item_id", start, "length").distinct()


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each document's `doc_id`, a `contaminated` flag and a summary of its overlaps.

    `overlap_words` counts the words covered by any overlap. `items` is a sorted, comma-separated
    list of matching benchmark ids. Items with a null id count as contamination but are not listed.

    Null or empty text is never flagged, and an empty benchmark flags nothing. Long text is searched
    in full. Returns one row per input row, including duplicates and null ids. Other columns are
    ignored, and empty input produces empty output.
    """
    word_position = explode(sequence("start", col("start") + col("length") - 1))
    overlap_summary_df = (
        find_overlaps(docs_df, benchmark_df, config)
        .withColumn("word", word_position)
        .groupBy("version")
        .agg(
            size(collect_set("word")).cast("long").alias("overlap_words"),
            sort_array(collect_set("item_id")).cast("array<string>").alias("items"),
        )
    )
    return (
        docs_df.select(version())
        .join(overlap_summary_df, "version", "left")
        .select(
            "version.doc_id",
            isnotnull("overlap_words").alias("contaminated"),
            coalesce("overlap_words", lit(0)).alias("overlap_words"),
            concat_ws(",", "items").alias("items"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns.

    Filtering depends only on the text, so null texts, empty texts and clean duplicates are kept.
    """
    contaminated_df = materialize(
        find_overlaps(docs_df, benchmark_df, config).select("version").distinct()
    )
    return (
        pack_rows(docs_df).join(contaminated_df, "version", "left_anti").select("row.*")
    )
