"""Fuzzy matching of strings at edit distance one, without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    least,
    left,
    lit,
    right,
    sequence,
    sqrt,
    xxhash64,
)

from balcao.operators.joins import lookup


def _build_blocking_keys(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Split each string's wildcard positions into blocks and hash the text around each block.

    `_length` is the pattern length: the string length if the wildcard consumes a character,
    otherwise one more.
    """
    length, start = col("_length"), col("_start")
    block_size = ceil(sqrt(length)).cast("int")
    blocking_key = xxhash64(
        group_col, length, left(text_col, start), right(text_col, length - col("_end"))
    )
    return (
        df.withColumn(
            "_length", explode(array(F.length(text_col), F.length(text_col) + 1))
        )
        .filter(length > 0)
        .withColumn("_start", explode(sequence(lit(0), length - 1, block_size)))
        .withColumn("_end", least(start + block_size, length))
        .withColumn("_block", blocking_key)
    )


def find_one_edit_edges(
    df: DataFrame, node_col: str, group_col: str, text_col: str
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all strings in a group that differ by one code point.

    Two strings are one insertion, deletion or substitution apart if and only if both match some
    pattern `head ? tail`, where the wildcard matches zero or one character. All strings matching a
    pattern, at most one per character, are within one edit of each other. Linking each to only the
    smallest node ID therefore yields the same connected components as linking every pair.

    A string matches about two patterns per character. To prune most of them, wildcard positions
    are grouped into blocks of size sqrt(length), and a block is expanded only if another string
    shares its blocking key. The patterns themselves are compared as strings, not hashes.

    Args:
        df: One row per distinct group and string.
        node_col: The column that identifies a row.
        group_col: Only strings with the same value in this column can be linked.
        text_col: The column to compare.
    """
    blocks = _build_blocking_keys(
        df.select(node_col, group_col, text_col), group_col, text_col
    )
    shared_blocks = (
        blocks.groupBy("_block").count().filter("count > 1").select("_block")
    )
    patterns = (
        lookup(blocks, shared_blocks, "_block", "left_semi", spread_by=[node_col])
        .withColumn("_hole", explode(sequence("_start", col("_end") - 1)))
        .select(
            node_col,
            group_col,
            left(text_col, "_hole").alias("_head"),
            right(text_col, col("_length") - col("_hole") - 1).alias("_tail"),
        )
    )
    min_node = F.min(node_col).over(Window.partitionBy(group_col, "_head", "_tail"))
    return (
        patterns.select(min_node.alias("a"), col(node_col).alias("b"))
        .filter("a <> b")
        .distinct()
    )
