"""String expressions for name normalization, tokenization, aggregation and join keys."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    trim,
)

from balcao.functions.columns import ColumnOrName, column

# Unicode word characters, for use inside a regex character class.
WORD_CHARACTERS = r"\p{L}\p{Nd}_"


def _honorific_pattern(honorifics: Iterable[str]) -> str:
    return rf"^\s*(?:{'|'.join(map(re.escape, honorifics))})\.\s*"


def has_honorific(name: ColumnOrName, honorifics: Iterable[str]) -> Column:
    """Check whether the name starts with an honorific that `strip_honorific` would remove."""
    return column(name).rlike(_honorific_pattern(honorifics))


def strip_honorific(name: ColumnOrName, honorifics: Iterable[str]) -> Column:
    """Remove one leading honorific. Matching is case-sensitive and requires the trailing dot."""
    return regexp_replace(name, _honorific_pattern(honorifics), "")


def title_case_name(name: ColumnOrName, particles: Iterable[str]) -> Column:
    """Trim and title-case a name, except for particles surrounded by spaces."""
    title_cased = initcap(trim(name))
    for particle in particles:
        pattern = f"(?<= ){re.escape(particle.capitalize())}(?= )"
        title_cased = regexp_replace(title_cased, pattern, particle)
    return title_cased


def words(text: ColumnOrName) -> Column:
    """Tokenize text into an array of lowercase words, preserving their order."""
    return regexp_extract_all(lower(text), lit(f"[{WORD_CHARACTERS}]+"), 0)


def concat_distinct(value: ColumnOrName) -> Column:
    """Aggregate distinct non-null values into a comma-separated string, sorted by code point.

    Intended for low-cardinality columns, such as categories or competitors.
    """
    return array_join(sort_array(collect_set(value)), ", ")


def null_safe_key(text: ColumnOrName) -> Column:
    """Build a non-null join key that keeps null distinct from every string value."""
    return coalesce(concat(lit("="), text), lit(""))
