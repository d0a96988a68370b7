"""Detect and redact secrets and related credential components.

Strong matches, such as a long value assigned to `password`, are reported on their own. Weak
matches, such as a user name, short password or host, are harmless in isolation. They are reported
only if an interval join finds a complementary match nearby in the same paragraph or config section.

Uses only DataFrame functions. Text is scanned map-side, and only match positions are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from balcao.llm.corpus import pack_rows, version, text_or_empty
from balcao.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule that matches the `value` regex immediately after the `lead` regex.

    The reported span covers only the value. Neither regex may contain capturing groups. Values
    under `shortest` characters are dropped after matching, so they still hide overlapping matches.
    """

    kind: str
    role: str | None
    lead: str
    value: str
    shortest: int = 1
    strong: bool = False


def _assignment_regex(key_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?"""


_SECRET_ASSIGNMENT = _assignment_regex("password|passwd|secret|token|api_?key")
_PASSWORD_ASSIGNMENT = _assignment_regex(
    "(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret(?:_access)?_?key)"
)
_LOGIN_ASSIGNMENT = _assignment_regex(
    "(?<![a-z])(?:user(?:_?name)?|login|(?:account|client|app|key)_?id)"
)
_HOST_ASSIGNMENT = _assignment_regex("(?<![a-z])(?:host(?:name)?|server|endpoint)")
_URL_SCHEMES = "https?|postgres(?:ql)?|mysql|mongodb(?:[+]srv)?|rediss?|amqps?|s?ftp|ssh|ldaps?|s3a?"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_MIXED_CASE_AND_DIGITS = "".join(
    f"(?={_KEY_CHARACTER}*[{c}])" for c in ("A-Z", "a-z", "0-9")
)

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        _SECRET_ASSIGNMENT,
        "[A-Za-z0-9+/_.=-]+",
        shortest=12,
        strong=True,
    ),
    CredentialPattern("access", IDENTIFIER, "", "AKIA[A-Z0-9]{14,}", strong=True),
    CredentialPattern("hex", SECRET, "", "[0-9a-f]{16,}", strong=True),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "password", SECRET, _PASSWORD_ASSIGNMENT, r"""[^\s"',;]+""", shortest=4
    ),
    CredentialPattern("url_password", SECRET, r"://[^\s/:@]+:", r"[^\s/@]+(?=@)"),
    CredentialPattern(
        "opaque",
        SECRET,
        rf"""(?<![^\s"'=:,])(?={_KEY_CHARACTER}{{32}})(?!//){_MIXED_CASE_AND_DIGITS}""",
        _KEY_CHARACTER + "+={0,2}",
    ),
    CredentialPattern(
        "login", IDENTIFIER, _LOGIN_ASSIGNMENT, "[A-Za-z0-9@_.+-]+", shortest=2
    ),
    CredentialPattern(
        "url", ENDPOINT, "", rf"""(?<![a-z])(?:{_URL_SCHEMES})://[^\s"'<>]+"""
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        _HOST_ASSIGNMENT,
        "[A-Za-z0-9.-]++(?!://)(?::[0-9]+)?",
        shortest=3,
    ),
)
CREDENTIAL_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# A scope ends at a blank line or before a config section header.
_SCOPE_END = CredentialPattern("scope_end", None, "", r"\n(?=[ \t\r]*\n|\[[\w .-]+\])")


def _extract_matches(
    text: Column, pattern: CredentialPattern, pattern_index: int
) -> Column:
    """Return a struct with the pattern's metadata and the lengths of its matches.

    Each match has a value `length`, a `whole` match length, and a `step` from the previous match's
    end to its own. Spark does not return match offsets, so each match is extracted again with the
    text preceding it. This keeps the cost linear even for texts with many matches.
    """
    values = regexp_extract_all(text, lit(f"{pattern.lead}({pattern.value})"), 1)
    segments = regexp_extract_all(
        text, lit(rf"\G(?s:.*?){pattern.lead}(?:{pattern.value})"), 0
    )
    full_matches = regexp_extract_all(
        text, lit(f"{pattern.lead}(?:{pattern.value})"), 0
    )
    arrays = {
        "step": segments,
        "length": values,
        **({"whole": full_matches} if pattern.lead else {}),
    }
    match_lengths = transform(
        arrays_zip(*(array.alias(name) for name, array in arrays.items())),
        lambda match: struct(
            F.length(match["step"]).alias("step"),
            F.length(match["length"]).alias("length"),
            F.length(match["whole" if pattern.lead else "length"]).alias("whole"),
        ),
    )
    return struct(
        lit(pattern_index).alias("order"),
        lit(pattern.kind).alias("kind"),
        lit(pattern.role).cast("string").alias("role"),
        lit(pattern.shortest).alias("shortest"),
        lit(pattern.strong).alias("strong"),
        when(text.rlike(f"{pattern.lead}(?:{pattern.value})"), match_lengths).alias(
            "steps"
        ),
    )


def _find_candidates(scanned_df: DataFrame) -> DataFrame:
    """Return one row per candidate match, with `lead_start`, `start`, `end` and a `scope` index."""
    matches_df = (
        scanned_df.select("version", inline("matches"))
        .repartition("version")
        .distinct()
        .select("*", posexplode("steps").alias("number", "match"))
        .drop("steps")
    )
    pattern_window = Window.partitionBy("version", "order").orderBy("number")
    doc_window = Window.partitionBy("version").orderBy("start", "order")
    role_window = Window.partitionBy("version", "role").orderBy("start", "order")
    max_strong_end = F.max(when(col("strong"), col("end")).otherwise(0)).over(
        role_window
    )
    return (
        matches_df.withColumn(
            "end", F.sum("match.step").over(pattern_window).cast("int")
        )
        .withColumn("start", col("end") - col("match.length"))
        .withColumn("lead_start", col("end") - col("match.whole"))
        .filter(col("match.length") >= col("shortest"))
        .withColumn("scope", count_if(isnull("role")).over(doc_window))
        .withColumn("redundant", ~col("strong") & (col("end") <= max_strong_end))
        .filter(isnotnull("role") & ~col("redundant"))
        .select(
            "version",
            "scope",
            "start",
            "order",
            "end",
            "lead_start",
            "kind",
            "role",
            "strong",
        )
    )


def _link_candidates(candidates_df: DataFrame, max_gap: int) -> DataFrame:
    """Flag candidates as `linked` if a complementary match in scope is within `max_gap` characters.

    Secrets complement identifiers and endpoints, and vice versa. The interval join is implemented
    as an equi-join on bins of `max_gap` characters, each of which can hold only a few matches.
    """

    def explode_bins(margin: int) -> Column:
        start = col("start") - margin
        end = col("end") + margin
        return explode(sequence(floor(start / max_gap), floor(end / max_gap))).alias(
            "cell"
        )

    partner = struct("start", "end", "role").alias("partner")
    partners_df = candidates_df.select("version", "scope", explode_bins(0), partner)
    gap = greatest("start", "partner.start") - least("end", "partner.end")
    is_complementary = (col("role") == SECRET) != (col("partner.role") == SECRET)
    return (
        candidates_df.select("*", explode_bins(max_gap))
        .join(partners_df, ["version", "scope", "cell"])
        .groupBy(*candidates_df.columns)
        .agg(bool_or(is_complementary & (gap <= max_gap)).alias("linked"))
    )


def find_secrets(
    docs_df: DataFrame,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_gap: int = 300,
) -> DataFrame:
    """Scan each document for credentials and return its `doc_id`, `version` and `spans`.

    Spans are sorted by start offset, then by the order of `patterns`. Each has a `kind`, a `role`,
    a `start` and exclusive `end` in code points, and a `linked` flag for a nearby complementary
    match. `start` is the offset of the value, and `lead_start` is the offset of the full match,
    including the key it is assigned to. Strong matches are always reported. Weak matches are
    reported only if they are linked and not covered by a strong match with the same role.

    Null or empty text has no spans, and long text is scanned in full. Returns one row per input
    row, including duplicates and null ids. Other columns are ignored, and empty input produces
    empty output.
    """
    match_cols = [
        _extract_matches(text_or_empty(), pattern, i)
        for i, pattern in enumerate([*patterns, _SCOPE_END])
    ]
    matches = F.filter(F.array(*match_cols), lambda result: result["steps"].isNotNull())
    scanned_df = materialize(docs_df.select(version(), matches.alias("matches")))

    span = struct("kind", "role", "start", "end", "linked", "lead_start").alias("span")
    spans_df = (
        _link_candidates(_find_candidates(scanned_df), max_gap)
        .filter(col("strong") | col("linked"))
        .groupBy("version")
        .agg(
            sort_array(collect_list(struct("start", "order", span)))["span"].alias(
                "spans"
            )
        )
    )
    return scanned_df.join(spans_df, "version", "left").select(
        "version.doc_id", "version", coalesce("spans", F.array()).alias("spans")
    )


def _get_unredacted_ranges(spans_df: DataFrame) -> DataFrame:
    """Return the [`resume`, `stop`) ranges outside all spans, for each document that has spans."""
    doc_window = Window.partitionBy("version").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = struct(
        coalesce("covered", lit(0)).alias("resume"), col("start").alias("stop")
    )
    is_run_start = isnull("covered") | (col("start") > col("covered"))
    preceding_gaps = sort_array(collect_list(when(is_run_start, gap)))
    trailing_gap = struct(
        F.max("end").alias("resume"), lit(None).cast("int").alias("stop")
    )
    return (
        spans_df.select("version", inline("spans"))
        .withColumn("covered", prev_max_end)
        .groupBy("version")
        .agg(array_append(preceding_gaps, trailing_gap).alias("gaps"))
    )


def redact_secrets(
    docs_df: DataFrame, mask: str = "[REDACTED]", length_column: str | None = None
) -> DataFrame:
    """Replace each run of overlapping or adjacent credential spans with `mask`.

    Rows without spans, including those with null text, are unchanged. In redacted rows,
    `length_column` is set to the new character count. All rows and columns are preserved, including
    duplicate rows, and any column names are supported.
    """

    def apply_mask(characters: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            length = coalesce(gap["stop"], size(characters)) - gap["resume"]
            return array_join(F.slice(characters, gap["resume"] + 1, length), "")

        return array_join(transform("gaps", extract_gap_text), mask)

    # Split the text into characters once, since substring would rescan from the start for each gap.
    redacted = transform(F.array(split("row.text", "")), apply_mask)[0]
    updates = {"text": col("redacted")}
    if length_column:
        updates[length_column] = F.length("redacted")
    columns = {name: col("row")[name] for name in docs_df.columns}
    columns |= {
        name: coalesce(updated, columns[name]) for name, updated in updates.items()
    }
    return (
        pack_rows(docs_df)
        .join(
            materialize(_get_unredacted_ranges(find_secrets(docs_df))),
            "version",
            "left",
        )
        .withColumn("redacted", when(isnotnull("gaps"), redacted))
        .select(*(column.alias(name) for name, column in columns.items()))
    )
