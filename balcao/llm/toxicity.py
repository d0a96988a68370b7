"""Clause-level toxicity scoring, and learning a corpus-specific insult lexicon from labels."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    get,
    inline,
    least,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from balcao.llm.abuse_grammar import (
    END,
    ENGLISH,
    HARM,
    MATCHES,
    PRIOR,
    QUOTE,
    SLUR,
    WORD,
    LexiconEntry,
    Lexicon,
    build_grammar,
)
from balcao.llm.batches import apply_text_udf
from balcao.llm.corpus import (
    TRAINING_ROWS,
    select_texts,
    text_or_empty,
    sample_labelled_rows,
)
from balcao.operators.joins import lookup
from balcao.scratch import materialize

TOXICITY_THRESHOLD = 0.5

_TOKEN_PATTERN = re.compile(r"""[^\W_]+|'(?:t|re|ll|m|s)\b|[.!?;,"“”]""", re.IGNORECASE)
_TOXICITY_SCHEMA = """struct<
    score: double,
    clauses: array<struct<start: int, end: int, pattern: string, probability: double>>
>"""

# Log-likelihood ratio thresholds for a plausible and a significant association with toxicity.
_PLAUSIBLE, _SIGNIFICANT = 5.0, 14.0
# Upper bound on a learned insult's confidence, so negation and quotation can still outweigh it.
_MAX_CONFIDENCE = 0.95
# Lower bound on that confidence, so two distinct insults reach the toxicity threshold.
_MIN_CONFIDENCE = 0.3


@dataclass(order=True)
class _Match:
    """A matched insult or threat, with log-odds adjusted for the surrounding clause."""

    log_odds: float
    pattern: str
    word: str


def _combine_match_probabilities(matches: list[_Match]) -> float:
    """Combine matches with a noisy-OR, using only the highest-scoring match of each word.

    A word tends to keep one sense throughout a text, so repetition adds no evidence. For example, a
    manual that repeatedly mentions killing processes should not accumulate a toxic score.
    """
    max_log_odds = {match.word: match.log_odds for match in sorted(matches)}
    return 1.0 - math.prod(
        1 / (1 + math.exp(log_odds)) for log_odds in max_log_odds.values()
    )


class ClauseScorer:
    """Scores texts with the abuse grammar, using the symbols and weights of a lexicon."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._triggers = {
            word for word, entry in lexicon.items() if entry.symbol in (SLUR, HARM)
        }
        self._grammar = build_grammar()

    def __call__(self, text: str) -> tuple[float, list[tuple[int, int, str, float]]]:
        """Return the probability that any clause is toxic, along with the matching clauses."""
        clauses, all_matches, offset = [], [], 0
        for line in text.replace("’", "'").split("\n"):
            tokens = [*map(str.lower, _TOKEN_PATTERN.findall(line))]
            if not self._triggers.isdisjoint(tokens):
                spans = [token.span() for token in _TOKEN_PATTERN.finditer(line)]
                for first, last, matches in self._clauses(tokens):
                    start = offset + spans[first][0]
                    end = offset + spans[last][1]
                    clauses.append(
                        (
                            start,
                            end,
                            max(matches).pattern,
                            _combine_match_probabilities(matches),
                        )
                    )
                    all_matches += matches
            offset += len(line) + 1
        return _combine_match_probabilities(all_matches), clauses

    def _clauses(self, tokens: list[str]) -> Iterator[tuple[int, int, list[_Match]]]:
        """Yield the first token index, last token index and matches of each matching clause."""
        default_entry = LexiconEntry(WORD)
        entries = [self._lexicon.get(token, default_entry) for token in tokens]
        quote_positions = [
            pos for pos, entry in enumerate(entries) if entry.symbol == QUOTE
        ]
        if len(quote_positions) % 2:
            entries[quote_positions[-1]] = default_entry

        first, matches = 0, []
        steps = self._grammar.transduce(entry.symbol for entry in entries)
        for pos, (output, weight) in enumerate(steps):
            if output in MATCHES:
                matches.append(_Match(PRIOR + entries[pos].weight, output, tokens[pos]))
            if matches:
                matches[-1].log_odds += weight
            if output == END or pos == len(entries) - 1:
                if matches:
                    yield first, pos, matches
                first, matches = pos + 1, []


def _score_text(lexicon: Lexicon) -> Column:
    return apply_text_udf(ClauseScorer(lexicon), _TOXICITY_SCHEMA, text_or_empty())


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH) -> DataFrame:
    """Return each document's `doc_id`, toxicity `score` from 0 to 1, and matching `clauses`.

    Each clause has a `start` and an exclusive `end` in code points, the `pattern` of its
    highest-scoring match, and the `probability` that it is toxic. Texts with no matching clauses,
    including null texts, score 0.

    Long texts are not truncated. There is one output row per input row, including duplicates and
    rows with null ids. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _score_text(lexicon).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving all columns.

    Rows are scored on their text alone, so null texts, empty texts and clean duplicates are kept.
    """
    return docs.filter(_score_text(lexicon)["score"] < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH,
    training_rows: int = TRAINING_ROWS,
) -> Lexicon:
    """Extend `seed_lexicon` with insults: words in any language that predict `label` 1.

    A candidate word is far more frequent in toxic documents than in clean ones. Its support counts
    distinct contexts (neighbouring words), so duplicates of a text count once. A candidate is
    learned if its support is significant, or if it is needed to explain a toxic document. This
    excludes incidental words that only co-occur with high-confidence insults.

    A word that almost never appears in clean documents is toxic on its own. The rest are ambiguous
    and are weighted by the precision of such words when they occur alone. If that precision is low,
    an ambiguous word needs a target, an intensifier or another insult to reach the threshold.

    `training_rows` limits both the documents used and the words learned. Returns a copy of
    `seed_lexicon` unless both classes are present.
    """
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    labelled = sample_labelled_rows(
        select_texts(docs), labels, training_rows
    ).withColumn("words", words)
    base_rate = labelled.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return dict(seed_lexicon)

    support = col("support")
    clean_count = col("clean")
    precision = support / (support + clean_count + 1)
    is_candidate = precision > (1 + base_rate) / 2
    candidates = materialize(
        labelled.select("label", explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("support"), F.sum(1 - col("label")).alias("clean"))
        .filter(is_candidate)
    )
    context_hash = xxhash64(
        *(get("words", col("place") + offset) for offset in (-1, 1))
    )
    toxic_words = (
        labelled.filter("label = 1")
        .select("doc_id", "words", posexplode_outer("words").alias("place", "word"))
        .select("doc_id", "word", context_hash.alias("context"))
    )
    occurrences = materialize(
        lookup(toxic_words, candidates, "word", "inner", spread_by=["doc_id"])
    )

    likelihood_ratio = support * log(precision / base_rate) + clean_count * log(
        (1 - precision) / (1 - base_rate)
    )
    scored_words = materialize(
        occurrences.groupBy("word", "clean")
        .agg(least(F.max("support"), count_distinct("context")).alias("support"))
        .filter(is_candidate)
        .select(
            "word",
            "clean",
            precision.alias("precision"),
            likelihood_ratio.alias("evidence"),
        )
    )
    top_words = (
        _select_lexicon_words(occurrences, scored_words)
        .orderBy(desc("evidence"), "word")
        .limit(training_rows)
    )
    learned_words = materialize(top_words)
    standalone_precision = max(
        _estimate_standalone_precision(occurrences, learned_words), _MIN_CONFIDENCE
    )
    return seed_lexicon | {
        row.word: _make_insult_entry(
            _MAX_CONFIDENCE
            if row.precision >= _MAX_CONFIDENCE
            else min(row.precision, standalone_precision)
        )
        for row in learned_words.collect()
    }


def _select_lexicon_words(occurrences: DataFrame, scored_words: DataFrame) -> DataFrame:
    """Select the words with significant evidence or high precision.

    Also include the most likely candidates from each toxic document with no high-precision word.
    """
    word_stats = struct("evidence", "word", "clean", "precision")
    plausible_words = collect_set(when(col("evidence") >= _PLAUSIBLE, word_stats))
    fallback_words = (
        lookup(
            occurrences.drop("clean"),
            scored_words,
            "word",
            "inner",
            spread_by=["doc_id"],
        )
        .groupBy("doc_id")
        .agg(
            array_append(plausible_words, F.max(word_stats)).alias("words"),
            F.max("precision").alias("top"),
        )
        .filter(col("top") < _MAX_CONFIDENCE)
        .select(inline("words"))
    )
    is_strong_candidate = (col("evidence") >= _SIGNIFICANT) | (
        col("precision") >= _MAX_CONFIDENCE
    )
    return (
        scored_words.filter(is_strong_candidate).unionByName(fallback_words).distinct()
    )


def _estimate_standalone_precision(
    occurrences: DataFrame, learned_words: DataFrame
) -> float:
    """Estimate the probability that a document is toxic when its only learned word is ambiguous.

    Clean documents rarely contain two such words, so the per-word clean counts are simply summed.
    Words were selected for low clean counts, so each gets a pseudocount of 0.5 to offset that bias.
    """
    is_ambiguous = col("precision") < _MAX_CONFIDENCE
    toxic_count = (
        lookup(occurrences, learned_words, "word", "inner", spread_by=["doc_id"])
        .groupBy("doc_id")
        .agg(
            (F.min("word") == F.max("word")).alias("alone"),
            F.max("precision").alias("precision"),
        )
        .filter(col("alone") & is_ambiguous)
        .count()
    )
    clean_count = (
        learned_words.filter(is_ambiguous).agg(F.sum(col("clean") + 0.5)).first()[0]
    )
    return toxic_count / (toxic_count + clean_count) if toxic_count else 0.0


def _make_insult_entry(probability: float) -> LexiconEntry:
    """Build the entry for a word that alone makes a clause toxic with the given probability."""
    return LexiconEntry(SLUR, math.log(probability / (1 - probability)) - PRIOR)
