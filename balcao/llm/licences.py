"""Detect licence names and notices, including notices with edited or inserted text.

All templates share one suffix automaton. A single pass over a document gives the longest template
match ending at each word. Long matches that appear in the same order in the document and in a
template are chained into a span, which is scored by the fraction of the template it covers.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from balcao.llm.batches import apply_text_udf
from balcao.llm.corpus import text_or_empty
from balcao.llm.licence_templates import TEMPLATES, LicenceTemplate
from balcao.llm.suffix_automaton import SuffixAutomaton

_FINDINGS_SCHEMA = """struct<
    n_words: long,
    spans: array<struct<start: long, end: long, template: string, label: string, coverage: double>>
>"""
# Translation table that maps non-alphanumeric ASCII characters to spaces.
_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def tokenize_words(text: str) -> list[bytes]:
    """Split text on non-alphanumeric ASCII characters, lowercasing ASCII letters only."""
    return text.encode().lower().translate(_SEPARATORS_TO_SPACES).split()


class _Match(NamedTuple):
    """A run of matching words ending at `end` in the document and `template_end` in a template."""

    end: int
    template_end: int
    length: int


class _MatchChain(NamedTuple):
    covered: int
    start: int
    last: _Match


class LicenceScanner:
    """Matches licence templates against text.

    Args:
        templates: Licence templates to search for.
        min_match_length: Minimum number of consecutive matching words. Shorter matches count only
            if they cover an entire template.
        max_gap: Maximum number of words between chained matches, in the document or the template.
    """

    def __init__(
        self,
        templates: Sequence[LicenceTemplate] = TEMPLATES,
        min_match_length: int = 4,
        max_gap: int = 20,
    ) -> None:
        sequences = [tokenize_words(template.text) for template in templates]
        self._templates = templates
        self._sizes = [len(sequence) for sequence in sequences]
        self._shortest = [min(min_match_length, size) for size in self._sizes]
        self._widest_gap = max_gap
        self._automaton = SuffixAutomaton(sequences)

    def __call__(self, text: str) -> tuple[int, list[tuple[int, int, str, str, float]]]:
        """Return the word count and the spans that meet their template's coverage threshold."""
        words, spans = tokenize_words(text), []
        for template_idx, matches in self._maximal_matches(words).items():
            template = self._templates[template_idx]
            for chain in self._chains(matches):
                coverage = chain.covered / self._sizes[template_idx]
                if coverage >= template.least_coverage:
                    spans.append((chain.start, chain.last.end, *template[:2], coverage))
        return len(words), sorted(spans)

    def _maximal_matches(self, words: list[bytes]) -> dict[int, list[_Match]]:
        """Return each template's maximal matches that meet the minimum length, ordered by end."""
        automaton = self._automaton
        min_length = min(self._shortest, default=1)
        matches_by_template: dict[int, dict[tuple[int, int], int]] = defaultdict(dict)
        for end, match_state, match_length in automaton.matching_statistics(words):
            if match_length < min_length:
                continue
            for state, length in automaton.suffixes(
                match_state, match_length, min_length
            ):
                for template_idx, template_end in automaton.places[state]:
                    if length >= self._shortest[template_idx]:
                        matches_by_template[template_idx].setdefault(
                            (end, template_end), length
                        )
                        matches_by_template[template_idx].pop(
                            (end - 1, template_end - 1), None
                        )
        return {
            template_idx: [_Match(*ends, length) for ends, length in matches.items()]
            for template_idx, matches in matches_by_template.items()
        }

    def _chains(self, matches: list[_Match]) -> Iterator[_MatchChain]:
        """Chain nearby matches and return the highest-coverage chain for each start position."""
        best_by_start: dict[int, _MatchChain] = {}
        active_chains: list[_MatchChain] = []
        max_length = max(match.length for match in matches)
        for match in matches:
            min_end = match.end - max_length - self._widest_gap
            active_chains = [
                chain for chain in active_chains if chain.last.end >= min_end
            ]
            candidates = [_MatchChain(match.length, match.end - match.length, match)]
            for chain in active_chains:
                deltas = (
                    match.end - chain.last.end,
                    match.template_end - chain.last.template_end,
                )
                if min(deltas) > 0 and max(deltas) - match.length <= self._widest_gap:
                    covered = chain.covered + min(match.length, *deltas)
                    candidates.append(_MatchChain(covered, chain.start, match))
            active_chains.append(chain := max(candidates))
            best_by_start[chain.start] = max(
                chain, best_by_start.get(chain.start, chain)
            )
        return iter(best_by_start.values())


def scan_licences(
    docs_df: DataFrame, scanner: LicenceScanner | None = None
) -> DataFrame:
    """Scan documents for licences and return `doc_id`, `n_words` and the matching `spans`.

    Each span has zero-based word offsets `start` and `end` (exclusive), the `template` name, its
    licence `label`, and a `coverage` between 0 and 1. Spans from different templates may overlap.
    Null or empty text has no words and no spans. No shuffle is required.

    Long texts are not truncated. Returns one row per input row, including duplicates and rows with
    null ids. Other columns are ignored, and empty input produces an empty result.
    """
    findings = apply_text_udf(
        scanner or LicenceScanner(), _FINDINGS_SCHEMA, text_or_empty()
    )
    return docs_df.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )
