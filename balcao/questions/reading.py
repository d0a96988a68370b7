"""Parse a question by consuming known phrases, rejecting it if any text remains unparsed."""

import calendar
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from balcao.policy import DEFAULT_POLICY, Period, Policy
from balcao.questions import wording
from balcao.questions.wording import LINKING_WORDS, NOUNS

DEFAULT_TOP_N = 10
# Count metric for the product and customer id columns.
COUNT_METRIC_BY_ID = {"id_produto": "produtos", "id_cliente": "clientes"}

_DATE = (
    rf"\d\d?_\d\d?_\d{{4}}|(?:(?:{'|'.join(wording.MONTHS)}) (?:de )?)?(?:19|20)\d\d"
)
_DATE_PREFIX = r"(?:o )?(?:(?:dia|mes de|ano de) )?"
_SUPERLATIVE = f"{wording.RANK_DESCENDING}|{wording.RANK_ASCENDING}"
# Brands and product names can be ordinary words, so they only match after these nouns.
_REQUIRED_NOUNS = {"marca": "marcas?", "nome_produto": "produtos?"}
_NO_COST_DATA_MESSAGE = (
    "Os dados têm só a receita bruta, sem custo, margem ou lucro. Quer ver a receita?"
)
_SINGLE_CONDITION_MESSAGE = (
    "Só sei contar ou listar os clientes que compraram algo, ou os que não compraram."
)


class UnanswerableError(ValueError):
    """Raised when a question is rejected for `reason`. The message is the user-facing reply."""

    def __init__(self, reason: str, message: str) -> None:
        super().__init__(message)
        self.reason = reason


class Name(NamedTuple):
    """A column value and the normalized text that refers to it in a question."""

    column: str
    value: str
    wording: str


class ColumnFilter(NamedTuple):
    """A column filter that includes the given values or period, or excludes them if `negated`."""

    column: str
    values: tuple[str, ...] | Period
    negated: bool = False

    def __str__(self) -> str:
        if isinstance(self.values, Period):
            formatted_values = (
                f"{self.values.start:%d/%m/%Y} a {self.values.end:%d/%m/%Y}"
            )
        else:
            formatted_values = " ou ".join(self.values)
        return f"{self.column} {'fora de' if self.negated else '='} {formatted_values}"


class Ranking(NamedTuple):
    """A top-N or bottom-N request: row limit, sort direction and partition columns."""

    places: int
    from_the_bottom: bool
    within: tuple[str, ...]


@dataclass(frozen=True)
class ParsedQuestion:
    """The structured query parsed from a question.

    Attributes:
        dimensions: Columns to group by.
        choices: Filters to apply.
        figures: Requested metrics, with the sort metric first.
        ranking: The top-N or bottom-N limit, if any.
        leaders: An id column and a count N, restricting the query to the top N by revenue.
        idle: An id column, restricting the query to entities with no sales.
        about_quality: Whether the question refers to the data quality scoreboard.
        about_sales: Whether the question mentions sales or purchases.
        share: Whether the share of total revenue is requested.
    """

    dimensions: tuple[str, ...]
    choices: tuple[ColumnFilter, ...]
    figures: tuple[str, ...]
    ranking: Ranking | None
    leaders: tuple[str, int] | None
    idle: str | None
    about_quality: bool
    about_sales: bool
    share: bool

    @property
    def columns(self) -> set[str]:
        """All columns used for grouping or filtering."""
        filter_columns = {column_filter.column for column_filter in self.choices}
        return {*self.dimensions, *filter_columns, *(self.leaders or ())[:1]}

    @property
    def notes(self) -> list[str]:
        """A readable summary of the interpretation, for the user to verify."""
        notes = [
            *(f"por {column}" for column in self.dimensions),
            *map(str, self.choices),
        ]
        if self.idle:
            notes.append("sem vendas")
        if self.leaders:
            notes.append(f"entre os {self.leaders[1]} de maior receita")
        if self.ranking:
            direction = "últimos" if self.ranking.from_the_bottom else "primeiros"
            notes.append(f"{self.ranking.places} {direction}")
        return notes


def _parse_period(text: str) -> Period:
    """Parse a date, month or year into an inclusive date range."""
    if "_" in text:
        day = date(*map(int, reversed(text.split("_"))))
        return Period(day, day)
    *month, year = text.split()
    first_month, last_month = (
        [wording.MONTHS.index(month[0]) + 1] * 2 if month else (1, 12)
    )
    last_day = calendar.monthrange(int(year), last_month)[1]
    return Period(
        date(int(year), first_month, 1), date(int(year), last_month, last_day)
    )


class _QuestionParser:
    """Track a question's unparsed text. Each parsed filter leaves a `_<index>` placeholder."""

    def __init__(self, text: str, policy: Policy) -> None:
        self._policy = policy
        self._choices: list[ColumnFilter] = []
        # Keep dates and numbers with a thousands separator as single tokens.
        parts = re.split(r"(\d+(?:/\d+)+)", re.sub(r"(?<=\d)\.(?=\d{3}\b)", "", text))
        parts[::2] = map(wording.plain, parts[::2])
        self._words = " ".join(filter(None, parts)).replace("/", "_")

    def read(self, names: Sequence[Name]) -> ParsedQuestion:
        """Parse the question, consuming longer phrases before the words they contain."""
        self._names(names)
        self._words = wording.number_words_to_digits(self._words)
        if self._find(wording.PROFIT):
            raise UnanswerableError("lucro", _NO_COST_DATA_MESSAGE)
        if match := self._find(wording.MISLEADING):
            raise UnanswerableError("sem essa medida", f"Não sei calcular: {match[0]}.")
        self._period()
        top_by_revenue = self._leaders()
        issue_unit = self._problem()
        self._values()
        no_sales_column = next(iter(self._take_each(wording.NO_SALES)), None)
        filters = self._join_choices()

        has_segment_filter = any(
            column_filter.column == "segmento_cliente" for column_filter in filters
        )
        entity_column = (
            no_sales_column
            or (top_by_revenue and top_by_revenue[0])
            or ("id_cliente" if has_segment_filter else None)
        )
        metrics = self._figures(entity_column)
        if issue_unit and not {*metrics} <= {issue_unit, "linhas", "receita"}:
            raise UnanswerableError(
                "sem essa medida", f"Nesse problema, o placar conta só {issue_unit}."
            )
        about_quality = bool(self._take(wording.QUALITY) or issue_unit)
        filters_by_purchase = self._find(wording.WHO_BOUGHT) and filters
        mentions_buying = bool(self._take(wording.BUYING))
        about_sales = bool(
            self._take(rf"{wording.SALES}|compr(ou|aram)") or mentions_buying
        )
        wants_share = bool(self._take(wording.SHARE))

        text_with_nouns = self._words
        group_columns, listed_columns = self._dimensions()
        if entity_column and not (
            group_columns or listed_columns or metrics or about_sales or wants_share
        ):
            listed_columns = [entity_column]
        dimensions = tuple(dict.fromkeys([*group_columns, *listed_columns]))
        ranking = self._ranking(group_columns, listed_columns)

        has_known_topic = bool(
            metrics or dimensions or filters or about_sales or about_quality
        )
        self._require_all_read(text_with_nouns, has_known_topic)
        about_customers = "compradores" in metrics[:1] or "id_cliente" in dimensions
        if (filters_by_purchase and not about_customers) or (
            mentions_buying and no_sales_column
        ):
            raise UnanswerableError(
                "cruzamento indisponível", _SINGLE_CONDITION_MESSAGE
            )
        flags = about_quality, about_sales, wants_share
        return ParsedQuestion(
            dimensions,
            filters,
            tuple(metrics),
            ranking,
            top_by_revenue,
            no_sales_column,
            *flags,
        )

    def _find(self, pattern: str) -> re.Match | None:
        return re.search(rf"\b(?:{pattern})\b", self._words)

    def _take(self, pattern: str, replacement: str = "_") -> re.Match | None:
        """Replace every whole-word match with `replacement` and return the first match."""
        match = self._find(pattern)
        self._words = re.sub(rf"\b(?:{pattern})\b", replacement, self._words)
        return match

    def _take_each(self, patterns: Mapping[str, str]) -> list[str]:
        """Consume all patterns and return the keys of those that matched, in text order."""
        matches = {key: self._find(pattern) for key, pattern in patterns.items()}
        matched_keys = [key for key, pattern in patterns.items() if self._take(pattern)]
        return sorted(matched_keys, key=lambda key: matches[key].start())

    def _choose(
        self, pattern: str, column: str, values: tuple[str, ...] | Period
    ) -> bool:
        if match := self._take(pattern, f"_{len(self._choices)}"):
            self._choices.append(ColumnFilter(column, values))
        return bool(match)

    def _names(self, names: Sequence[Name]) -> None:
        """Match the longest names first, so Mato Grosso do Sul matches neither Mato Grosso nor Sul."""
        values_by_phrase: dict[tuple[str, str], list[str]] = {}
        for name in sorted(
            names, key=lambda n: (-len(n.wording), n.column not in _REQUIRED_NOUNS)
        ):
            values_by_phrase.setdefault((name.wording, name.column), []).append(
                name.value
            )
        for (phrase, column), values in values_by_phrase.items():
            pattern = name_pattern = re.sub(r"(?<=\d) (?=\d)", "[ _]?", phrase)
            if column in _REQUIRED_NOUNS or len(name_pattern) <= 2:
                pattern = f"(?:{_REQUIRED_NOUNS.get(column) or NOUNS[column]}) (?:d[aeo] )?{name_pattern}"
            elif re.fullmatch(wording.STOP_WORDS, name_pattern):
                pattern = f"[dn]?o {name_pattern}"
            self._choose(pattern, column, tuple(values))

    def _period(self) -> None:
        data_period = self._policy.period
        message = (
            f"Os dados vão de {data_period.start:%d/%m/%Y} a {data_period.end:%d/%m/%Y}, e não até hoje. "
            "Diga a data no formato dd/mm/aaaa."
        )
        if self._find(wording.RELATIVE_DATE):
            raise UnanswerableError("data relativa", message)
        self._take(wording.WHOLE_PERIOD)
        try:
            if period_match := self._find_period():
                self._choose(period_match[0], "data", period_match[1])
        except (OverflowError, ValueError) as error:
            raise UnanswerableError("data impossível", message) from error
        if self._find(wording.LOOSE_DATE):
            raise UnanswerableError("data incompleta", message)

    def _find_period(self) -> tuple[str, Period] | None:
        """Return the matched text and its date range. Open bounds use `date.min` or `date.max`."""
        date_pattern = rf"{_DATE_PREFIX}({_DATE})"
        if match := self._find(
            rf"(?:d[eo]|desde) {date_pattern} (?:ao?|ate) {date_pattern}|entre {date_pattern} e {date_pattern}"
        ):
            start_text, end_text = filter(None, match.groups())
            return match[0], Period(
                _parse_period(start_text).start, _parse_period(end_text).end
            )
        for prefix, inclusive in wording.PERIOD_STARTS.items():
            if match := self._find(rf"(?:{prefix}) {date_pattern}"):
                period = _parse_period(match[1])
                start = period.start if inclusive else period.end + timedelta(1)
                return match[0], Period(start, date.max)
        for prefix, inclusive in wording.PERIOD_ENDS.items():
            if match := self._find(rf"(?:{prefix}) {date_pattern}"):
                period = _parse_period(match[1])
                end = period.end if inclusive else period.start - timedelta(1)
                return match[0], Period(date.min, end)
        match = self._find(
            rf"(?:em|[dn][eo]) {date_pattern}(?! (?:{_SUPERLATIVE}|produtos|clientes))"
        )
        return match and (match[0], _parse_period(match[1]))

    def _leaders(self) -> tuple[str, int] | None:
        """Parse a top-N applied before any filter, as in "dos 10 que mais faturam, quais..."."""
        for column in COUNT_METRIC_BY_ID:
            noun = NOUNS[column]
            top_pattern = rf"(?:melhores|maiores|principais) {noun}|{noun} (?:{wording.BEST_SELLING})"
            if match := self._take(
                rf"(?:dos|d?entre os) (?:(\d+) )?(?:{top_pattern})(?= qua| que |$)"
            ):
                return column, int(match[1] or DEFAULT_TOP_N)
        return None

    def _problem(self) -> str | None:
        """Add a scoreboard filter for the quality issue mentioned and return the unit it counts."""
        thresholds = {
            "competitors": self._policy.expected_competitors,
            "percent": float(100 * self._policy.suspect_ratio),
        }
        for name_template, (pattern, unit) in wording.QUALITY_ISSUES.items():
            rule_name = name_template.format(**thresholds)
            for issue_pattern in (
                wording.plain(rule_name),
                pattern.format(**thresholds),
            ):
                if self._choose(issue_pattern, "regra", (rule_name,)):
                    return unit
        return None

    def _values(self) -> None:
        for pattern, expansion in wording.SHORTHANDS.items():
            self._take(pattern, expansion)
        for column, value_patterns in wording.VALUES.items():
            for value, pattern in value_patterns.items():
                self._choose(pattern, column, (value,))

    def _take_before(self, filter_index: int, pattern: str) -> bool:
        """Consume `pattern` if it immediately precedes the filter's placeholder."""
        return bool(self._take(rf"(?:{pattern}) _{filter_index}", f"_{filter_index}"))

    def _join_choices(self) -> tuple[ColumnFilter, ...]:
        """Merge filters, consuming preceding nouns and negations. Negation carries through a list."""
        filler_pattern = rf"(?: (?:ou|nem|produtos|clientes|{LINKING_WORDS}))*"
        merged: dict[tuple[str, bool], ColumnFilter] = {}
        previous_index, negated = None, False
        for index in map(int, re.findall(r"\b_(\d+)", self._words)):
            column, values, _ = self._choices[index]
            if column in NOUNS and column != "data":
                self._take_before(
                    index, rf"(?<!por )(?<!cada )(?:{NOUNS[column]})(?: d[aeo])?"
                )
            same_column = (
                previous_index is not None
                and self._choices[previous_index].column == column
            )
            in_list = same_column and self._take_before(
                index, f"_{previous_index}{filler_pattern}"
            )
            has_negation = self._take_before(
                index, f"(?:{wording.NEGATION}){filler_pattern}"
            )
            previous_index = index
            negated = has_negation or (in_list and negated)
            if (existing_filter := merged.get((column, negated))) and column != "data":
                values = tuple(dict.fromkeys(existing_filter.values + values))
            merged[column, negated] = ColumnFilter(column, values, negated)
        return tuple(merged.values())

    def _figures(self, entity_column: str | None) -> list[str]:
        """Parse metrics in text order, moving any that directly follow a superlative to the front."""
        sort_metrics = {
            name
            for name, pattern in wording.METRICS.items()
            if self._find(rf"(?:{_SUPERLATIVE}) (?:{pattern})")
        }
        metrics = self._take_each(wording.METRICS)
        if entity_column and self._take("quantos"):
            metrics.insert(0, COUNT_METRIC_BY_ID[entity_column])
        metrics.sort(key=lambda name: name not in sort_metrics)
        overrides = {"clientes": "compradores"} if self._find(wording.BUYING) else {}
        return [overrides.get(name, name) for name in metrics]

    def _dimensions(self) -> tuple[list[str], list[str]]:
        """Return the group-by columns (after "por" or "cada") and the columns to list values of.

        "Produtos" and "clientes" often only introduce a filter, as in "a receita dos clientes VIP".
        """
        any_noun = "|".join(NOUNS.values())
        group_columns = []
        while match := self._find(
            rf"(?:por|cada) (?:{any_noun})(?:(?: e)? (?:{any_noun}))*"
        ):
            for noun_match in re.finditer(rf"\b(?:{any_noun})\b", match[0]):
                group_columns.append(
                    next(
                        c
                        for c, noun in NOUNS.items()
                        if re.fullmatch(noun, noun_match[0])
                    )
                )
            self._take(match[0])

        listing_prefix = rf"(?:(?:^|(?:{wording.LISTING}) )(?:(?:{LINKING_WORDS}) )*|(?:{_SUPERLATIVE}|\d+) )"
        ignored_columns = [
            column
            for column in COUNT_METRIC_BY_ID
            if not self._find(listing_prefix + NOUNS[column])
        ]
        listed_columns = self._take_each(
            {c: noun for c, noun in NOUNS.items() if c not in ignored_columns}
        )
        if not listed_columns and self._find("quem"):
            listed_columns = ["id_cliente"]
        self._take("|".join(NOUNS[column] for column in COUNT_METRIC_BY_ID))
        return group_columns, listed_columns

    def _ranking(
        self, group_columns: list[str], listed_columns: list[str]
    ) -> Ranking | None:
        if not (group_columns or listed_columns):
            return None
        descending = self._take(wording.RANK_DESCENDING)
        if not descending and not self._take(wording.RANK_ASCENDING):
            return None
        limit = DEFAULT_TOP_N
        if limit_match := self._find(r"(?<!_ de )(?<!_ que )\d+(?= _)"):
            limit = int(self._take(limit_match[0])[0])
        return Ranking(
            limit, not descending, tuple(group_columns if listed_columns else ())
        )

    def _require_all_read(self, text_with_nouns: str, has_known_topic: bool) -> None:
        """Reject unknown topics and unparsed words. One after a noun like "marca" is an unknown name."""
        if not has_known_topic:
            message = (
                "Sei responder sobre vendas, clientes, preços e qualidade dos dados."
            )
            raise UnanswerableError("assunto desconhecido", message)
        self._take(rf"{wording.STOP_WORDS}|_\d*")
        if not (unparsed := self._words.replace("_", " ").split()):
            return
        entity_nouns = "|".join(
            NOUNS[c] for c in ("id_produto", "marca", "categoria", "estado", "regiao")
        )
        if re.search(
            rf"\b(?:{entity_nouns})(?: d[aeo])? {unparsed[0]}\b", text_with_nouns
        ):
            raise UnanswerableError(
                "nome desconhecido", f"Não encontrei nos dados: {' '.join(unparsed)}."
            )
        message = f"As tabelas não registram, ou não entendi: {', '.join(unparsed)}."
        raise UnanswerableError("palavras desconhecidas", message)


def parse_question(
    text: str | None, names: Sequence[Name] = (), policy: Policy = DEFAULT_POLICY
) -> ParsedQuestion:
    """Parse a question into a structured query. `names` are the data values it may mention.

    Raises:
        UnanswerableError: If it asks about profit, uses a relative date, or is not fully parsed.
    """
    return _QuestionParser(text or "", policy).read(names)
