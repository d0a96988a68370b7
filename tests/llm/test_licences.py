import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from balcao.llm.licence_templates import NOTICE_TEMPLATES
from balcao.llm.licences import LicenceScanner, scan_licences
from balcao.llm.queries import licence_scan
from balcao.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    create_df_with_conflicting_columns,
    write_corpus,
)
from tests.support.frames import collect_multiset, get_physical_plan

MIT_WORDS = NOTICE_TEMPLATES[0].text.split()


def find_notices(text):
    return [span for span in LicenceScanner()(text)[1] if span[2].endswith("notice")]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_and_end_positions_match_substring_search(sequences, text):
    automaton = SuffixAutomaton(sequences)
    matches = {
        end: (state, length)
        for end, state, length in automaton.matching_statistics(text)
    }
    for end in range(1, len(text) + 1):
        matching_suffixes = [
            text[n:end] for n in range(end) if any(text[n:end] in s for s in sequences)
        ]
        assert (end in matches) == bool(matching_suffixes)
        if matching_suffixes:
            state, length = matches[end]
            assert length == len(matching_suffixes[0])
            assert automaton.places[state] == [
                (sequence_id, stop)
                for sequence_id, sequence in enumerate(sequences)
                for stop in range(len(sequence) + 1)
                if sequence[:stop].endswith(matching_suffixes[0])
            ]


@pytest.mark.parametrize(
    "template", NOTICE_TEMPLATES, ids=lambda template: template.name
)
def test_notice_in_comment_matches_only_its_own_template(template):
    comment = "\n * ".join(template.text.upper().splitlines())
    (span,) = find_notices(
        f"{generate_text(1, 30)}\n/* {comment} */\n{generate_text(2)}"
    )
    assert (span[0], *span[2:]) == (30, template.name, template.label, 1.0)


def test_matches_are_chained_across_edits_but_not_across_wide_gaps_or_out_of_order():
    (span,) = find_notices(
        " ".join(
            [
                *MIT_WORDS[:20],
                "Acme Ltd",
                *MIT_WORDS[23:50],
                generate_text(1, 15),
                *MIT_WORDS[50:],
            ]
        )
    )
    assert span[0] == 0 and 0.9 < span[-1] < 1
    assert not find_notices(
        " ".join([*MIT_WORDS[:45], generate_text(1, 25), *MIT_WORDS[45:]])
    )
    assert not find_notices(" ".join([*MIT_WORDS[45:], *MIT_WORDS[:45]]))
    assert len(find_notices(" ".join(MIT_WORDS * 3))) == 3


def test_licence_names_are_matched_as_consecutive_words(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "MIT ",
        "mit",
        "Apache-",
        "general public\n",
        "License",
        " license ",
        "_",
        "é",
        "2 ",
    ]
    rows = [(100 + n, "".join(rng.choices(fragments, k=40))) for n in range(200)]
    rows += make_edge_case_rows(
        " ".join(template.text for template in NOTICE_TEMPLATES)
    )
    labels_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }

    expected = Counter()
    for doc_id, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        matches = {
            start: label
            for name, label in labels_by_name.items()
            for start in range(len(words))
            if words[start : start + name.count(" ") + 1] == name.split()
        }
        offset_range = min(matches, default=None), max(matches, default=None)
        expected[
            doc_id,
            len(words),
            len(matches),
            *offset_range,
            ",".join(sorted({*matches.values()})),
        ] += 1

    results = licence_scan(
        spark, write_corpus(tmp_path, documents=(DOCUMENTS_SCHEMA, rows))
    ).collect()
    assert Counter(row[:6] for row in results) == expected
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in results
    )
    (row_with_notices,) = (row for row in results if row.doc_id == 5)
    assert row_with_notices.labels == "apache,bsd,gpl,isc,mit,mpl,unlicense"


def test_scan_ignores_extra_columns_and_does_not_shuffle(spark):
    scan_df = scan_licences(
        create_df_with_conflicting_columns(spark, [(1, "Licensed under CC BY-NC 4.0.")])
    )
    assert collect_multiset(scan_df.selectExpr("n_words", "spans[0].label")) == Counter(
        [(7, "cc-by-nc")]
    )
    assert "Exchange" not in get_physical_plan(scan_df)
