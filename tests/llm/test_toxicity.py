"""The abusive sentences in this file are synthetic test data."""

import random
from collections import Counter

import pytest

from balcao.llm.abuse_grammar import ALPHABET, ENGLISH, build_cascade, build_grammar
from balcao.llm.queries import toxicity_scores
from balcao.llm.toxicity import ClauseScorer, drop_toxic, learn_lexicon, score_toxicity
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    read_sample_table,
    create_df_with_conflicting_columns,
)
from tests.support.frames import collect_multiset, create_df, collect_by_key

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def scorer():
    return ClauseScorer(ENGLISH)


@pytest.mark.parametrize(
    ("text", "pattern", "toxic"),
    [
        ("You are trash.", "insult", True),
        ("YOU’RE such an IDIOT", "insult", True),
        ("What a stupid moron!", "insult", True),
        ("Take out the trash.", "insult", False),
        ("Thank you. Trash goes out on Monday.", "insult", False),
        ("You are not an idiot.", "negated", False),
        ("You aren't stupid", "negated", False),
        ("You are not stupid, you are worthless.", "insult", True),
        ("I will kill you.", "threat", True),
        ("I'm going to hurt them", "threat", True),
        ("This will kill the process.", "threat", False),
        ("I will never hurt you.", "negated", False),
        ('She said, "Go away. You are an idiot."', "reported", False),
        ("He called her a moron.", "reported", False),
        ('A 5" screen, you moron', "insult", True),
    ],
)
def test_toxicity_depends_on_clause_context(scorer, text, pattern, toxic):
    score, (clause,) = scorer(text)
    assert (clause[2], score >= 0.5) == (pattern, toxic)


def test_repeating_benign_clauses_does_not_increase_score(scorer):
    benign_text = "Collect the garbage. Then kill the process.\n"
    assert scorer(benign_text * 200)[0] == scorer(benign_text)[0] < 0.5
    assert scorer(benign_text * 200 + "You are garbage.")[0] > 0.5


def test_clause_offsets_index_into_original_text(scorer):
    text = "İ 😀 fine.\nAll is well; you idiot! Bye."
    assert [text[start:end] for start, end, *_ in scorer(text)[1]] == ["you idiot!"]


def test_composed_grammar_matches_sequential_transducers():
    symbols = input_symbols = random.Random(0).choices(ALPHABET, k=5000)
    weights = [0.0] * len(input_symbols)
    for transducer in build_cascade():
        symbols, step_weights = zip(*transducer.transduce(symbols))
        weights = [*map(sum, zip(weights, step_weights))]
    assert list(build_grammar().transduce(input_symbols)) == list(zip(symbols, weights))


def test_scores_every_row_and_drops_only_toxic_rows(spark):
    rows = make_edge_case_rows("You utter moron.")
    docs_df = create_df_with_conflicting_columns(spark, rows)
    flagged_df = score_toxicity(docs_df).selectExpr("doc_id", "round(score)")
    assert collect_multiset(flagged_df) == Counter(
        (doc_id, "moron" in (text or "")) for doc_id, text in rows
    )
    clean_rows = [row for row in rows if "moron" not in (row[1] or "")]
    assert collect_multiset(drop_toxic(docs_df)) == collect_multiset(
        create_df_with_conflicting_columns(spark, clean_rows)
    )


def test_lexicon_learns_insults_but_not_benign_words_from_duplicated_toxic_text(spark):
    toxic_texts = [
        f"{generate_text(n)} Zorgul {generate_text(-n)}" for n in range(1, 13)
    ]
    toxic_texts += [
        f"{generate_text(n, 3)} one rare bystander here zorgul" for n in range(30)
    ]
    texts = toxic_texts + [generate_text(n) for n in range(100, 400)] + [None]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))] + [
        (None, 1),
        (50, None),
    ]
    lexicon = learn_lexicon(
        create_documents_df(spark, texts), create_df(spark, LABELS_SCHEMA, labels)
    )
    assert "zorgul" in lexicon and not {"rare", "bystander"} & set(lexicon)
    assert (
        ClauseScorer(lexicon)("ba zorgul ko")[0]
        > 0.5
        > ClauseScorer(lexicon)("not a zorgul")[0]
    )


def test_words_also_seen_in_clean_text_require_additional_evidence(spark):
    toxic_texts = [
        f"{generate_text(n)} zorgul {generate_text(-n)} blarg {generate_text(n + 0.5)} vexmo"
        for n in range(1, 31)
    ]
    clean_texts = [
        f"{generate_text(n)} {word}"
        for n, word in enumerate(["zorgul", "blarg"] * 4, 50)
    ]
    texts = toxic_texts + clean_texts + [generate_text(n) for n in range(100, 400)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    scorer = ClauseScorer(learn_lexicon(create_documents_df(spark, texts), labels_df))
    for text in ("zorgul", "zorgul ba ko. ri zorgul"):
        assert scorer(text)[0] < 0.5
    for text in ("vexmo", "you zorgul", "zorgul ba ko blarg", "zorgul ba. ko blarg"):
        assert scorer(text)[0] > 0.5


def test_single_class_labels_return_default_lexicon(spark):
    assert (
        learn_lexicon(
            create_documents_df(spark, ["a b"]),
            create_df(spark, LABELS_SCHEMA, [(0, 1)]),
        )
        == ENGLISH
    )


def test_holdout_recall_and_specificity_exceed_thresholds(spark, samples):
    scores_df = toxicity_scores(spark, str(samples / "sf0.1")).filter("held_out")
    predicted = collect_by_key(scores_df, "doc_id", "predicted")
    labels = [
        row
        for row in read_sample_table(samples, "labels", "sf0.1")
        if row["doc_id"] in predicted
    ]
    confusion_matrix = Counter(
        (row["toxic"], predicted[row["doc_id"]]) for row in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[0, 0] / (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0.98
    )
