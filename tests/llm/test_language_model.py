import math
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from balcao.llm import language_model
from balcao.llm.attention import Network
from balcao.llm.corpus import read_corpus_table
from balcao.llm.queries import attention_scores
from balcao.llm.unigrams import compute_unigram_scores
from balcao.llm.words import TEXT_BYTES_PER_BATCH
from balcao.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    create_df_with_conflicting_columns,
    write_corpus,
)

ROWS = [
    *make_edge_case_rows("  The THE the\tÉ é "),
    *((n, generate_text(n)) for n in range(10, 40)),
]


def tokenize(text):
    return (text or "").encode().lower().split()


def compute_add_one_scores(rows, is_train):
    docs = [(doc_id, [*tokenize(text), None]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, tokens in docs if is_train(doc_id) for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    return Counter(
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            round(
                sum(math.log10((counts[token] + 1) / denominator) for token in tokens),
                4,
            ),
        )
        for doc_id, tokens in docs
    )


def collect_base_scores(rows):
    return Counter(
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            round(row.base_score, 4),
        )
        for row in rows
    )


@pytest.mark.parametrize("common_words", [0, 20])
def test_unigram_scores_match_reference_regardless_of_broadcast_size(
    spark, common_words
):
    scores_df = compute_unigram_scores(
        create_df_with_conflicting_columns(spark, ROWS),
        expr("doc_id > 5"),
        common_words,
    )
    assert collect_base_scores(scores_df.collect()) == compute_add_one_scores(
        ROWS, lambda n: n and n > 5
    )


def test_both_models_fit_on_training_split_and_score_every_row(spark, tmp_path):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    scores = attention_scores(
        spark, write_corpus(tmp_path, documents=(DOCUMENTS_SCHEMA, ROWS))
    ).collect()
    assert collect_base_scores(scores) == compute_add_one_scores(
        ROWS, lambda n: not is_held_out(n)
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and -1e6 < row.score < 0
        for row in scores
    )


def test_arrow_batches_of_long_texts_stay_within_size_limit_in_every_pass(
    spark, tmp_path, monkeypatch
):
    batch_count, oversized_count = (spark.sparkContext.accumulator(0) for _ in range(2))
    df_class = type(spark.range(0))
    text = generate_text("long", 6_000)
    map_in_arrow = df_class.mapInArrow
    max_bytes = TEXT_BYTES_PER_BATCH + 2 * len(text)

    def spy_map_in_arrow(df, func, schema):
        def track_batches(batches):
            for batch in batches:
                batch_count.add(1)
                oversized_count.add(int(batch.nbytes > max_bytes))
                yield batch

        return map_in_arrow(df, lambda batches: func(track_batches(batches)), schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    folder = write_corpus(
        tmp_path, documents=(DOCUMENTS_SCHEMA, [(n, text) for n in range(300)])
    )
    scores = attention_scores(spark, folder).collect()
    assert [row.n_tokens for row in scores] == [6_001] * 300
    assert batch_count.value > 0
    assert oversized_count.value == 0


def test_trained_weights_are_independent_of_arrow_batch_size(spark, ranks):
    def train_weights(batch_size):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        docs_df = create_df_with_conflicting_columns(session, ROWS).coalesce(1)
        return language_model.train(
            language_model.to_subwords(docs_df, ranks), ranks
        ).weights

    assert np.array_equal(train_weights(3), train_weights(1000))


@pytest.mark.parametrize("stride", [1, 12, 16])
def test_skipping_overlap_matches_full_window_log_probabilities(stride):
    rng = np.random.default_rng(0)
    lengths = np.array([1, 3, 4, 5, 16, 17, 2, 3000, *[2] * 200])
    config = language_model.TrainingConfig(stride=stride, classes=8, embedded=20)
    model = language_model.init_model(
        rng.zipf(1.5, 300), np.arange(300) % 2 == 0, config
    )
    ids = rng.integers(300, size=lengths.sum())
    network = Network(model.shape, model.weights)
    full_log_probs = [
        network.log_probabilities(*batch)
        for batch in model.batches(ids, lengths, stride)
    ]
    assert model.log_probabilities(ids, lengths) == pytest.approx(
        np.concatenate(full_log_probs) + model.log_share[ids]
    )


def test_to_subwords_encodes_each_word_and_appends_eos(spark, ranks):
    reference_encoder = tiktoken.Encoding(
        "t", pat_str=".{1,101}", mergeable_ranks=ranks, special_tokens={}
    )
    expected = Counter()
    for doc_id, text in ROWS:
        ids = [
            n
            for word in tokenize(text)
            for n in reference_encoder.encode_ordinary(f" {word.decode()}")
        ]
        expected[doc_id, *ids, language_model.get_eos_id(ranks)] += 1
    encoded_df = language_model.to_subwords(
        create_df_with_conflicting_columns(spark, ROWS).coalesce(2), ranks
    )
    actual = [
        (row.doc_id, *np.frombuffer(row.subwords, "<u2"))
        for row in encoded_df.collect()
    ]
    assert Counter(actual) == expected


def test_next_subword_probabilities_sum_to_one():
    counts = np.random.default_rng(0).zipf(1.5, 300) - 1
    config = language_model.TrainingConfig(classes=8, embedded=20)
    model = language_model.init_model(counts, np.arange(300) % 2 == 0, config)
    sequences = np.array([[7, 8, 9, candidate, 299] for candidate in range(300)])
    probs = np.exp(model.log_probabilities(sequences.ravel(), np.full(300, 5)))
    assert probs.reshape(300, 5)[:, 3].sum() == pytest.approx(1, abs=1e-5)


def test_averaged_model_beats_unigram_baseline_on_held_out_documents(
    spark, samples, ranks
):
    docs_df = read_corpus_table(
        spark, str(samples / "sf0.01"), "documents"
    ).repartition(2, "doc_id")
    encoded_df = materialize(language_model.to_subwords(docs_df, ranks))
    train_df = encoded_df.filter("doc_id % 5 > 0")
    test_df = encoded_df.filter("doc_id % 5 = 0")
    scores_df = language_model.score(test_df, language_model.train(train_df, ranks))

    vocab_size = language_model.get_eos_id(ranks) + 1
    train_counts, test_counts = (
        language_model.count_subwords(df, vocab_size) for df in (train_df, test_df)
    )
    baseline_score = test_counts @ np.log10(
        (train_counts + 0.1) / (train_counts + 0.1).sum()
    )
    assert scores_df.agg(F.sum("score")).first()[0] > 0.97 * baseline_score
