"""Queries that run each corpus operator on a full table, with output easy to store and compare.

Each query takes a SparkSession and a folder containing the tables it needs: `documents.parquet`,
`labels.parquet`, `benchmark.parquet`, `pages.parquet` or `embeddings.parquet`. Large output values
are replaced with hash digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from balcao.llm import bpe, language_model, toxicity, warc
from balcao.llm.batches import batches_of_size
from balcao.llm.corpus import in_fold, read_corpus_table
from balcao.llm.credentials import CREDENTIAL_PATTERNS, STRONG_PATTERNS, find_secrets
from balcao.llm.decontamination import flag_contamination
from balcao.llm.licence_templates import COMMON_NAME_TEMPLATES
from balcao.llm.licences import scan_licences
from balcao.llm.neighbours import nearest_neighbours
from balcao.llm.quality import score_quality
from balcao.llm.simhash import near_duplicate_groups
from balcao.llm.unigrams import compute_unigram_scores
from balcao.llm.vocabulary import load_ranks
from balcao.llm.words import TEXT_BYTES_PER_BATCH
from balcao.scratch import materialize, create_scratch_folder

# Holdout splits as (held-out fold index, number of folds).
_CLASSIFIER_FOLD = 0, 5
_LANGUAGE_MODEL_FOLD = 2, 7
# Set below 0.5 because dropping good text costs more than keeping some low-quality text.
QUALITY_THRESHOLD = 0.3


def load_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Load `doc_id` and `label` (from `label_col`), excluding the held-out fold."""
    labels_df = read_corpus_table(spark, folder, "labels").filter(
        ~in_fold(*_CLASSIFIER_FOLD)
    )
    return labels_df.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    is_held_out = in_fold(*_CLASSIFIER_FOLD).alias("held_out")
    return scored_df.select("doc_id", is_held_out, "score", predicted, *extra_cols)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of strong-pattern matches.

    Strong-pattern spans cover the full match, so an assignment's span starts at the variable name.
    """
    strong_kinds = [pattern.kind for pattern in STRONG_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_span(span: Column) -> Column:
        start = when(span["kind"].isin(strong_kinds), span["lead_start"]).otherwise(
            span["start"]
        )
        order = array_position(
            lit([pattern.kind for pattern in CREDENTIAL_PATTERNS]), span["kind"]
        )
        location = concat_ws(":", span["kind"], start, span["end"])
        return struct(
            start.alias("start"), order.alias("order"), location.alias("place")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_span))["place"], ",")

    return find_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(F.filter("spans", lambda span: span["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def attention_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and a unigram baseline."""
    docs_df = read_corpus_table(spark, folder, "documents")
    ranks = load_ranks()
    is_held_out = in_fold(*_LANGUAGE_MODEL_FOLD)
    with batches_of_size(spark, TEXT_BYTES_PER_BATCH):
        encoded_df = materialize(language_model.to_subwords(docs_df, ranks))
        model = language_model.train(encoded_df.filter(~is_held_out), ranks)
        scored_df = language_model.score(encoded_df, model)
        version_scores_df = materialize(
            scored_df.drop("doc_id").dropDuplicates(["version"])
        )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return (
        compute_unigram_scores(docs_df, ~is_held_out)
        .join(version_scores_df, "version")
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            *count_cols,
            "base_score",
            "score",
            "n_subwords",
        )
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document toxicity using the grammar and an insult lexicon learned from the labels."""
    docs_df = read_corpus_table(spark, folder, "documents")
    lexicon = toxicity.learn_lexicon(
        docs_df, load_training_labels(spark, folder, "toxic")
    )
    scored_df = toxicity.score_toxicity(docs_df, lexicon)
    return _select_predictions(
        scored_df, toxicity.TOXICITY_THRESHOLD, size("clauses").alias("n_clauses")
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new WARC archive, read it back and return each record's metadata."""
    archive_path = create_scratch_folder(spark)
    warc.write_archive(read_corpus_table(spark, folder, "pages"), archive_path)
    return warc.read_records(spark, archive_path).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one with an id divisible by 50."""
    vectors_df = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        read_corpus_table(spark, folder, "documents"), load_ranks(), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing benchmark text, with the amount of overlap and matching items."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs_df, benchmark_df)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences, common licence name positions and best template coverage."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    common_names = [template.name for template in COMMON_NAME_TEMPLATES]
    common_spans = F.filter("spans", lambda span: span["template"].isin(common_names))
    return scan_licences(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(common_spans).cast("long").alias("n_base"),
        array_min(common_spans["start"]).alias("first_word"),
        array_max(common_spans["start"]).alias("last_word"),
        format_labels(common_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train boosted trees on the labels and predict each document's probability of high quality."""
    labels_df = load_training_labels(spark, folder, "quality")
    scored_df = score_quality(read_corpus_table(spark, folder, "documents"), labels_df)
    return _select_predictions(scored_df, QUALITY_THRESHOLD)
