"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage takes a session, the previous stage's output, and the corpus directory. Every result is
written to Parquet and read back, so losing an executor recomputes only part of one stage.

All stages but the last preserve every column, regardless of name or null values. Texts are
processed in full, and null text is treated as empty. Near-duplicate removal also deduplicates
repeated rows, keeping the smallest ID, with nulls last. Empty input produces an empty result.
"""

import argparse
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from balcao import Warehouse, build_session
from balcao.llm import bpe
from balcao.llm.corpus import read_corpus_table
from balcao.llm.credentials import redact_secrets
from balcao.llm.decontamination import drop_contaminated
from balcao.llm.queries import load_training_labels
from balcao.llm.simhash import drop_near_duplicates
from balcao.llm.toxicity import drop_toxic, learn_lexicon
from balcao.llm.vocabulary import load_ranks
from balcao.scratch import scratch_step


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn a lexicon from the corpus labels and drop toxic documents. Empty texts are kept."""
    return drop_toxic(
        docs, learn_lexicon(docs, load_training_labels(spark, sf_dir, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars` for redacted documents. No documents are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count, and the SHA-256 of its decoded bytes."""
    return bpe.encode(docs, load_ranks(), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    warehouse: Warehouse | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all stages on `documents.parquet` in `sf_dir`, and return the final stage's output.

    Each output is saved as the table `corpus.<stage>`. Without a warehouse, the tables last only
    until the application ends. Reusing a `run_id` with the same directory resumes after the last
    completed stage.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    properties = {"run": run_id or uuid.uuid4().hex, "input": str(sf_dir)}
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        table = warehouse[f"corpus.{name}"]
        version = table.current()
        if version is None or version.notes != properties:
            with scratch_step():
                version = table.publish(
                    table.stage(stage_fn(spark, docs, sf_dir), notes=properties)
                )
        docs = table.read(version)
        properties = properties | {"input": version.folders[0]}
    return docs


def count_documents_by_stage(sf_dir: str, warehouse: Warehouse) -> dict[str, int]:
    """Return the input document count and each stage's output count for a completed run."""
    input_count = read_corpus_table(warehouse.spark, sf_dir, "documents").count()
    stage_counts = {
        name: warehouse[f"corpus.{name}"].read().count() for name, _ in STAGES
    }
    return {"documents": input_count} | stage_counts


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline, writing to a warehouse, and print the document count for each stage."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("--source", required=True, help="the corpus folder")
    parser.add_argument(
        "--warehouse", required=True, help="where the stages' results are kept"
    )
    parser.add_argument("--run-id", help="repeat it to resume a stopped run")
    options = parser.parse_args(arguments)
    warehouse = Warehouse(spark or build_session(), options.warehouse)
    run(warehouse.spark, options.source, warehouse, options.run_id)
    print(json.dumps(count_documents_by_stage(options.source, warehouse)))


if __name__ == "__main__":
    main()
