import os
from collections import Counter

import pytest

from balcao import Tables
from balcao.scratch import materialize
from balcao.streaming.bronze import append_deliveries, summarize_ingested_files
from balcao.streaming.gate import ACCEPTED_SALES, FILE_VALIDATIONS, gate_deliveries
from balcao.streaming.landing import append_once, process_available_batches
from tests.support.frames import collect_multiset, collect_by_key
from tests.support.shop import parse_timestamp, add_load_metadata, sale


def test_bronze_ingests_exactly_once_across_restarts(
    warehouse, landing, land, killed_after_writing
):
    first_load = add_load_metadata(
        0, sale("v1"), sale("v1"), sale(None, None, units=-1)
    )
    second_load = add_load_metadata(1, sale("v1", None))
    assert append_deliveries(warehouse, landing).isEmpty()

    land("vendas_lotes", first_load)
    with killed_after_writing("bronze.vendas_lotes"):
        append_deliveries(warehouse, landing)
    land("vendas_lotes", second_load)
    for _ in range(2):
        bronze_df = append_deliveries(warehouse, landing)

    assert bronze_df.columns[-2:] == ["_arquivo_origem", "_ingerido_em"]
    assert collect_multiset(bronze_df) == Counter(first_load + second_load)
    summary_df = summarize_ingested_files(bronze_df)
    assert collect_by_key(
        summary_df, "arquivo_origem", "linhas", "vendas_distintas", "ultima_venda"
    ) == {
        "load-0.parquet": (3, 1, parse_timestamp("2025-12-20 10:30")),
        "load-1.parquet": (1, 1, None),
    }


def test_populates_missing_ingestion_metadata(warehouse, landing, land):
    land("vendas", [sale("v1")])
    row = append_deliveries(warehouse, landing).first()
    assert row["_arquivo_origem"] == "0" and row["_ingerido_em"] is not None


def test_ingests_files_regardless_of_modification_time(warehouse, landing, land):
    land("vendas_lotes", add_load_metadata(0, sale("fresh")))
    append_deliveries(warehouse, landing)
    land("vendas_lotes", add_load_metadata(1, sale("restored from an archive")))
    os.utime(f"{landing.folder}/1", (1e9, 1e9))
    assert append_deliveries(warehouse, landing).count() == 2


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, warehouse):
    append_once(warehouse["bronze.numbers"], spark.range(1), batch=5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        append_once(warehouse["bronze.numbers"], spark.range(1), batch=0)


def test_quality_gate_rejects_entire_files_and_recovers_from_failure_between_writes(
    spark, warehouse, exports, landing, land, killed_after_writing
):
    tables = Tables.from_exports(spark, exports())
    valid_file_rows = add_load_metadata(
        0, sale("v1"), sale("v1"), sale("v2", product="unregistered"), file="sound"
    )
    invalid_file_rows = add_load_metadata(
        0, sale("v3"), sale("v4", units=0), sale(None), file="spoiled"
    )
    land("vendas_lotes", valid_file_rows + invalid_file_rows)
    for table_name in (FILE_VALIDATIONS, ACCEPTED_SALES):
        with killed_after_writing(table_name):
            gate_deliveries(warehouse, landing, tables)
    later_file_rows = add_load_metadata(1, sale("v5"), file="later")
    land("vendas_lotes", later_file_rows)

    assert sorted(
        collect_multiset(gate_deliveries(warehouse, landing, tables)).elements()
    ) == [
        ("later", 1, 0, "", 0, "ACEITO", 1),
        ("sound", 3, 0, "", 1, "ACEITO", 3),
        ("spoiled", 3, 2, "id_venda_preenchido,quantidade_positiva", 0, "RECUSADO", 0),
    ]
    assert collect_multiset(warehouse[ACCEPTED_SALES].read()) == Counter(
        valid_file_rows + later_file_rows
    )


def test_micro_batches_clean_up_scratch_data(spark, warehouse, landing, land):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    table = warehouse["bronze.vendas"]
    initial_entries = set(os.listdir(checkpoint_dir))
    for i in range(3):
        land("vendas", [sale(f"v{i}")])

    def process_batch(batch_df, batch_id):
        append_once(table, materialize(batch_df), batch_id)
        assert len(set(os.listdir(checkpoint_dir)) - initial_entries) == 1

    process_available_batches(
        landing.read(spark, "vendas"), warehouse, table.name, process_batch
    )
    assert (
        table.read().count() == 3 and set(os.listdir(checkpoint_dir)) == initial_entries
    )
