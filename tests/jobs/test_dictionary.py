from balcao.jobs.dictionary import gold_data_dictionary
from balcao.plans.declarations import GOLD_TABLES
from tests.support.frames import collect_multiset


def test_data_dictionary_matches_declared_and_stored_schemas(
    spark, warehouse, awkward_exports
):
    entries = collect_multiset(gold_data_dictionary(spark, awkward_exports, warehouse))
    assert entries.total() == 75
    for table in GOLD_TABLES:
        stored_df = warehouse[table.name].read()
        for position, (field, (name, dtype)) in enumerate(
            zip(table.schema, stored_df.dtypes), 1
        ):
            comment = field.metadata["comment"]
            assert (
                comment.strip()
                and stored_df.schema[name].metadata["comment"] == comment
            )
            assert (
                table.short_name,
                name,
                position,
                dtype,
                comment,
                table.comment,
            ) in entries
