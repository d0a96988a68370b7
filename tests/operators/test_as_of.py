import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql.functions import spark_partition_id

from balcao.operators.as_of import as_of_join
from tests.support.frames import create_df, collect_by_key


def test_as_of_join_matches_latest_state_and_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def generate_event():
        key = rng.choice([0, rng.randrange(1, 200)])
        return key, datetime(2026, 1, 1) + timedelta(minutes=20 * rng.randrange(900))

    facts = [(fact_id, *generate_event()) for fact_id in range(3000)]
    states = {generate_event(): rng.choice([None, *range(9)]) for _ in range(400)}
    state_rows = [(*event, price) for event, price in states.items()]
    joined_df = as_of_join(
        create_df(session, "id int, key int, time timestamp_ntz", facts),
        create_df(session, "key int, time timestamp_ntz, price int", state_rows),
        ["key"],
        "time",
    )

    def get_price_as_of(key, time):
        return states.get(
            max((e for e in states if e[0] == key and e[1] <= time), default=None)
        )

    assert collect_by_key(joined_df, "id", "price") == {
        fact_id: get_price_as_of(*fact) for fact_id, *fact in facts
    }
    joined_rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in joined_rows).values()) < 3000 / 4
