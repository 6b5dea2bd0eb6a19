import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from runledger.llm.parcels import PARCEL_SCHEMA, ShuffleRouter, concat_records
from runledger.llm.workers import map_batches
from tests.helpers import collect_multiset


def pack_records(records, router):
    def pack(batches):
        return router.send(
            [column.to_numpy() for column in batch.columns] for batch in batches
        )

    return map_batches(records, pack, PARCEL_SCHEMA)


def random_records(spark, count, num_partitions, tasks):
    return spark.range(count, numPartitions=tasks).select(
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(num_partitions)).alias("part"),
        F.xxhash64("id").alias("value"),
        "id",
    )


@pytest.mark.parametrize(
    "route", [ShuffleRouter(7), ShuffleRouter(7, district=3)], ids=["direct", "relayed"]
)
@pytest.mark.parametrize("count", [0, 5000])
def test_routes_each_record_to_its_partition_exactly_once(spark, route, count):
    def unpack(parcels):
        yield pa.record_batch(list(concat_records(parcels, 2)), ["value", "id"])

    records = random_records(spark, count, route.parts, tasks=4)
    shuffled = route.deliver(
        pack_records(records, route), unpack, "value BIGINT, id BIGINT"
    )
    assert collect_multiset(
        shuffled.select(F.spark_partition_id().alias("part"), "value", "id")
    ) == collect_multiset(records)


def test_records_stay_batched_when_routing_to_a_million_partitions(spark):
    router = ShuffleRouter.to(10**6)
    packed = pack_records(random_records(spark, 200_000, router.parts, tasks=1), router)
    assert tuple(packed.agg(F.count("*"), F.sum("records")).first()) == (1000, 200_000)


def test_coalesces_small_batches():
    batches = ShuffleRouter(4).send((np.arange(4), np.full(4, n)) for n in range(300))
    assert [batch["records"].to_pylist() for batch in batches] == [[256] * 4, [44] * 4]
