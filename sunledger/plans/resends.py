"""Maintain one current row per inverter and timestamp by upserting corrections and backfills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.functions.numbers import all_not_null
from sunledger.operators.lookups import KeyBloomFilter
from sunledger.session import checkpoint, run_concurrently
from sunledger.sources.feeds import GENERATION_SCHEMA
from sunledger.sources.tables import (
    DATE_PARTITION,
    BatchTable,
    PartitionedTable,
    date_partition,
)
from sunledger.sources.warehouse import Warehouse

KEY = ("plant_id", "source_key", "ts")

# Deduplication keeps the greatest row by these columns, in this order. Null sorts lowest and NaN highest.
PRECEDENCE_COLUMNS = ("received_at", "ac_power", "dc_power")

CURRENT_SCHEMA = (
    "plant_id bigint, source_key string, ts timestamp, dc_power double, ac_power double, "
    "received_at timestamp, outcome string"
)
INITIAL_DELIVERY = 0


def deduplicate_by_precedence(generation: DataFrame) -> DataFrame:
    """Keep the highest-precedence row per non-null key. Partial aggregation reduces duplicates before the shuffle."""
    valid_rows = generation.filter(all_not_null(*KEY))
    return (
        valid_rows.groupBy(*KEY)
        .agg(F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("best"))
        .select(*KEY, "best.*")
    )


def merge_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming rows, updating an existing row only if the incoming one was received later.

    Both inputs must have one row per key. Unchanged rows keep their `outcome`, so the merge is idempotent.
    """
    old, new = F.col("old"), F.col("new")
    merged_row = (
        F.when(old.isNull(), new.withField("outcome", F.lit("inserted")))
        .when(
            new.received_at > old.received_at,
            new.withField("outcome", F.lit("updated")),
        )
        .otherwise(old)
    )
    return (
        existing.select(*KEY, F.struct(*PRECEDENCE_COLUMNS, "outcome").alias("old"))
        .join(
            incoming.select(*KEY, F.struct(*PRECEDENCE_COLUMNS).alias("new")),
            list(KEY),
            "full",
        )
        .select(*KEY, merged_row.alias("winner"))
        .select(*KEY, "winner.*")
    )


class CurrentReadings:
    """The date-partitioned table of current readings, plus a quarantine table for rows with a null key column."""

    def __init__(self, warehouse: Warehouse):
        spark = warehouse.spark
        table_path = warehouse.table_path
        self.table = PartitionedTable.by_date(
            spark, table_path("readings_current"), CURRENT_SCHEMA
        )
        self.quarantine = BatchTable(
            spark, table_path("readings_keyless"), f"{GENERATION_SCHEMA}, feed string"
        )

    def initialize(self, generation: DataFrame) -> None:
        """Overwrite the table with the deduplicated initial load."""
        writes = [
            lambda: self.table.replace(
                deduplicate_by_precedence(generation).withColumn(
                    "outcome", F.lit("kept")
                )
            ),
            lambda: self.quarantine.write(
                INITIAL_DELIVERY, generation.filter(~all_not_null(*KEY))
            ),
        ]
        run_concurrently(self.table.spark, lambda write: write(), writes)

    def merge(
        self, resends: DataFrame, delivery_no: int = INITIAL_DELIVERY + 1
    ) -> None:
        """Upsert one numbered batch of resent readings, rewriting only the affected date partitions.

        Only existing rows that match a Bloom filter of the incoming keys are shuffled for the join; the rest are copied.
        """
        self.quarantine.write(delivery_no, resends.filter(~all_not_null(*KEY)))
        schema = StructType.fromDDL(CURRENT_SCHEMA)
        incoming = checkpoint(
            deduplicate_by_precedence(
                resends.withColumns({k: F.col(k).cast(schema[k].dataType) for k in KEY})
            )
        )
        bloom_filter = KeyBloomFilter(incoming, KEY)

        def upsert(existing: DataFrame) -> DataFrame:
            possible_matches, unmatched = bloom_filter.divide(existing)
            merged = merge_rows(possible_matches, incoming).withColumn(
                DATE_PARTITION, date_partition()
            )
            return unmatched.unionByName(
                merged.hint("rebalance", DATE_PARTITION).drop(DATE_PARTITION)
            )

        self.table.merge(incoming, upsert, clustered=True)
