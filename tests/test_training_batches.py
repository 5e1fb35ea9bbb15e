import numpy as np
from pyspark.sql import functions as F

from sunledger.models import sequence


def test_each_training_batch_is_distributed_across_all_tasks(spark, monkeypatch):
    profile = F.array_repeat(F.lit(1.0), sequence.SLOTS)
    file_counts = []
    daily_df = spark.range(0, 200, numPartitions=4).select(
        F.lit(1).alias("plant_id"),
        F.lit("A").alias("source_key"),
        F.col("id").alias("day_no"),
        *(profile.alias(name) for name in ("history", "sunshine", "usual", "power")),
    )

    def record_file_count(batch_df, weights):
        file_counts.append(batch_df.select(F.input_file_name()).distinct().count())
        return np.zeros_like(weights)

    monkeypatch.setattr(sequence, "_summed_gradient", record_file_count)
    sequence.RecurrentForecaster(epochs=1, batches=2).fit(daily_df)
    assert file_counts == [4, 4]
