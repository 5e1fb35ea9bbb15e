"""Day-ahead forecasts for every inverter from one recurrent network shared by the fleet.

Spark aggregates the readings into one fixed-size row per inverter and day, and adds lag features from earlier
days. The days are hash-partitioned into batches. In each training step, tasks compute partial gradients for
one batch and Spark sums them, so the trained network does not depend on the number of tasks or cores.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.columns import INVERTER_KEY, LABEL, PLANT_TIME_KEY, READING_KEY
from sunledger.errors import NotEnoughDataError
from sunledger.functions.metrics import residual, rmse, row_count
from sunledger.functions.numbers import finite_or_null, is_finite, all_not_null
from sunledger.functions.times import (
    DAY,
    REPORT_INTERVAL,
    period_number,
    second_of_day,
    shift_time,
)
from sunledger.models.kernels import gru
from sunledger.operators.lookups import LookupTable
from sunledger.session import checkpoint, materialize_as_parquet

SLOTS = DAY // REPORT_INTERVAL

# An active day has at least this fraction of the busiest day's reports. Days caused by clock errors have fewer.
WORKING_DAY_SHARE = 0.02

# Minimum plant power, in kW summed over the compared slots, needed to scale an inverter relative to its plant.
MIN_COMPARED_POWER = 1.0

_DAYS_PER_GRADIENT = 1024

log = logging.getLogger(__name__)


def daily_profiles(raw_df: DataFrame) -> DataFrame:
    """Return mean `power` and `sunshine` per slot for each inverter and `day_no`, with nulls for missing slots.

    `slots` counts the slots with power and `readings` counts all readings. `misdated` counts readings timestamped
    more than a day after their arrival; these come from clock errors and are excluded from the means.
    """
    is_misdated = F.coalesce(F.col("ts") > shift_time("received_at", DAY), F.lit(False))
    slot = F.floor(second_of_day("ts") / REPORT_INTERVAL).cast("int").alias("slot")
    slots_df = (
        raw_df.where(all_not_null(*READING_KEY) & is_finite(LABEL))
        .groupBy(*INVERTER_KEY, period_number("ts", DAY).alias("day_no"), slot)
        .agg(
            F.avg(F.when(~is_misdated, F.col(LABEL))).cast("float").alias("power"),
            F.avg(F.when(~is_misdated, finite_or_null("irradiation")))
            .cast("float")
            .alias("sunshine"),
            row_count("readings"),
            F.count_if(is_misdated).alias("misdated"),
        )
    )
    daily_df = slots_df.groupBy(*INVERTER_KEY, "day_no").agg(
        F.sort_array(F.collect_list(F.struct("slot", "power", "sunshine"))).alias(
            "reports"
        ),
        F.count("power").alias("slots"),
        F.sum("readings").alias("readings"),
        F.sum("misdated").alias("misdated"),
    )
    return daily_df.select(
        "*", _pad_missing_slots("power"), _pad_missing_slots("sunshine")
    ).drop("reports")


def _null_array(length: int | Column) -> Column:
    return F.array_repeat(F.lit(None).cast("float"), length)


def _pad_missing_slots(field: str) -> Column:
    """Extract a field from the day's sorted `reports` (at most one per slot), padding missing slots with nulls."""
    reports = F.col("reports")

    def pad_report(report: Column, index: Column) -> Column:
        previous_slot = F.coalesce(F.get(reports, index - 1).slot, F.lit(-1))
        return F.concat(
            _null_array(report.slot - previous_slot - 1), F.array(report[field])
        )

    trailing_nulls = _null_array(SLOTS - 1 - F.element_at(reports, -1).slot)
    return F.concat(F.flatten(F.transform(reports, pad_report)), trailing_nulls).alias(
        field
    )


def with_history(profiles_df: DataFrame, recent_days: int) -> DataFrame:
    """Add history features, keeping only days for which the inverter has an earlier profile of any age.

    `history` concatenates the profiles of the last `recent_days` reporting days, newest first, and `sunshine` is
    taken from the newest. `usual` is the mean profile of all earlier days, and `history_age_days` is the time since
    the last of them. The window holds one row per calendar day, regardless of reporting frequency.
    """
    by_day = Window.partitionBy(*INVERTER_KEY).orderBy("day_no")
    prior_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    lagged = (
        F.coalesce(F.lag("power", lag).over(by_day), _null_array(SLOTS))
        for lag in range(1, recent_days + 1)
    )
    history_df = profiles_df.select(
        *INVERTER_KEY,
        "day_no",
        "power",
        F.concat(*lagged).alias("history"),
        F.lag("sunshine").over(by_day).alias("sunshine"),
        F.array(
            *(F.avg(F.col("power")[slot]).over(prior_days) for slot in range(SLOTS))
        ).alias("usual"),
        (F.col("day_no") - F.lag("day_no").over(by_day)).alias("history_age_days"),
    )
    return history_df.where(all_not_null("history_age_days"))


@dataclass(frozen=True)
class RecurrentForecaster:
    """Hyperparameters and training loop for the recurrent network.

    The inputs are the sequence of an inverter's last `recent_days` reporting days and the mean of all earlier days.
    Training takes one step per batch and runs for `epochs` passes over all days.
    """

    recent_days: int = 7
    epochs: int = 4
    batches: int = 6
    learning_rate: float = 0.02
    seed: int = 42

    def fit(self, days: DataFrame) -> np.ndarray:
        """Train on the output of `with_history` and return the network's weights."""
        batch_id = F.pmod(
            F.xxhash64(*INVERTER_KEY, "day_no", F.lit(self.seed)), self.batches
        ).alias("batch")
        # Each step reads one batch, so writing a batch to a single file would limit the step to one core.
        batched_df = materialize_as_parquet(
            days.select("history", "sunshine", "usual", "power", batch_id),
            ["batch"],
            spread=True,
        )
        batch_sizes = sorted(batched_df.groupBy("batch").count().collect())
        if not batch_sizes:
            raise NotEnoughDataError(
                "No inverter has two days to train the network on."
            )
        optimiser = gru.Adam(gru.initial_weights(self.seed))
        steps = batch_sizes * self.epochs
        for step, (batch, batch_size) in enumerate(steps):
            gradient = (
                _summed_gradient(
                    batched_df.where(F.col("batch") == batch), optimiser.weights
                )
                / batch_size
            )
            optimiser.step(gradient, self.learning_rate * (1 - step / len(steps)))
        return optimiser.weights


def _summed_gradient(days: DataFrame, weights: np.ndarray) -> np.ndarray:
    def sum_partition_gradients(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(weights)
        for pdf in pdfs:
            for start in range(0, len(pdf), _DAYS_PER_GRADIENT):
                chunk = pdf[start : start + _DAYS_PER_GRADIENT]
                encoded = gru.encode(chunk.history, chunk.sunshine, chunk.usual)
                total += (
                    len(chunk)
                    * gru.loss_and_gradient(weights, encoded, gru.matrix(chunk.power))[
                        1
                    ]
                )
        yield pd.DataFrame({"place": np.arange(len(total)), "slope": total})

    gradient_df = (
        days.mapInPandas(sum_partition_gradients, "place long, slope double")
        .groupBy("place")
        .sum("slope")
    )
    return np.array([component for _, component in sorted(gradient_df.collect())])


def forecast_slots(days: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return one row per day and slot with `forecast_ac_power` (null if the inverter never reported that slot
    before), the measured `ac_power` if available, and the slot's `recent` power values, newest first.
    """

    @F.pandas_udf("array<double>")
    def forecast(
        history: pd.Series, irradiation: pd.Series, mean_profile: pd.Series
    ) -> pd.Series:
        return pd.Series(
            list(gru.forecast(weights, gru.encode(history, irradiation, mean_profile)))
        )

    slot, history = F.col("slot"), F.col("history")
    recent = F.transform(
        F.sequence(slot, F.size(history) - 1, F.lit(SLOTS)),
        lambda index: history[index],
    )
    return (
        days.withColumn("forecast", forecast("history", "sunshine", "usual"))
        .select("*", F.posexplode("forecast").alias("slot", "value"))
        .select(
            *INVERTER_KEY,
            F.timestamp_seconds(F.col("day_no") * DAY + slot * REPORT_INTERVAL).alias(
                "ts"
            ),
            F.when(all_not_null(F.col("usual")[slot]), F.col("value")).alias(
                "forecast_ac_power"
            ),
            "history_age_days",
            F.col("power")[slot].alias(LABEL),
            F.array_compact(recent).alias("recent"),
        )
    )


def _find_last_active_day(profiles_df: DataFrame) -> int:
    """Return the last day with enough fleet-wide reports to count as active. A single reading never qualifies."""
    counts_df = checkpoint(
        profiles_df.groupBy("day_no").agg(F.sum("slots").alias("slots"))
    )
    min_slots = max(
        2, WORKING_DAY_SHARE * (counts_df.agg(F.max("slots")).first()[0] or 0)
    )
    day_no = (
        counts_df.where(F.col("slots") >= min_slots).agg(F.max("day_no")).first()[0]
    )
    if day_no is None:
        raise NotEnoughDataError("There is no day with readings to forecast from.")
    return day_no


def _to_epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def _forecast_day(
    profiles_df: DataFrame, day_no: int, forecaster: RecurrentForecaster
) -> DataFrame:
    """Forecast one day's slots. `method` is "network", or "history_mean" if there is no earlier training data."""
    history_df = checkpoint(with_history(profiles_df, forecaster.recent_days))
    train_df = history_df.where(F.col("day_no") < day_no)
    if train_df.isEmpty():
        weights = gru.initial_weights(forecaster.seed)
        method = "history_mean"
    else:
        weights = forecaster.fit(train_df)
        method = "network"
    return forecast_slots(
        history_df.where(F.col("day_no") == day_no), weights
    ).withColumn("method", F.lit(method))


def _impute_from_plant_mean(slots_df: DataFrame) -> DataFrame:
    """Fill missing forecasts with the plant's mean for the slot, scaled by the inverter's relative output."""
    forecast = F.col("forecast_ac_power")
    plant_mean = F.col("plant_power")
    lookup = LookupTable(
        slots_df.groupBy(*PLANT_TIME_KEY).agg(F.avg(forecast).alias("plant_power")),
        PLANT_TIME_KEY,
    )
    by_inverter = Window.partitionBy(*INVERTER_KEY)
    plant_sum = F.sum(F.when(all_not_null(forecast), plant_mean)).over(by_inverter)
    inverter_sum = F.sum(forecast).over(by_inverter)
    scale = F.when(
        (plant_sum >= MIN_COMPARED_POWER) & (inverter_sum > 0), inverter_sum / plant_sum
    ).otherwise(1.0)
    method = (
        F.when(all_not_null(forecast), F.col("method"))
        .when(all_not_null(plant_mean), "plant_profile")
        .otherwise("none")
    )
    return lookup.join_to(slots_df).withColumns(
        {
            "forecast_ac_power": F.coalesce(forecast, scale * plant_mean),
            "method": method,
        }
    )


def next_day_forecast(
    raw_df: DataFrame,
    forecaster: RecurrentForecaster = RecurrentForecaster(),
    day: date | None = None,
) -> DataFrame:
    """Forecast AC power in each slot of `day` for every inverter that reported at any time before it.

    `day` defaults to the day after the fleet's last active day. `method` gives the source of each value:
    "network" or "history_mean" for the inverter's own history, "plant_profile" for a slot that it never reported,
    and "none", with a null forecast, if no inverter in its plant did. `history_age_days` is the time since its
    last report. `unused_readings` counts readings that are misdated, or dated on or after `day`; the fleet-wide
    total is logged.
    """
    profiles_df = checkpoint(daily_profiles(raw_df))
    day_no = (
        _find_last_active_day(profiles_df) + 1 if day is None else _to_epoch_day(day)
    )
    is_past = (F.col("day_no") < day_no) & (F.col("slots") > 0)
    unused_count = F.sum(
        F.when(is_past, F.col("misdated")).otherwise(F.col("readings"))
    ).alias("unused_readings")
    if total_unused := profiles_df.agg(unused_count).first()[0]:
        log.warning(
            "%d readings are misdated or not before the forecast day, and are not used",
            total_unused,
        )

    inverters_df = (
        profiles_df.groupBy(*INVERTER_KEY)
        .agg(unused_count, F.bool_or(is_past).alias("has_past"))
        .where("has_past")
    )
    target_df = inverters_df.select(
        *INVERTER_KEY, F.lit(day_no).cast("long").alias("day_no")
    )
    slots_df = _forecast_day(
        profiles_df.where(is_past).unionByName(target_df, allowMissingColumns=True),
        day_no,
        forecaster,
    )
    columns = [*INVERTER_KEY, "ts", "forecast_ac_power", "method", "history_age_days"]
    imputed_df = _impute_from_plant_mean(checkpoint(slots_df.select(*columns)))
    return imputed_df.join(inverters_df, list(INVERTER_KEY)).select(
        *columns, "unused_readings"
    )


def backtest(
    raw_df: DataFrame,
    forecaster: RecurrentForecaster = RecurrentForecaster(),
    day: date | None = None,
) -> DataFrame:
    """Hold out `day` (by default the fleet's last active day) and return the per-plant RMSE of the network and
    two naive baselines: the slot's last reported power, and its average over the recent days.

    All three are evaluated on the slots that have a recent power value. `network_rmse` is null if there is no
    earlier training data.
    """
    profiles_df = checkpoint(daily_profiles(raw_df).where(F.col("slots") > 0))
    recent = F.col("recent")
    forecasts = {
        "network_rmse": F.when(
            F.col("method") == "network", F.col("forecast_ac_power")
        ),
        "persistence_rmse": recent[0].cast("double"),
        "average_rmse": F.aggregate(recent, F.lit(0.0), lambda acc, power: acc + power)
        / F.size(recent),
    }
    metrics = (
        rmse(residual(predicted=forecast)).alias(name)
        for name, forecast in forecasts.items()
    )
    return (
        _forecast_day(
            profiles_df,
            _find_last_active_day(profiles_df) if day is None else _to_epoch_day(day),
            forecaster,
        )
        .where(all_not_null(LABEL) & (F.size(recent) > 0))
        .groupBy("plant_id")
        .agg(row_count("compared_slots"), *metrics)
    )
