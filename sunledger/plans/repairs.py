"""Jobs that write readings with normalized DC power units and resampled time series."""

from pyspark.sql import DataFrame

from sunledger.operators import repairs
from sunledger.sources.feeds import Telemetry
from sunledger.sources.warehouse import Warehouse

FACTORS_TABLE = "plant_dc_factors"
CORRECTED_TABLE = "readings_dc_corrected"
SERIES_TABLE = "inverter_series"


def correct_dc_units(warehouse: Warehouse, telemetry: Telemetry) -> DataFrame:
    """Overwrite the per-plant DC factors and corrected readings tables, and return the corrected readings."""
    unparsed = telemetry.unparsed(telemetry.generation_feeds)
    factors = warehouse.replace_table(
        FACTORS_TABLE, repairs.estimate_dc_scale_factors(unparsed)
    )
    return warehouse.replace_table(
        CORRECTED_TABLE, repairs.with_corrected_dc(telemetry.generation(), factors)
    )


def write_resampled_series(warehouse: Warehouse, telemetry: Telemetry) -> DataFrame:
    """Overwrite and return the table of each inverter's power at 15-minute intervals."""
    return warehouse.replace_table(
        SERIES_TABLE, repairs.resample_to_slots(telemetry.generation())
    )
