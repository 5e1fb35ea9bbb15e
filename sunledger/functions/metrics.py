"""Regression metrics as aggregate expressions, so any number of groups can be evaluated in a single pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.columns import LABEL
from sunledger.functions import ColumnOrName, as_column
from sunledger.functions.numbers import has_multiple_values


def residual(
    actual: ColumnOrName = LABEL, predicted: ColumnOrName = "prediction"
) -> Column:
    """Return actual minus predicted, which is positive when the model underpredicts."""
    return as_column(actual) - as_column(predicted)


def mean_squared_error(error: ColumnOrName = "residual") -> Column:
    error = as_column(error)
    return F.avg(error * error)


def rmse(error: ColumnOrName = "residual") -> Column:
    return F.sqrt(mean_squared_error(error))


def r_squared(actual: ColumnOrName = LABEL, error: ColumnOrName = "residual") -> Column:
    """Return R-squared (1 - MSE / variance). It can be negative, and is null if the label is constant."""
    return F.when(
        has_multiple_values(actual),
        1 - F.try_divide(mean_squared_error(error), F.var_pop(actual)),
    )


def row_count(name: str = "row_count") -> Column:
    return F.count("*").alias(name)


def error_summary() -> list[Column]:
    """Return the `row_count`, `bias`, `rmse` and `r2` aggregates. Expects rows with a label and a residual."""
    return [
        row_count(),
        F.avg("residual").alias("bias"),
        rmse().alias("rmse"),
        r_squared().alias("r2"),
    ]
