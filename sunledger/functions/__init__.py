"""Column expressions. All use built-in Spark functions, so they stay within whole-stage codegen."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quote_column_names(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names so that file headers with special characters can be selected safely."""
    return ["`" + name.replace("`", "``") + "`" for name in names]
