"""The warehouse: an output location and the catalog database for its tables."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from sunledger.errors import ConfigurationError, MissingInputError
from sunledger.session import make_unique_path
from sunledger.sources import files

DEFAULT_DATABASE = "sunledger"


@dataclass
class Warehouse:
    """Storage for all job output and state under `root`.

    Catalog tables are external Parquet tables in `<root>/tables`. Files left by an interrupted run therefore
    never block the next run, and a session without a persistent catalog can re-register the tables.
    """

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE

    def __post_init__(self) -> None:
        # Qualify the path, or the catalog would resolve a relative location against its own directory.
        self.root = files.qualify_path(self.spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the shared directory, with a unique database name."""
        return cls(
            spark,
            make_unique_path(spark, "warehouse"),
            f"{DEFAULT_DATABASE}_{uuid.uuid4().hex}",
        )

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def table_path(self, name: str) -> str:
        return self.path("tables", name)

    def export_path(self, name: str) -> str:
        return self.path("exports", name)

    def report_path(self, name: str) -> str:
        return self.path("report", name)

    def model_path(self, name: str) -> str:
        return self.path("models", name)

    def state_path(self, *parts: str) -> str:
        """Return a path for the state that jobs need to resume."""
        return self.path("state", *parts)

    def replace_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an entire catalog table and return the saved table."""
        self._claim_database()
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = (
            files.get_overwrite_writer(df)
            .format("parquet")
            .option("path", self.table_path(name))
        )
        writer.partitionBy(*partition_by).saveAsTable(self._qualified(name))
        return self.spark.table(self._qualified(name))

    def table(self, name: str) -> DataFrame:
        """Read a table, registering it from its files first if it is not in the catalog."""
        location = self.table_path(name)
        qualified_name = self._qualified(name)
        catalog = self.spark.catalog
        if not files.is_complete(self.spark, location):
            raise MissingInputError(
                f"No finished table {name} at {location}. Run the stage that writes it."
            )
        self._claim_database()
        if not catalog.tableExists(qualified_name):
            catalog.createTable(qualified_name, path=location, source="parquet")
            if any(
                column.isPartition for column in catalog.listColumns(qualified_name)
            ):
                catalog.recoverPartitions(qualified_name)
        return self.spark.table(qualified_name)

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _claim_database(self) -> None:
        """Create the database if needed and validate its location to protect other warehouses' tables."""
        location = self.path("tables")
        create_sql = (
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location"
        )
        self.spark.sql(create_sql, args={"name": self.database, "location": location})
        db_location = unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        if files.qualify_path(self.spark, db_location) != location:
            raise ConfigurationError(
                f"Database {self.database} belongs to {db_location}. Use another for {self.root}."
            )
