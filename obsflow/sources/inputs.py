"""Reader for a directory of input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from obsflow.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables at ``<data_dir>/<table>.parquet``, each a file or a directory.

    Tables are read with their declared schemas. Only those that a job uses need to exist.
    """

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream. The table must be a directory."""
        return self.spark.readStream.schema(SCHEMAS[table]).parquet(self.path(table))

    @property
    def cities(self) -> DataFrame:
        """The tracked cities, unique by name."""
        return self.read("cities")

    @property
    def responses(self) -> DataFrame:
        """The landed response for each weather API request attempt. May contain duplicates."""
        return self.read("api_responses")

    @property
    def feed(self) -> DataFrame:
        """Unvalidated flat readings from the second source. May contain duplicates."""
        return self.read("feed_records")

    @property
    def raw(self) -> DataFrame:
        """An existing raw table, with one reading per city and timestamp."""
        return self.read("raw_observations")

    @property
    def legacy(self) -> DataFrame:
        """A raw table from before apparent temperature and humidity were recorded."""
        return self.read("legacy_observations")

    @property
    def history(self) -> DataFrame:
        """An existing SCD Type 2 history of the city statistics."""
        return self.read("city_stats_history")
