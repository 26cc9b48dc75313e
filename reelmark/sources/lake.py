"""Table definitions and storage paths for the data lake."""

from dataclasses import dataclass, replace
from urllib.parse import quote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reelmark import schemas
from reelmark.sources.ledger import LoadLedger
from reelmark.sources.tables import MonthlyTable, QuarantineTable, SnapshotTable

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


@dataclass(frozen=True)
class Lake:
    """Catalog of the tables under ``root``, which can be on any file system Spark can write to."""

    spark: SparkSession
    root: str

    def bronze(self, dataset_name: str) -> SnapshotTable:
        """Return the latest ingested snapshot of a source dataset, with its source schema."""
        dir_name = f"source_{quote(dataset_name, safe='')}.parquet"
        return SnapshotTable(self.spark, f"{self.root}/{BRONZE}/{dir_name}")

    @property
    def silver_movies(self) -> SnapshotTable:
        """The cleaned movie catalogue export."""
        return replace(
            self._snapshot(f"{SILVER}/movies", schemas.MOVIES), keeps_extras=True
        )

    @property
    def silver_users(self) -> SnapshotTable:
        """The cleaned user export, with ages still stored as unvalidated strings."""
        return replace(
            self._snapshot(f"{SILVER}/users", schemas.RAW_USERS), keeps_extras=True
        )

    @property
    def silver_ratings(self) -> MonthlyTable:
        """Distinct valid ratings. The (user, movie, timestamp) key may not be unique."""
        table = self._monthly(f"{SILVER}/ratings", schemas.RATINGS, "rated_at")
        return replace(table, keeps_extras=True)

    @property
    def gold_movies(self) -> SnapshotTable:
        """The SCD Type 1 movie dimension."""
        return self._snapshot(f"{GOLD}/movies", schemas.GOLD_MOVIES)

    @property
    def gold_users(self) -> SnapshotTable:
        """The SCD Type 2 user dimension."""
        return self._snapshot(f"{GOLD}/users", schemas.USER_VERSIONS)

    @property
    def gold_ratings(self) -> MonthlyTable:
        """The fact table, with one rating per user, movie and timestamp."""
        return self._monthly(f"{GOLD}/ratings", schemas.GOLD_RATINGS, "rated_at")

    @property
    def gold_confirmations(self) -> MonthlyTable:
        """Append-only table of redelivered ratings that were already in the fact table."""
        return self._monthly(f"{GOLD}/confirmations", schemas.GOLD_RATINGS, "rated_at")

    @property
    def ledger(self) -> LoadLedger:
        """The load ledger shared by all layers."""
        return LoadLedger(self.spark, f"{self.root}/ledger")

    def table(self, layer: str, dataset_name: str) -> SnapshotTable | MonthlyTable:
        """Return the silver or gold table for movies, users or ratings."""
        return getattr(self, f"{layer}_{dataset_name}")

    def quarantine(self, name: str) -> QuarantineTable:
        """Return a table of rejected rows, each with a ``reason``."""
        return QuarantineTable(self.spark, f"{self.root}/quarantine/{name}")

    def arrivals(self, name: str) -> QuarantineTable:
        """Return a table of accepted rows as received, including duplicates."""
        return QuarantineTable(self.spark, f"{self.root}/arrivals/{name}")

    def mart(self, name: str, schema: StructType | None = None) -> SnapshotTable:
        """Return the data mart table for a published report or summary."""
        return self._snapshot(f"marts/{name}", schema)

    def monthly_mart(
        self, name: str, schema: StructType, time_column: str
    ) -> MonthlyTable:
        """Return a data mart table partitioned by month."""
        return self._monthly(f"marts/{name}", schema, time_column)

    def _snapshot(self, name: str, schema: StructType | None) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/{name}.parquet", schema)

    def _monthly(self, name: str, schema: StructType, time_column: str) -> MonthlyTable:
        return MonthlyTable(self.spark, f"{self.root}/{name}", schema, time_column)
