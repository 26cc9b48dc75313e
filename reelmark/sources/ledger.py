"""Append-only load ledger used to track high-water marks."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark import schemas
from reelmark.functions.times import to_naive_utc
from reelmark.operators.cleaning import align_to_schema
from reelmark.operators.incremental import (
    BatchStats,
    get_ledger_entries,
    get_high_water_mark,
    format_high_water_mark,
)
from reelmark.runtime.filesystem import read_or_empty
from reelmark.runtime.session import local_frame
from reelmark.sources.files import SUCCESS_MARKER_KEY, append_parquet
from reelmark.sources.tables import SnapshotTable

# Layer name for entries that mark a gold load as rolled back.
ROLLBACK_LAYER = "gold_rollback"


@dataclass(frozen=True)
class LoadLedger:
    """Load log with one row per layer, dataset and loaded period.

    Data and ledger cannot be committed atomically. Loads write their data first and are
    idempotent, so a failure between the two writes only causes a harmless replay.
    Entries are appended to the latest version directory, and compaction creates a new version.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all entries. A missing ledger reads as empty; an unreadable one raises."""
        return read_or_empty(
            self.spark, self.folder(), schemas.LEDGER, recursiveFileLookup="true"
        )

    def in_force(self) -> DataFrame:
        """Read the active entries, excluding gold loads that were rolled back."""
        entries_df = self.read()
        rollbacks_df = entries_df.where(F.col("layer") == ROLLBACK_LAYER).withColumn(
            "layer", F.lit("gold")
        )
        return entries_df.join(rollbacks_df, ["layer", "load_id"], "left_anti").select(
            entries_df.columns
        )

    def mark(self, layer: str, dataset_name: str) -> datetime | None:
        """Return the high-water mark of the active entries for a layer and dataset."""
        return get_high_water_mark(self.in_force(), layer, dataset_name)

    def last_period(self, layer: str, dataset_name: str) -> datetime | None:
        """Return the latest ``period_end`` of the active entries for a layer and dataset."""
        return (
            get_ledger_entries(self.in_force(), layer, dataset_name)
            .agg(F.max("period_end"))
            .first()[0]
        )

    def has_load(self, layer: str, dataset_name: str, load_id: str) -> bool:
        """Return whether a load has been logged, which implies all its data was written."""
        return bool(self._logged_periods(layer, dataset_name, load_id))

    def append(
        self,
        layer: str,
        dataset_name: str,
        batch_stats: Sequence[BatchStats],
        run_time: datetime,
        load_id: str,
    ) -> None:
        """Log a load's periods after its data is written. Retries skip periods already logged."""
        run_time_utc = to_naive_utc(run_time)
        logged_periods = self._logged_periods(layer, dataset_name, load_id)
        entries = [
            (
                layer,
                dataset_name,
                format_high_water_mark(stats.max_value),
                stats.records,
                run_time_utc,
                stats.period_end,
                load_id,
            )
            for stats in batch_stats
            if stats.period_end not in logged_periods
        ]
        if entries:
            # One directory per layer and dataset lets their loads commit concurrently. Writing a
            # single file makes a load's few entries visible atomically.
            writer = local_frame(self.spark, entries, schemas.LEDGER).coalesce(1).write
            append_parquet(writer, f"{self.folder()}/{layer}_{dataset_name}")

    def adopt(self, entries_df: DataFrame, files_by: Column | None = None) -> None:
        """Import a warehouse's ledger as is, optionally partitioned by layer and ``files_by``."""
        partition_key = (
            F.lit("all") if files_by is None else F.concat_ws("-", "layer", files_by)
        )
        rebalanced_df = (
            align_to_schema(entries_df, schemas.LEDGER)
            .withColumn("part", partition_key)
            .hint("rebalance")
        )
        append_parquet(
            rebalanced_df.write.partitionBy("part"), f"{self.folder()}/adopted"
        )

    def compact(self) -> list[str]:
        """Compact each layer into one file, keeping all rows. Return the new directory, if any."""
        entries_df = self.read()
        output_path = self._versions.next_folder()
        file_counts_df = (
            entries_df.select("layer", F.input_file_name())
            .distinct()
            .groupBy("layer")
            .count()
        )
        if file_counts_df.where("count > 1").isEmpty():
            return []
        writer = entries_df.withColumn("part", F.col("layer")).repartition("part").write
        writer.partitionBy("part").option(SUCCESS_MARKER_KEY, True).parquet(output_path)
        return [output_path]

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction, which can be expired."""
        return self._versions.superseded()

    def folder(self) -> str:
        """Return the directory of the current ledger version."""
        return f"{self.path}/{self._versions.version() or 'v00000000'}"

    @property
    def _versions(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path)

    def _logged_periods(
        self, layer: str, dataset_name: str, load_id: str
    ) -> set[datetime | None]:
        entries_df = get_ledger_entries(self.read(), layer, dataset_name).where(
            F.col("load_id") == load_id
        )
        return {row.period_end for row in entries_df.select("period_end").collect()}
