"""Three file-based table layouts for the data lake. Each table supports one writer at a time."""

import re
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmark.functions.times import month_key
from reelmark.operators.cleaning import align_to_schema, union_all
from reelmark.runtime import filesystem
from reelmark.runtime.session import run_concurrently, local_frame, with_task_sizing
from reelmark.schedule import Span
from reelmark.schemas import TEXT, columns
from reelmark.sources.files import (
    SUCCESS_MARKER_KEY,
    append_parquet,
    infer_format,
    read_table,
    write_table,
)

MONTH, WRITE = "month_key", "write_id"

# Each rewrite task writes its own files, so use larger tasks to avoid small files.
_REWRITE_TASK_SCALE = 4
_VERSION_NAME = re.compile(r"v(?P<number>\d{8})(?P<merge>m\d{4})?(?:_(?P<label>.+))?")


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table where every write is a full snapshot.

    Each write creates a numbered directory, and readers use the latest committed one. This lets a
    merge read the table it overwrites, and a failed write leaves the previous snapshot readable.
    With ``keeps_extras``, reads use the stored schema instead of the declared one.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    keeps_extras: bool = False

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current() is not None

    def label(self) -> str | None:
        """Return the current version's label."""
        current = self._current()
        return current["label"] if current else None

    def version(self) -> str | None:
        """Return the current version's directory name."""
        current = self._current()
        return current.string if current else None

    def history(self) -> dict[str, str | None]:
        """Map each committed version still in storage to its label, oldest first."""
        committed = {
            match["number"]: match
            for match in self._versions()
            if self._finished(match)
        }
        return {match.string: match["label"] for match in committed.values()}

    @staticmethod
    def number_of(version: str) -> int:
        """Return the version number, which is stable across compactions."""
        return int(_VERSION_NAME.fullmatch(version)["number"])

    def read(self, version: str | None = None) -> DataFrame:
        """Read the current or given version. A missing table with a declared schema is empty."""
        if version := version or self.version():
            schema = None if self.keeps_extras else self.schema
            return read_table(
                self.spark, f"{self.path}/{version}", schema, infer_format(self.path)
            )
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return local_frame(self.spark, [], self.schema)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Write ``rows`` as a new snapshot with an optional label, and read it back."""
        version_dir = self.next_folder(label)
        write_table(rows, version_dir, infer_format(self.path))
        return read_table(self.spark, version_dir, rows.schema, infer_format(self.path))

    def next_folder(self, label: str | None = None) -> str:
        """Return the next version's directory, which becomes current once its write commits."""
        number = (
            max((int(version["number"]) for version in self._versions()), default=0) + 1
        )
        return (
            f"{self.path}/v{number:08d}_{label}"
            if label
            else f"{self.path}/v{number:08d}"
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def compact(self, file_bytes: int) -> list[str]:
        """Compact the current version if it has too many files, and return the new directory."""
        current = self._current()
        if current is None:
            return []
        sizes = filesystem.list_file_sizes(self.spark, f"{self.path}/{current.string}")
        if not (file_count := _compacted_file_count(sizes, file_bytes)):
            return []
        suffixes = [
            v["merge"] or "m0"
            for v in self._versions()
            if v["number"] == current["number"]
        ]
        name = f"v{current['number']}m{int(suffixes[-1][1:]) + 1:04d}"
        version_dir = "_".join(filter(None, [f"{self.path}/{name}", current["label"]]))
        df = read_table(
            self.spark, f"{self.path}/{current.string}", None, infer_format(self.path)
        )
        write_table(df.repartition(file_count), version_dir, infer_format(self.path))
        return [version_dir]

    def superseded(self, keep: int = 1) -> list[str]:
        """List directories older than the current one, except the last ``keep`` committed versions."""
        retained = list(self.history())[-keep:]
        older = [
            v.string for v in self._versions() if retained and v.string < retained[-1]
        ]
        return [f"{self.path}/{name}" for name in older if name not in retained]

    def _versions(self) -> list[re.Match]:
        names = filesystem.list_names(self.spark, self.path)
        return [version for version in map(_VERSION_NAME.fullmatch, names) if version]

    def _current(self) -> re.Match | None:
        return next(filter(self._finished, reversed(self._versions())), None)

    def _finished(self, version: re.Match) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/{version.string}/_SUCCESS")


@dataclass(frozen=True)
class TableManifest:
    """One version of a monthly table: the write IDs of each partition and the extra columns."""

    number: int = 0
    months: dict[str, list[str]] = field(default_factory=dict)
    extras: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class MonthlyTable:
    """A Parquet table partitioned by the month of ``time_column`` (``month_key=yyyy-MM``).

    Each write adds a ``write_id=...`` directory to the affected partitions, then commits a new
    :class:`TableManifest`. Files are immutable, so an interrupted write leaves the table unchanged.
    With ``keeps_extras``, the schema evolves to include undeclared columns as strings.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str
    keeps_extras: bool = False

    def create(self) -> None:
        """Create the table directory if it does not exist. Partitions are created on write."""
        filesystem.make_folder(self.spark, self.path)

    def contents(self, version: int | None = None) -> TableManifest:
        """Return the manifest for the given version, defaulting to the latest."""
        if version is None:
            version = filesystem.find_last_record_number(self.spark, self._markers)
        if not version:
            return TableManifest()
        return TableManifest(
            **filesystem.read_record(self.spark, f"{self._markers}/{version}.json")
        )

    def months(self) -> list[str]:
        """List the non-empty month partitions."""
        return sorted(self.contents().months)

    def read(self) -> DataFrame:
        """Read all rows, including ``month_key``. A missing table reads as empty."""
        manifest = self.contents()
        return self._read(manifest, manifest.months)

    def read_months(
        self, months: Iterable[str], with_write_id: bool = False
    ) -> DataFrame:
        """Read the given months, skipping missing ones, without listing other partitions' files."""
        return self._read(self.contents(), months, with_write_id)

    def read_span(self, span: Span) -> DataFrame:
        """Read the rows within ``span``, pruning partitions that do not overlap it."""
        manifest = self.contents()
        df = self._read(manifest, filter(span.overlaps_month, manifest.months))
        return df.where(span.holds(F.col(self.time_column)))

    def append(self, rows: DataFrame, files_by: Column | None = None) -> None:
        """Append ``rows`` to their partitions, with separate files per date in ``files_by``."""
        before = self.contents()
        written = self._write(self._balanced(rows), files_by)
        if written:
            changed = {
                month: before.months.get(month, []) + ids
                for month, ids in written.items()
            }
            self._commit(before, changed, rows.columns)

    def replace_months(self, rows: DataFrame, months: Iterable[str] = ()) -> None:
        """Overwrite ``months`` and all partitions in ``rows``, which may be read from this table."""
        before = self.contents()
        written = self._write(self._balanced(rows))
        self._commit(before, dict.fromkeys(months, []) | written, rows.columns)

    def rewrite(
        self,
        writes: Mapping[str, list[str]],
        transform: Callable[[DataFrame], DataFrame],
        split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None,
        row_count: int | None = None,
    ) -> None:
        """Rewrite the rows of the given writes using ``transform``, leaving other writes intact.

        ``split`` separates the rows that ``transform`` needs from the rest, which are already
        partitioned by month and are copied without a shuffle. In that case, tasks are sized from
        the writes' ``row_count``, which is computed if not provided.
        """
        before = self.contents()
        df = self._read(replace(before, months=dict(writes)), writes)
        if split is None:
            changed = self._write(self._balanced(transform(df)))
        else:
            affected, unaffected = split(df)
            with with_task_sizing(
                self.spark, row_count or df.count(), _REWRITE_TASK_SCALE
            ):
                changed = self._write(
                    union_all([unaffected, self._balanced(transform(affected))])
                )
        for month in {*writes, *changed}:
            retained = [
                i
                for i in before.months.get(month, [])
                if i not in writes.get(month, [])
            ]
            changed[month] = retained + changed.get(month, [])
        self._commit(before, changed)

    def empty_month(self, month: str) -> None:
        """Truncate a month partition."""
        self._commit(self.contents(), {month: []})

    def add_columns(self, names: Iterable[str]) -> None:
        """Add extra columns to the table. They are null for existing rows."""
        self._commit(self.contents(), {}, names)

    def lacks(self, months: Mapping[str, list[str]]) -> list[str]:
        """List the directories of the given writes that are missing from storage."""
        return [
            path
            for path in self._folders(months)
            if not filesystem.exists(self.spark, path)
        ]

    def restore(self, months: Mapping[str, list[str]]) -> None:
        """Roll back the given partitions to earlier write IDs."""
        if expired := self.lacks(months):
            raise FileNotFoundError(f"{expired} have been expired")
        self._commit(self.contents(), months)

    def compact(self, file_bytes: int) -> list[str]:
        """Compact partitions with too many files for their size, and return their directories.

        Each partition is written directly to its directory, because ``partitionBy`` would first
        sort all rows of each file in memory.
        """
        before = self.contents()
        file_counts = {}
        write_id = self._new_write_id()

        def compact_month(month: str) -> None:
            df = self._read(before, [month]).drop(MONTH)
            (output_dir,) = self._folders({month: [write_id]})
            writer = df.repartition(file_counts[month], *self.schema.names).write
            writer.option(SUCCESS_MARKER_KEY, False).parquet(output_dir)

        for month, ids in before.months.items():
            paths = self._folders({month: ids})
            sizes = [
                size
                for path in paths
                for size in filesystem.list_file_sizes(self.spark, path)
            ]
            if file_count := _compacted_file_count(sizes, file_bytes):
                file_counts[month] = file_count
        if file_counts:
            run_concurrently(
                self.spark, *(partial(compact_month, month) for month in file_counts)
            )
            self._commit(before, dict.fromkeys(file_counts, [write_id]))
        return [f"{self.path}/{MONTH}={month}" for month in sorted(file_counts)]

    def superseded(self, keep: int = 1) -> list[str]:
        """List directories unreferenced by the last ``keep`` manifests and safe to expire."""
        latest = self.contents().number
        manifests = map(self.contents, range(max(latest - keep, 0) + 1, latest + 1))
        referenced = {
            path for manifest in manifests for path in self._folders(manifest.months)
        }
        in_progress_prefix = f"/{WRITE}=w{latest + 1:08d}"
        paths = self._folders(self._stored())
        return [
            path
            for path in paths
            if path not in referenced and in_progress_prefix not in path
        ]

    @property
    def _markers(self) -> str:
        return f"{self.path}/_contents"

    def _stored(self) -> dict[str, list[str]]:
        """List each partition's write IDs in storage, including those not in the manifest."""

        def list_values(path: str, column: str) -> list[str]:
            names = filesystem.list_names(self.spark, path)
            return [
                name.partition("=")[2]
                for name in names
                if name.startswith(f"{column}=")
            ]

        return {
            m: list_values(f"{self.path}/{MONTH}={m}", WRITE)
            for m in list_values(self.path, MONTH)
        }

    def _folders(self, months: Mapping[str, list[str]]) -> list[str]:
        return [
            f"{self.path}/{MONTH}={m}/{WRITE}={i}"
            for m, ids in months.items()
            for i in ids
        ]

    def _extras(self, names: Iterable[str]) -> list[str]:
        return [
            n
            for n in names
            if self.keeps_extras and n not in (*self.schema.names, MONTH)
        ]

    def _read(
        self,
        manifest: TableManifest,
        months: Iterable[str],
        with_write_id: bool = False,
    ) -> DataFrame:
        schema = columns(
            self.schema, **dict.fromkeys([*manifest.extras, MONTH, WRITE], TEXT)
        )
        if paths := self._folders(
            {month: manifest.months.get(month, []) for month in months}
        ):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        else:
            df = local_frame(self.spark, [], schema)
        return df if with_write_id else df.drop(WRITE)

    def _balanced(self, rows: DataFrame) -> DataFrame:
        # Rebalancing splits skewed months across tasks and coalesces small ones,
        # whereas repartitioning would send each month through a single task.
        schema = columns(self.schema, **dict.fromkeys(self._extras(rows.columns), TEXT))
        df = align_to_schema(rows, schema).withColumn(
            MONTH, month_key(F.col(self.time_column))
        )
        return df.hint("rebalance", MONTH)

    def _new_write_id(self) -> str:
        return f"w{self.contents().number + 1:08d}-{secrets.token_hex(4)}"

    def _write(
        self, df: DataFrame, files_by: Column | None = None
    ) -> dict[str, list[str]]:
        prefix = self._new_write_id()
        write_id = (
            F.lit(prefix)
            if files_by is None
            else F.concat_ws("-", F.lit(prefix), files_by)
        )
        writer = df.withColumn(WRITE, write_id).write.partitionBy(MONTH, WRITE)
        append_parquet(writer.option(SUCCESS_MARKER_KEY, False), self.path)
        written = {
            m: [i for i in ids if i.startswith(prefix)]
            for m, ids in self._stored().items()
        }
        return {month: ids for month, ids in written.items() if ids}

    def _commit(
        self,
        before: TableManifest,
        changed: Mapping[str, list[str]],
        names: Iterable[str] = (),
    ) -> None:
        months = {
            month: ids for month, ids in {**before.months, **changed}.items() if ids
        }
        extras = list(dict.fromkeys(before.extras + self._extras(names)))
        if (months, extras) != (before.months, before.extras):
            manifest = TableManifest(before.number + 1, months, extras)
            manifest_path = f"{self._markers}/{manifest.number}.json"
            filesystem.write_record(self.spark, manifest_path, asdict(manifest))


@dataclass(frozen=True)
class QuarantineTable:
    """Quarantined rows, with one ``load_id=...`` partition per load. Duplicates are preserved."""

    spark: SparkSession
    path: str

    def add(
        self, rows: DataFrame, load_id: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a load's rows and read them back. Retries append only the missing rows."""
        load_dir = f"{self.path}/load_id={load_id}"

        def read_load() -> DataFrame:
            return (
                self.spark.read.schema(rows.schema)
                .parquet(load_dir)
                .select(rows.columns)
            )

        missing = (
            rows.exceptAll(read_load())
            if filesystem.exists(self.spark, load_dir)
            else rows
        )
        writer = missing.hint("rebalance", *partition_by).write.partitionBy(
            *partition_by
        )
        append_parquet(writer, load_dir)
        return read_load()

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the rows of all loads. A missing table reads as empty if ``schema`` is given."""
        if schema is None:
            return self.spark.read.parquet(self.path)
        return filesystem.read_or_empty(self.spark, self.path, schema).select(
            schema.names
        )


def _compacted_file_count(sizes: Sequence[int], file_bytes: int) -> int:
    """Return the target file count, or 0 if compaction would not at least halve the count."""
    target_count = -(-sum(sizes) // file_bytes)
    return target_count if len(sizes) >= 2 * target_count else 0
