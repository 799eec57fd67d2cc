"""A warehouse table stored as a plain Parquet directory, partitioned by write batch and day.

``spark.read.parquet(table.folder)`` returns exactly the table's rows. Each write is staged in a hidden
directory, then renamed into the table under a batch name derived from its load or streaming
micro-batch. This makes each batch visible atomically and makes retries idempotent.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Container, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tilth import files
from tilth.functions.temporal import MICROSECOND, as_utc, utc_date
from tilth.operators.columns import conform_to_schema
from tilth.operators.ordering import NumberedRows, partition_by_range
from tilth.operators.sizing import coalesce_for_write
from tilth.warehouse import catalog
from tilth.warehouse.ids import IdSequence
from tilth.warehouse.layout import BATCH, Layout, TablePartition

log = logging.getLogger(__name__)

# Only partition directories written by this run may be deleted. Any others are archived on removal.
_written_in_this_run: set[str] = set()


class ConcurrentWriteError(RuntimeError):
    """The write conflicts with another job's changes. Nothing was committed; rerun the job."""


class LoadKey(NamedTuple):
    """Idempotency key for a load or, with ``step``, for one streaming micro-batch."""

    name: str
    step: int = 0

    @property
    def batch(self) -> str:
        return f"load-{hashlib.sha256(self.name.encode()).hexdigest()[:16]}-{self.step}"


@dataclass(frozen=True)
class WriteResult:
    """Summary of a write: its batch name, staging ID, partitions, row count and metrics."""

    batch: str = ""
    draft: str = ""
    parts: frozenset[TablePartition] = frozenset()
    rows: int = 0
    metrics: Mapping[str, object] = field(default_factory=dict)


class Table:
    """A warehouse table, obtained from ``Warehouse.table`` or ``Warehouse.ensure_table``.

    Any number of jobs may append concurrently, alongside at most one job that rewrites partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: Layout,
        catalog_name: str | None = None,
    ):
        warehouse_path, _, self.name = folder.rpartition("/")
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self.catalog_name = catalog_name
        self._aside = f"{warehouse_path}/_aside/{self.name}"
        self.ids = IdSequence(spark, f"{self._aside}/ids")

    def parts(
        self, days: Container[date | None] | None = None
    ) -> frozenset[TablePartition]:
        """Return the table's partitions, optionally filtered to ``days``."""
        partitions = self._parts_of("*")
        return (
            partitions
            if days is None
            else frozenset(
                partition for partition in partitions if partition.day in days
            )
        )

    def has(self, load_key: LoadKey | None) -> bool:
        """Return whether ``load_key`` is already committed, in which case the load must be skipped."""
        if load_key is None or not any(
            files.exists(self.spark, path) for path in self._places_of(load_key.batch)
        ):
            return False
        log.info("%s: %s is already loaded", self.name, load_key)
        # The run that committed this load may have stopped before updating the catalog.
        self._tell_catalog(self._parts_of(load_key.batch), ())
        return True

    def past_batches(self, prefix: str) -> list[str]:
        """List the batches whose names start with ``prefix`` and that have no rows left in the table."""
        return files.glob_paths(self.spark, f"{self._aside}/emptied", f"{prefix}*")

    def days_of(self, df: DataFrame) -> set[date | None]:
        """Return the distinct partition dates that ``df`` would be written to."""
        if not self.layout.day_column:
            return {None}
        return {
            day
            for (day,) in self._with_day(df)
            .select(self.layout.day_column)
            .distinct()
            .collect()
        }

    def read(
        self,
        partitions: Iterable[TablePartition] | None = None,
        with_batch: bool = False,
    ) -> DataFrame:
        """Read the table's current rows, optionally restricted to ``partitions``."""
        schema = self.layout.stored_schema
        paths = (
            [self.folder]
            if partitions is None
            else sorted(map(self.folder_of, partitions))
        )
        if paths:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.folder)
                .parquet(*paths)
            )
        else:
            df = conform_to_schema(self.spark.range(1).drop("id"), schema).limit(0)
        return df.selectExpr(
            *self.layout.visible_columns, *([BATCH] if with_batch else [])
        )

    def read_between(
        self, start: datetime, end: datetime, with_batch: bool = False
    ) -> DataFrame:
        """Read the rows in ``[start, end)``. Partitions for other days are pruned before file listing."""
        start, end_inclusive = as_utc(start), as_utc(end) - MICROSECOND
        partitions = [
            p
            for p in self.parts()
            if p.day and start.date() <= p.day <= end_inclusive.date()
        ]
        return self.read(partitions, with_batch).filter(
            col(self.layout.time_column).between(start, end_inclusive)
        )

    def stream_appends(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream appended rows. Rewrites are not picked up, so rows must be consumed before they are rewritten."""
        reader = self.spark.readStream.schema(self.layout.stored_schema).option(
            "basePath", self.folder
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{self.folder}/{BATCH}=load-*").selectExpr(
            *self.layout.visible_columns
        )

    def folder_of(self, partition: TablePartition) -> str:
        return f"{self.folder}/{self.layout.folder_of(partition)}"

    def unused_paths(self) -> list[str]:
        """List directories outside the table that hold replaced data, expired data or output of failed writes.

        The library never deletes data written by another run. Pass these paths to an external
        cleanup process while no job is writing.
        """
        return sorted(
            f"{self._aside}/{name}"
            for name in files.glob_paths(self.spark, self._aside, "{retired,drafts}/*")
        )

    def append(self, df: DataFrame, load_key: LoadKey | None = None) -> WriteResult:
        """Append ``df``, matching columns by name, unless ``load_key`` is already committed."""
        return self.rewrite((), df, load_key or LoadKey(files.unique_name()))

    def with_new_ids(
        self, numbered: NumberedRows, load_key: LoadKey | None = None
    ) -> DataFrame:
        """Offset the zero-based ID column into a reserved ID range. Replaying ``load_key`` reuses that range."""
        first_id = self.ids.reserve(
            numbered.count, load_key.batch if load_key else files.unique_name()
        )
        return numbered.rows.withColumn(
            self.layout.id_column, col(self.layout.id_column) + first_id
        )

    def append_numbered(self, numbered: NumberedRows, load_key: LoadKey) -> WriteResult:
        """Like ``append``, but assign new IDs and reuse the partitioning from the row-numbering shuffle."""
        if self.has(load_key):
            return WriteResult()
        return self.publish(
            self.stage(
                self.with_new_ids(numbered, load_key), load_key, arrange=lambda df: df
            )
        )

    def replace(self, df: DataFrame, load_key: LoadKey | None = None) -> WriteResult:
        """Overwrite the entire table with ``df``."""
        return self.rewrite(self.parts(), df, load_key)

    def rewrite(
        self,
        partitions: Iterable[TablePartition],
        df: DataFrame,
        load_key: LoadKey | None = None,
    ) -> WriteResult:
        """Replace ``partitions`` with ``df``, which may be derived from those same partitions."""
        return (
            WriteResult()
            if self.has(load_key)
            else self.publish(self.stage(df, load_key), partitions)
        )

    def drop(self, partitions: Iterable[TablePartition], reason: str) -> None:
        """Drop ``partitions``, recording the operation as an empty batch listed by ``past_batches(reason)``."""
        staging_id = files.unique_name()
        files.make_folder(self.spark, self._draft_folder(staging_id))
        self.publish(WriteResult(f"{reason}-{staging_id}", staging_id), partitions)

    def stage(
        self,
        df: DataFrame,
        load_key: LoadKey | None = None,
        metrics: Mapping[str, Column] | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> WriteResult:
        """Write ``df`` to a staging directory hidden from readers, collecting ``metrics`` in the same pass.

        ``arrange`` overrides the table's default partitioning of rows across write tasks.
        """
        layout = self.layout
        staging_id = files.unique_name()
        batch = load_key.batch if load_key else f"edit-{staging_id}"
        staging_path = self._draft_folder(staging_id)
        metric_exprs = {
            "_rows": count("*"),
            "_max_id": F.max(layout.id_column or lit(None).cast("bigint")),
            **(metrics or {}),
        }
        observation = Observation()
        output_df = (arrange or self._arranged)(
            self._with_day(conform_to_schema(df, layout.schema))
        )
        output_df = output_df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
        if layout.order:
            output_df = output_df.sortWithinPartitions(*layout.order)
        output_df.write.partitionBy(*layout.day_columns).parquet(staging_path)

        observed_metrics = observation.get
        row_count = observed_metrics.pop("_rows")
        max_id = observed_metrics.pop("_max_id")
        if max_id is not None:
            self.ids.skip_past(max_id)
        if layout.day_column:
            partitions = [
                layout.part_in(f"{BATCH}={batch}/{day}")
                for day in files.glob_paths(self.spark, staging_path, "*=*")
            ]
        else:
            partitions = [TablePartition(batch)] if row_count else []
        return WriteResult(
            batch, staging_id, frozenset(partitions), row_count, observed_metrics
        )

    def publish(
        self, staged: WriteResult, replacing: Iterable[TablePartition] = ()
    ) -> WriteResult:
        """Commit a staged write by moving it into the table and removing the partitions it replaces.

        An append is a single rename. A replacement takes several, so it first writes a commit
        manifest. If the job is interrupted, the next job to open the table completes the commit.
        """
        replaced = sorted(map(self.layout.folder_of, replacing))
        batch_paths_exist = [
            files.exists(self.spark, path) for path in self._places_of(staged.batch)
        ]
        if any(batch_paths_exist) or not all(
            files.exists(self.spark, f"{self.folder}/{name}") for name in replaced
        ):
            raise ConcurrentWriteError(f"{self.name} was changed by another job")
        manifest = dict(
            batch=staged.batch,
            draft=staged.draft,
            has_rows=bool(staged.parts),
            replaced=replaced,
        )
        manifest_path = f"{self._aside}/unfinished/{staged.draft}.json"
        if replaced:
            files.create_text_atomic(self.spark, manifest_path, json.dumps(manifest))
        self._swap(**manifest)
        _written_in_this_run.update(map(self.folder_of, staged.parts))
        if replaced:
            files.delete(self.spark, manifest_path)
        log.info(
            "%s: wrote %d rows, retired %d parts", self.name, staged.rows, len(replaced)
        )
        return staged

    def finish_replacements(self) -> None:
        """Complete any pending commits left by an interrupted ``publish``."""
        for name in files.glob_paths(self.spark, f"{self._aside}/unfinished", "*.json"):
            manifest_path = f"{self._aside}/unfinished/{name}"
            try:
                manifest = json.loads(files.read_text(self.spark, manifest_path))
            except Py4JJavaError:
                # A running writer may have just finished its commit and deleted the manifest.
                if files.exists(self.spark, manifest_path):
                    raise
                continue
            self._swap(**manifest)
            files.move(self.spark, manifest_path, f"{self._aside}/retired/{name}")

    def mirror(
        self,
        source: "Table",
        partitions: frozenset[TablePartition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Sync this table to hold exactly the result of applying ``transform`` to ``partitions`` of ``source``.

        Only new partitions are read. ``transform`` must preserve the partition columns and, if it
        shuffles, co-locate each partition's rows again. An interrupted sync resumes on the next call.
        """
        existing = self.parts()
        staging_path = self._draft_folder(files.unique_name())
        added = partitions - existing
        dropped = existing - partitions
        partition_columns = [BATCH, *self.layout.day_columns]
        if added:
            df = conform_to_schema(
                transform(source.read(added, with_batch=True)),
                self.layout.stored_schema,
            )
            df.write.partitionBy(*partition_columns).parquet(staging_path)
        self._tell_catalog((), dropped)
        self._retire(dropped)
        for partition in added:
            # A partition with no output rows gets an empty directory to mark it as processed.
            files.make_folder(
                self.spark,
                staged_partition_path := f"{staging_path}/{self.layout.folder_of(partition)}",
            )
            files.move(self.spark, staged_partition_path, self.folder_of(partition))
            _written_in_this_run.add(self.folder_of(partition))
        self._tell_catalog(added, ())
        files.delete(self.spark, staging_path)

    def register(self, repair: bool = False) -> None:
        """Register the table in the Spark catalog if it has a catalog name. ``repair`` rediscovers its partitions."""
        if self.catalog_name and (
            repair or not self.spark.catalog.tableExists(self.catalog_name)
        ):
            catalog.register_table(
                self.spark, self.catalog_name, self.layout, self.folder
            )

    def _swap(
        self, batch: str, draft: str, has_rows: bool, replaced: list[str]
    ) -> None:
        replaced_partitions = [self.layout.part_in(name) for name in replaced]
        self._retire(replaced_partitions)
        batch_path, tombstone_path = self._places_of(batch)
        files.move(
            self.spark,
            self._draft_folder(draft),
            batch_path if has_rows else tombstone_path,
        )
        if self.catalog_name:
            self._tell_catalog(self._parts_of(batch), replaced_partitions)

    def _retire(self, partitions: Iterable[TablePartition]) -> None:
        for partition in partitions:
            if (path := self.folder_of(partition)) in _written_in_this_run:
                files.delete(self.spark, path)
                _written_in_this_run.discard(path)
            else:
                files.move(
                    self.spark,
                    path,
                    f"{self._aside}/retired/{self.layout.folder_of(partition)}",
                )
        # Keep a tombstone for each emptied batch so that its load is still recognised as committed.
        for batch in {partition.batch for partition in partitions}:
            if not self._parts_of(batch):
                batch_path, tombstone_path = self._places_of(batch)
                files.move(self.spark, batch_path, tombstone_path)
                files.make_folder(self.spark, tombstone_path)

    def _tell_catalog(
        self, added: Iterable[TablePartition], dropped: Iterable[TablePartition]
    ) -> None:
        if self.catalog_name:
            self.register()
            catalog.update_partitions(
                self.spark, self.catalog_name, self.layout, added, dropped
            )

    def _parts_of(self, batch_glob: str) -> frozenset[TablePartition]:
        pattern = "/".join(
            [
                f"{BATCH}={batch_glob}",
                *(f"{name}=*" for name in self.layout.day_columns),
            ]
        )
        return frozenset(
            map(self.layout.part_in, files.glob_paths(self.spark, self.folder, pattern))
        )

    def _places_of(self, batch: str) -> tuple[str, str]:
        return f"{self.folder}/{BATCH}={batch}", f"{self._aside}/emptied/{batch}"

    def _draft_folder(self, draft: str) -> str:
        return f"{self._aside}/drafts/{draft}"

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Range partitioning keeps a low-volume day in one file and splits a high-volume day by its clustering columns.
        return (
            partition_by_range(df, self.layout.order)
            if self.layout.day_column
            else coalesce_for_write(df)
        )

    def _with_day(self, df: DataFrame) -> DataFrame:
        time_column = self.layout.time_column
        return (
            df.withColumn(self.layout.day_column, utc_date(time_column))
            if time_column
            else df
        )
