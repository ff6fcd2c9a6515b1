"""A Parquet table with atomic, manifest-based commits.

Spark's overwrite mode deletes the old files before the new ones exist, and can't overwrite a table that
it is reading. Each load therefore writes to a new folder, ``<table>/wattshed_load=<id>[/month=<n>]``, which is
committed to a small JSON manifest only after the write succeeds. A job that fails at any point leaves
the existing data readable, and a redelivered batch is committed only once.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from wattshed.functions.sql import literal, quote
from wattshed.functions.times import period_key
from wattshed.storage.files import (
    ConcurrentWriteError,
    VersionedDocument,
    FileStore,
    StorageUsage,
)
from wattshed.storage.layout import Layout
from wattshed.storage.scratch import scratch_scope

Partition = int | None

LOAD_COLUMN = "wattshed_load"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """Identifies a writer's batch by an increasing number; ``position`` is where the next batch starts."""

    writer: str
    number: int
    position: str | None = None


class Contents(NamedTuple):
    """A table snapshot: the data and metadata needed to recreate the table elsewhere."""

    rows: DataFrame
    layout: Layout = Layout()
    batches: Sequence[Batch] = ()


class MissingTableError(LookupError):
    """The table has never been written, or was dropped."""


@dataclass(frozen=True)
class _Manifest:
    """Table metadata, including the active ``parts`` (subfolders of ``folder``) and each writer's last batch."""

    folder: str
    schema: StructType
    layout: Layout
    parts: Sequence[str] = ()
    batches: Sequence[Batch] = ()

    @classmethod
    def from_json(cls, data: dict) -> _Manifest:
        schema = StructType.fromJson(data["schema"])
        layout = Layout.from_json(data["layout"])
        return cls(
            data["folder"],
            schema,
            layout,
            data["parts"],
            [Batch(*batch) for batch in data["batches"]],
        )

    def to_json(self) -> dict:
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
        }

    def parts_of(self, partitions: Collection[Partition] | None) -> list[str]:
        return [
            part
            for part in self.parts
            if partitions is None or _parse_partition(part) in partitions
        ]


class Table:
    """A warehouse table. Obtain instances from :meth:`wattshed.storage.Warehouse.table`."""

    def __init__(
        self,
        spark: SparkSession,
        files: FileStore,
        root: str,
        layer: str,
        name: str,
        layout: Layout | None,
        on_change: Callable[[Table], None],
    ):
        self.spark = spark
        self.layer = layer
        self.name = name
        self._files = files
        self._root = root
        self._declared_layout = layout
        self._on_change = on_change
        self._document = VersionedDocument(files, f"{root}/{layer}/{name}/_manifest")
        self._publishing = threading.Lock()
        self._superseded: list[str] = []

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    def exists(self) -> bool:
        return self._load() is not None

    @property
    def layout(self) -> Layout:
        """The layout of the stored data, or the declared layout before the first write."""
        return self._stored_or_new().layout

    def partitions(self) -> dict[Partition, list[str]]:
        """Return the active folders of each partition."""
        manifest = self._stored()
        folders: dict[Partition, list[str]] = {}
        for part in manifest.parts:
            folders.setdefault(_parse_partition(part), []).append(
                f"{self._root}/{manifest.folder}/{part}"
            )
        return folders

    def footprints(self) -> dict[Partition, StorageUsage]:
        """Return the data file count and total size of each partition."""
        return {
            partition: self._files.footprint(folders)
            for partition, folders in self.partitions().items()
        }

    def version(self) -> int:
        """Return the manifest version, which increases with every commit."""
        return self._document.version()

    def last_batch(self, writer: str) -> Batch | None:
        """Return the last batch committed by ``writer``, if any."""
        return next(
            (
                batch
                for batch in self._stored_or_new().batches
                if batch.writer == writer
            ),
            None,
        )

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        last_committed = batch and self.last_batch(batch.writer)
        return last_committed is not None and last_committed.number >= batch.number

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        *,
        with_period: bool = False,
    ) -> DataFrame:
        """Read the table, or only ``partitions``; ``with_period`` includes the derived partition column."""
        manifest = self._stored()
        return self._read(manifest, manifest.parts_of(partitions), with_period)

    def salvage(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Like :meth:`read`, but skip missing folders and corrupt files instead of failing."""
        manifest = self._stored()
        base_path = f"{self._root}/{manifest.folder}"
        existing_parts = [
            part
            for part in manifest.parts_of(partitions)
            if self._files.exists(f"{base_path}/{part}")
        ]
        return self._read(manifest, existing_parts, ignoreCorruptFiles=True)

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows in the time range ``[start, end)``, using partition pruning."""
        layout = self.layout
        if layout.time_column is None:
            raise ValueError(f"{self} is not partitioned by time.")
        period = layout.partition_by
        time_col = quote(layout.time_column)
        return (
            self.read(with_period=True)
            .where(
                col(period).between(
                    period_key(literal(start), period), period_key(literal(end), period)
                )
            )
            .where(f"{time_col} >= {literal(start)} AND {time_col} < {literal(end)}")
            .drop(period)
        )

    def contents(self, partitions: Collection[Partition] | None = None) -> Contents:
        """Return a snapshot of the table, optionally limited to ``partitions``."""
        manifest = self._stored()
        return Contents(
            self._read(manifest, manifest.parts_of(partitions)),
            manifest.layout,
            manifest.batches,
        )

    def replace(self, df: DataFrame) -> Table:
        """Overwrite the table's data and schema with ``df``, using the declared layout if there is one."""
        base = self._stored_or_new()
        return self.set_contents(
            Contents(df, self._declared_layout or base.layout, base.batches)
        )

    def set_contents(
        self, contents: Contents, kept: Collection[Partition] = ()
    ) -> Table:
        """Overwrite the table with ``contents``, preserving the existing partitions listed in ``kept``."""
        base = self._stored_or_new()
        pending = self._write(
            replace(base, layout=contents.layout, batches=contents.batches),
            contents.rows,
        )

        def build_manifest(current: _Manifest | None) -> _Manifest:
            if current not in (None, base):
                raise ConcurrentWriteError(
                    f"Another job changed {self} while it was being replaced."
                )
            return replace(pending, parts=[*base.parts_of(kept), *pending.parts])

        self._publish(build_manifest)
        return self

    def append(
        self, df: DataFrame, batch: Batch | None = None, *, widen: bool = False
    ) -> Table:
        """Append ``df``, creating the table if it doesn't exist.

        ``widen`` enables schema evolution: columns missing from either the table or ``df`` are filled with nulls.
        """
        return self._exchange(self._stored_or_new(), [], df, batch, widen)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        batch: Batch | None = None,
    ) -> Table:
        """Atomically drop ``partitions`` and append ``df``. All other files are left untouched."""
        base = self._stored_or_new()
        return self._exchange(base, base.parts_of(partitions), df, batch)

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> Table:
        """Rewrite ``partitions`` by applying ``transform`` to their rows.

        Concurrent appends are preserved. Fails if another job rewrites the same rows first.
        """
        base = self._stored()
        parts = base.parts_of(partitions)
        return self._exchange(base, parts, transform(self._read(base, parts)), batch)

    def merge_folders(self, folders: Collection[str], files: int) -> Table:
        """Compact ``folders`` (from :meth:`partitions`) into sorted files; ``files`` is the target file count."""
        base = self._stored()
        parts = [
            part
            for part in base.parts
            if f"{self._root}/{base.folder}/{part}" in folders
        ]
        return self._exchange(base, parts, self._read(base, parts), None, files=files)

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop ``partitions`` from the table."""
        dropped = set(self._stored().parts_of(partitions))
        self._publish(
            lambda current: replace(
                current, parts=[part for part in current.parts if part not in dropped]
            )
        )

    def truncate(self) -> None:
        """Remove all rows but keep the schema and layout."""
        self.drop_partitions(self.partitions())

    def drop(self) -> None:
        """Drop the table."""
        self._publish(lambda _: None)

    def rename(self, target: Table) -> None:
        """Rename this table to ``target`` without copying its data files."""
        manifest = self._stored()
        if target._load() not in (None, manifest):
            raise ValueError(f"{target} exists already.")
        target._publish(lambda _: manifest)
        self._document.save(None)
        self._on_change(self)

    def sweep(self) -> list[str]:
        """Delete the folders superseded by the last commit, provided this run wrote them.

        Each commit cleans up after the previous one, which gives in-flight readers time to finish.
        Returns the superseded folders left in storage because an earlier run wrote them.
        """
        superseded, self._superseded = self._superseded, []
        return [folder for folder in superseded if not self._files.remove_own(folder)]

    def _read(
        self,
        manifest: _Manifest,
        parts: Iterable[str],
        with_period: bool = False,
        **options,
    ) -> DataFrame:
        base_path = f"{self._root}/{manifest.folder}"
        excluded_col = None if with_period else manifest.layout.derived_column
        schema = StructType([*manifest.schema, StructField(LOAD_COLUMN, StringType())])
        paths = [f"{base_path}/{part}" for part in parts]
        df = (
            self.spark.read.schema(schema)
            .options(basePath=base_path, **options)
            .parquet(*paths)
        )
        return df.selectExpr(
            *(quote(name) for name in manifest.schema.names if name != excluded_col)
        )

    def _write(
        self, base: _Manifest, df: DataFrame, files: int | None = None
    ) -> _Manifest:
        """Write ``df`` to a new load folder and return an uncommitted manifest covering only that folder."""
        load_path = self._files.new_path(
            f"{self._root}/{base.folder}", f"{LOAD_COLUMN}="
        )
        with scratch_scope():
            output_df = base.layout.arrange(df, files)
            base.layout.write(output_df, load_path)
        load_dir = load_path.rpartition("/")[2]
        parts = [load_dir]
        if base.layout.partition_by:
            parts = [
                f"{load_dir}/{name}"
                for name in self._files.names(load_path)
                if "=" in name
            ]
        if not parts:
            self._files.remove_own(load_path)
        return replace(base, schema=output_df.schema, parts=parts)

    def _exchange(
        self,
        base: _Manifest,
        replaced_parts: Sequence[str],
        df: DataFrame,
        batch: Batch | None,
        widen: bool = False,
        files: int | None = None,
    ) -> Table:
        """Atomically swap ``replaced_parts`` for ``df``. A no-op if ``batch`` is already committed."""
        if self.has_taken(batch):
            return self
        pending = self._write(
            base, self._conform(df, base, widen) if base.schema else df, files
        )

        def build_manifest(current: _Manifest | None) -> _Manifest:
            current = current or self._stored_or_new()
            if current.schema.names not in (base.schema.names, pending.schema.names):
                raise ConcurrentWriteError(
                    f"Another job changed the columns of {self} during this load."
                )
            if not set(replaced_parts) <= set(current.parts) or self.has_taken(batch):
                raise ConcurrentWriteError(
                    f"Another job changed the same rows of {self} first."
                )
            batch_by_writer = {
                entry.writer: entry for entry in (*current.batches, batch) if entry
            }
            parts = sorted({*current.parts, *pending.parts}.difference(replaced_parts))
            return replace(pending, parts=parts, batches=list(batch_by_writer.values()))

        self._publish(build_manifest)
        return self

    def _publish(self, update: Callable[[_Manifest | None], _Manifest | None]) -> None:
        """Apply ``update`` to the manifest and commit it, retrying against the latest version on conflict."""
        with self._publishing:
            while True:
                version = self.version()
                before = self._load(version)
                after = update(before)
                with suppress(ConcurrentWriteError):
                    self._document.save(after and after.to_json(), after=version)
                    break
            self._on_change(self)
            self.sweep()
            if before:
                removed_folders = _find_removed_folders(
                    before.parts, after.parts if after else []
                )
                self._superseded = [
                    f"{self._root}/{before.folder}/{part}" for part in removed_folders
                ]

    def _conform(self, df: DataFrame, manifest: _Manifest, widen: bool) -> DataFrame:
        """Align ``df`` with the table schema. Type changes are rejected, as they would make older files unreadable."""
        derived_col = manifest.layout.derived_column
        table_types = {
            field.name: field.dataType.simpleString()
            for field in manifest.schema
            if field.name != derived_col
        }
        input_types = {
            name: type_name for name, type_name in df.dtypes if name != derived_col
        }
        merged_types = table_types | input_types
        if merged_types != input_types | table_types or (
            input_types != table_types and not widen
        ):
            raise ValueError(
                f"{self} has the columns {table_types}, but the new rows have {input_types}."
            )
        return df.selectExpr(
            *(
                (
                    quote(name)
                    if name in input_types
                    else f"CAST(NULL AS {type_name}) AS {quote(name)}"
                )
                for name, type_name in merged_types.items()
            )
        )

    def _load(self, version: int | None = None) -> _Manifest | None:
        data = self._document.load(version)
        return data and _Manifest.from_json(data)

    def _stored(self) -> _Manifest:
        manifest = self._load()
        if manifest is None:
            raise MissingTableError(f"There is no table {self}.")
        return manifest

    def _stored_or_new(self) -> _Manifest:
        return self._load() or _Manifest(
            f"{self.layer}/{self.name}", StructType(), self._declared_layout or Layout()
        )


def _parse_partition(part: str) -> Partition:
    """Parse the partition value from a path such as 'wattshed_load=ab/month=202501'; None if it has none."""
    value = part.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else int(value)


def _find_removed_folders(
    old_parts: Sequence[str], new_parts: Sequence[str]
) -> list[str]:
    """Return the ``old_parts`` missing from ``new_parts``, collapsing a fully removed load to its load folder."""
    active_loads = {part.partition("/")[0] for part in new_parts}
    removed = {
        (part, part.partition("/")[0]) for part in set(old_parts) - set(new_parts)
    }
    return sorted(
        {part if load_dir in active_loads else load_dir for part, load_dir in removed}
    )
