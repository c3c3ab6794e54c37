"""Atomic writes to Parquet tables.

Plain Parquet has no ``MERGE``, and overwriting a directory deletes it before the new rows exist. Each write therefore
goes to a new directory under ``data/`` and is then committed by a manifest under ``versions/`` that lists the table's
directories. A job that fails before the commit leaves the table unchanged. Files are never deleted, so concurrent
readers are unaffected. If two jobs write to a table concurrently, the second fails and can be retried.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kronefolio.operators.columns import require_not_null
from kronefolio.session import settings
from kronefolio.sinks import catalog
from kronefolio.sinks.files import Folder

# Metadata committed atomically with the data, so that a restarted job can tell what has already been applied.
Marks = Mapping[str, Any]

_UNPARTITIONED = ""

# A task keeps one file open per partition up to this limit, and only falls back to sorting its rows beyond it.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


class StaleWriteError(RuntimeError):
    """Another job changed the table after this one had read it."""


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def other_parts(self, parts: Collection[str] | None) -> dict[str, list[str]]:
        """Return the directories retained when the given partitions (all, if ``None``) are overwritten."""
        return (
            {}
            if parts is None
            else {
                part: folders
                for part, folders in self.folders.items()
                if part not in parts
            }
        )


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _data_folder_prefix(version: int) -> str:
    """Return the prefix of a version's data directories, zero-padded so that they sort by version."""
    return f"data/{version:010d}-"


def partition_by_month(date_col: str) -> Column:
    """Return a calendar-month partition expression, with values such as ``2025-06-01``."""
    return F.trunc(date_col, "month")


class StoredTable:
    """A versioned Parquet table at ``path`` with a declared schema.

    ``split_by`` is the partition expression, yielding a date or a simple word; each partition can be read or
    overwritten independently. ``seed`` is an existing Parquet table that supplies the rows until the first write.
    ``write_options`` are passed to Spark's Parquet writer.

    For optimistic concurrency control, a read-modify-write passes ``based_on``, the ``version`` taken before the read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        split_by: Column | None = None,
        seed: str | None = None,
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._part = split_by
        self._seed = seed
        self._write_options = write_options or {}
        self._last_seen = _Version()

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._current().number

    def mark(self, name: str) -> Any:
        """Return the latest commit metadata value for ``name``, or ``None``."""
        return self._current().marks.get(name)

    def folders(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the Parquet directories of the table, or of the given partitions."""
        current = self._current()
        if current.number == 0:
            return [self._seed] if self._seed else []
        selected_parts = current.folders if parts is None else parts
        return self._paths(current.folders.get(part, []) for part in selected_parts)

    def obsolete_folders(self) -> list[str]:
        """List data directories unreferenced by the table or catalog. Safe to delete once no job is using the table."""
        in_use = " ".join(
            [
                *self.folders(),
                *(
                    catalog.get_table_location(self.spark, name)
                    for name in self._published()
                ),
            ]
        )
        names = Folder(self.spark, f"{self.path}/data").names()
        return [f"{self.path}/data/{name}" for name in names if name not in in_use]

    def publish(
        self, relation: catalog.Relation, schema: StructType | None = None
    ) -> None:
        """Register the table, or a subset of its columns, in the catalog. Later writes are visible immediately."""
        marker_file = relation.name.encode().hex()
        if not self._publications.has(marker_file):
            self._publications.create_text(marker_file, relation.name)
        catalog.publish_table(
            self.spark,
            relation,
            schema or self.schema,
            self._location(),
            self._versions.uri,
        )

    def update_catalog(self) -> None:
        """Point the catalog at the current version. It is only stale if a job stopped right after a commit."""
        for name in self._published():
            catalog.set_table_location(self.spark, name, self._location())

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not affect the result."""
        df = self._scan(self.folders(parts), self.schema)
        if parts is not None and self.version == 0:
            return df.filter(self._part.cast("string").isin(list(parts)))
        return df

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read at least the partitions that the rows of ``df`` belong to."""
        return self.read(self.parts_of(df))

    def parts_of(self, df: DataFrame) -> list[str] | None:
        """Return the partitions affected by ``df``, or ``None`` if the table can only be rewritten in full."""
        if self._part is None or self.version == 0:
            return None
        partitions_df = df.select(self._part.alias("part")).dropna().distinct()
        return [part for (part,) in partitions_df.selectExpr("string(part)").collect()]

    def overwrite(
        self,
        df: DataFrame,
        parts: Collection[str] | None = None,
        marks: Marks | None = None,
        based_on: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table, or only the given partitions, and return the written rows.

        Columns outside the schema are kept in the result, but are not part of the table. The rows are not shuffled.
        ``verify`` is called on the written rows before the commit; if it raises, the table is left unchanged.
        """
        current = (
            self._unchanged(based_on) if parts is None else self._own_copy(based_on)
        )
        written = self._write(df, current, gather=False)
        if parts is not None and (unexpected_parts := set(written) - set(parts)):
            raise ValueError(
                f"rows fall outside the parts being replaced: {sorted(unexpected_parts)}"
            )
        if verify:
            verify(self._scan(self._paths([written.values()]), df.schema))
        return self._scan(
            self._commit(current, current.other_parts(parts), [written], marks),
            df.schema,
        )

    def append(self, df: DataFrame, marks: Marks | None = None) -> DataFrame:
        """Append rows without reading or rewriting existing data, and return the written rows."""
        current = self._own_copy()
        return self._scan(
            self._commit(current, current.folders, [self._write(df, current)], marks),
            df.schema,
        )

    def merge(
        self,
        outdated_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        inserts_df: DataFrame,
        based_on: int,
        marks: Marks | None = None,
    ) -> DataFrame:
        """Atomically apply ``transform`` to the partitions containing ``outdated_df`` and append ``inserts_df``.

        Existing rows, including seed rows, are rewritten without a shuffle. Returns the whole table, including the
        extra columns of ``inserts_df`` for the newly written rows.
        """
        current = self._unchanged(based_on)
        parts = self.parts_of(outdated_df)
        if parts is None:
            written = [
                self._write(
                    transform(self.read()).unionByName(inserts_df),
                    current,
                    gather=False,
                )
            ]
        else:
            written = (
                [self._write(transform(self.read(parts)), current, gather=False)]
                if parts
                else []
            )
            written.append(self._write(inserts_df, current))
        retained = current.other_parts(parts)
        unchanged_df = self._scan(self._paths(retained.values()), self.schema)
        written_df = self._scan(
            self._commit(current, retained, written, marks), inserts_df.schema
        )
        return written_df.unionByName(unchanged_df, allowMissingColumns=True)

    @cached_property
    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/versions")

    @cached_property
    def _publications(self) -> Folder:
        return Folder(self.spark, f"{self.path}/published")

    def _published(self) -> list[str]:
        """Return the catalog names this table was published under, excluding any since taken by another table."""
        names = map(self._publications.read_text, self._publications.names())
        return [
            name
            for name in names
            if catalog.origin(self.spark, name) == self._versions.uri
        ]

    def _location(self) -> list[str]:
        return self.folders() or [f"{self.path}/no_rows"]

    def _paths(self, folder_groups: Iterable[Iterable[str]]) -> list[str]:
        return [
            f"{self.path}/{folder}" for folders in folder_groups for folder in folders
        ]

    def _current(self) -> _Version:
        """Find the latest version by exponential search, which relies on version numbers having no gaps."""
        latest, step = self._last_seen.number, 1
        while step:
            if self._versions.has(_version_file_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest > self._last_seen.number:
            self._last_seen = _Version(
                **json.loads(self._versions.read_text(_version_file_name(latest)))
            )
        return self._last_seen

    def _unchanged(self, based_on: int | None) -> _Version:
        current = self._current()
        if based_on not in (None, current.number):
            raise StaleWriteError(
                f"{self.path} was read at version {based_on}, but is now at version {current.number}"
            )
        return current

    def _own_copy(self, based_on: int | None = None) -> _Version:
        if self._seed and self.version == 0:
            self.overwrite(self.read(), based_on=0)
            based_on = 1
        return self._unchanged(based_on)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.range(0).select(
                *(F.lit(None).cast(col.dataType).alias(col.name) for col in schema)
            )
        return self._unpacked(self.spark.read.schema(schema).parquet(*folders))

    def _packed(self, df: DataFrame) -> DataFrame:
        """Encode rows for storage. Subclasses may clear values that :meth:`_unpacked` restores on read."""
        return df

    def _unpacked(self, df: DataFrame) -> DataFrame:
        return df

    def _commit(
        self,
        current: _Version,
        retained: Mapping[str, list[str]],
        writes: Sequence[dict[str, str]],
        marks: Marks | None,
    ) -> list[str]:
        """Commit the retained and newly written directories as the next version, and return the new paths."""
        folders = dict(retained)
        for part, folder in (item for written in writes for item in written.items()):
            folders[part] = [*folders.get(part, []), folder]
        next_version = _Version(
            self._unchanged(current.number).number + 1,
            folders,
            {**current.marks, **(marks or {})},
        )
        self._versions.create_text(
            _version_file_name(next_version.number), json.dumps(asdict(next_version))
        )
        self.update_catalog()
        return self._paths(written.values() for written in writes)

    def _write(
        self, df: DataFrame, current: _Version, gather: bool = True
    ) -> dict[str, str]:
        """Write ``df`` to a new directory and return a mapping from partition to relative path."""
        types = {col.name: col.dataType for col in df.schema}
        if mismatched_cols := [
            col.simpleString()
            for col in self.schema
            if types.get(col.name) != col.dataType
        ]:
            raise ValueError(f"rows for {self.path} lack the columns {mismatched_cols}")
        df = self._packed(require_not_null(df, self.schema))
        folder = _data_folder_prefix(current.number + 1) + uuid.uuid4().hex
        target = f"{self.path}/{folder}"
        if self._part is None:
            df.write.options(**self._write_options).parquet(target)
            return {_UNPARTITIONED: folder}
        partitioned_df = df.withColumn("part", self._part)
        if gather:
            # Rebalance to avoid small files. Salting spreads a large partition, which is then split further by size.
            salted_df = partitioned_df.withColumn(
                "_salt", F.expr("spark_partition_id() DIV 2 % 64")
            )
            partitioned_df = salted_df.hint("rebalance", "part", "_salt").drop("_salt")
        with settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            partitioned_df.write.options(**self._write_options).partitionBy(
                "part"
            ).parquet(target)
        return {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in Folder(self.spark, target).names()
        }


class AccumulatingTable(StoredTable):
    """A merge-on-read table that appends changes, keeping the write cost proportional to the size of the change.

    ``combine`` reduces rows to a smaller, equivalent set, such as sums by key. Compaction is tiered: every 8th write is
    compacted with the previous 7, every 64th with the previous 63, and so on. Both the directory count and the write
    amplification therefore grow logarithmically with the number of writes.
    """

    _FAN_IN = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        split_by: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema, split_by)
        self._combine = combine

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table, or the given partitions, with ``combine`` applied."""
        return self._combine(self.entries(parts))

    def entries(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the stored rows without applying ``combine``."""
        return super().read(parts)

    def add(
        self, df: DataFrame, marks: Marks | None = None, based_on: int | None = None
    ) -> None:
        """Add rows atomically. Writes that trigger a compaction are rebalanced to avoid small files."""
        current = self._unchanged(based_on)
        compaction_span = 1
        while (current.number + 1) % (compaction_span * self._FAN_IN) == 0:
            compaction_span *= self._FAN_IN
        cutoff = _data_folder_prefix(current.number + 2 - compaction_span)
        retained = {
            part: [path for path in folders if path < cutoff]
            for part, folders in current.folders.items()
        }
        to_compact = self._paths(
            [path for path in folders if path >= cutoff]
            for folders in current.folders.values()
        )
        combined_df = self._combine(self._scan(to_compact, self.schema).unionByName(df))
        self._commit(
            current,
            retained,
            [self._write(combined_df, current, gather=bool(to_compact))],
            marks,
        )
