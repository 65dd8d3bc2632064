"""Versioned Parquet tables under one root folder, registered in the Spark catalog.

A table is stored in ``<root>/<layer>/<table>/v<n>``, where the highest ``n`` is current. Replacing it
creates the next version, and appending adds a ``load-*`` folder to the current one. Both commit with a
single rename, so an interrupted job leaves the table unchanged, and a job can replace a table it reads.
This requires a single writer per table and a file system with atomic renames.

A table with ``bucket_by`` is hash-partitioned into ``bucket=<n>`` folders of bounded size on its first
update or append, so a small batch reads and writes only the buckets that contain its keys.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, raise_error, regexp_extract, when, xxhash64
from pyspark.sql.types import StructField, StructType

from cupel.operators.access import TAG_KEY, get_column_tags, tag_columns
from cupel.operators.sorting import sort_evenly
from cupel.session import configure
from cupel.storage.folders import (
    Folder,
    ManagedFolder,
    file_stream_reader,
    literal_pattern,
    write_atomically,
)
from cupel.storage.scratch import create_scratch_folder
from cupel.tables import LAYERS, Table, View

# A table is rebucketed when its average bucket size or its number of loads exceeds these limits.
BUCKET_BYTES = 64 * 2**20
MAX_BUCKETED_LOADS = 256
MIN_BUCKETS = 8


class Backlog(NamedTuple):
    """A table's unprocessed rows, or None. For a new version, ``is_whole`` is set and ``rows`` is the full table."""

    rows: DataFrame | None
    is_whole: bool


class Warehouse:
    """Manages the tables under ``root``, which defaults to a new scratch folder.

    Each layer is a catalog database whose name starts with ``catalog_prefix``. The prefix defaults to
    the name of the root folder, so ``/data/shop`` holds ``shop_gold.fact_sales``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        catalog_prefix: str | None = None,
    ):
        self.spark = configure(spark)
        self.root = Folder(spark, root) if root else create_scratch_folder(spark)
        default_prefix = (
            re.sub(r"\W", "_", self.root.name, flags=re.ASCII).lower() + "_"
        )
        self._prefix = default_prefix if catalog_prefix is None else catalog_prefix
        self._schemas: dict[Table, StructType] = {}
        self._registered: dict[Table, StructType] = {}
        self._written: dict[Table, list[ManagedFolder]] = {}
        self._swapped_in: set[str] = set()
        self._swapped_out: dict[Table, ManagedFolder] = {}

    def catalog_name(self, relation: Table | View) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"`{self._prefix}{relation.layer}`.`{relation.name}`"

    def exists(self, table: Table) -> bool:
        return bool(self._versions(table))

    def version(self, table: Table) -> str:
        """Return the current version name, which changes whenever the table is replaced."""
        return self._current(table).name

    def declare(self, *tables: Table) -> None:
        """Register the tables in the catalog, creating missing ones as empty tables. Existing rows are preserved."""
        for table in tables:
            if not self.exists(table):
                self._next_version(table).create()
                self._schemas[table] = table.schema
            self._register(table)

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table. Later appends are not visible in the result."""
        current = self._current(table)
        df = self._scan(table, [current])
        for folder in self._stranded(table, current):
            df = df.union(
                self._scan(table, [folder], base=str(folder).rpartition("/")[0])
            )
        return df

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match ``keys_df`` on ``bucket_by``, pruning all other buckets."""
        if not self.exists(table) or not (
            num_buckets := _bucket_count(current := self._current(table))
        ):
            return self.read(table)
        bucket_names = {
            f"bucket={n}"
            for (n,) in keys_df.select(_bucket_id(table, num_buckets))
            .distinct()
            .collect()
        }
        roots = [current, *(current / name for name in current.names("load-"))]
        folders = [
            root / name for root in roots for name in root.names("bucket=")
        ] + self._stranded(table, current)
        return self._scan(
            table, [folder for folder in folders if folder.name in bucket_names]
        )

    def has_load(self, table: Table, load_id: str) -> bool:
        """Return whether this load was appended since the table was created or last replaced."""
        return (self._current(table) / f"load-{load_id}").exists()

    @contextmanager
    def backlog(self, source: Table, consumer: Table) -> Iterator[Backlog]:
        """Yield the ``source`` rows not yet applied to ``consumer``, and mark them as applied if the block succeeds."""
        current = self._current(source)
        marker_root = self._folder(consumer) / "_applied"
        version_marker = marker_root / f"{source}-{current.name}"
        markers = {
            current / name: marker_root / f"{version_marker.name}-{name}"
            for name in current.names("load-")
        }
        pending_loads = {
            load: marker for load, marker in markers.items() if not marker.exists()
        }
        folders = list(pending_loads) if version_marker.exists() else [current]
        yield Backlog(
            self._scan(source, folders) if folders else None,
            not version_marker.exists(),
        )
        for marker in (*pending_loads.values(), version_marker):
            marker.create()

    def read_appended(self, table: Table) -> DataFrame:
        """Read the rows appended since the table was created or last replaced."""
        current = self._current(table)
        return self._scan(table, [current / name for name in current.names("load-")])

    def stream(self, table: Table) -> DataFrame:
        """Stream the existing and future rows of an append-only table.

        The stream fails once the table is replaced. If recreated and restarted from the same checkpoint,
        it emits all rows of the new version.
        """
        reader = (
            file_stream_reader(self.spark)
            .schema(self._schema(table))
            .options(**_read_options(table))
        )
        pinned_version = _parse_version_number(self._current(table).name)
        file_version = regexp_extract(
            "_metadata.file_path", r".*/v(\d{10})[-/]", 1
        ).cast("bigint")
        stale_error = raise_error(
            lit(
                f"{table} was replaced; start the stream again to follow its new version"
            )
        )
        df = reader.parquet(f"{literal_pattern(self._folder(table))}/v*")
        return df.filter(
            when(file_version > pinned_version, stale_error).otherwise(
                file_version == pinned_version
            )
        )

    def replace(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        """Create or replace a table. Repeating the latest ``load_id`` is a no-op."""
        if not (
            load_id
            and self.exists(table)
            and self._current(table).name.endswith(f"-{load_id}")
        ):
            self._add_version(table, df, load_id)

    def append(
        self, table: Table, df: DataFrame, load_id: str | None = None
    ) -> DataFrame:
        """Append ``df`` atomically and return the appended rows as stored. Idempotent per ``load_id``."""
        if table.partition_by:
            raise ValueError(f"{table} is partitioned; use replace_partitions")
        if table not in self._registered:
            self.declare(table)
        load_id = load_id or uuid.uuid4().hex
        if not self.has_load(table, load_id):
            num_buckets = (
                self._fit_buckets(table, MAX_BUCKETED_LOADS) if table.bucket_by else 0
            )
            self._write(
                table, df, self._current(table) / f"load-{load_id}", num_buckets
            )
            self.spark.catalog.refreshTable(self.catalog_name(table))
        return self._scan(table, [self._current(table) / f"load-{load_id}"])

    def update(
        self,
        table: Table,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Rewrite the buckets that ``keys_df`` hashes to by applying ``transform``. Idempotent per ``load_id``.

        ``transform`` must return every row to retain, and must not return rows from other buckets.
        """
        self.finish_swaps(table)
        load_id = load_id or uuid.uuid4().hex
        if (self._folder(table) / f"_applied/{load_id}").exists():
            return
        num_buckets = self._fit_buckets(table, max_loads=0)
        current = self._current(table)
        bucket_names = [
            f"bucket={n}"
            for (n,) in keys_df.select(_bucket_id(table, num_buckets))
            .distinct()
            .collect()
        ]
        stored_df = self._scan(
            table, [current / name for name in set(bucket_names) & set(current.names())]
        )
        staged = self._write(
            table,
            transform(stored_df),
            ManagedFolder(self._folder(table), "_changed-"),
            num_buckets,
        )
        # Create a folder for every affected bucket so that buckets left empty are replaced too.
        for name in bucket_names:
            (staged / name).create()
        staged.move_to((current / "_incoming").create() / load_id)
        self._swap(table, staged, is_own=True)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` one at a time, leaving other partitions untouched.

        Like old versions, replaced partitions are retained alongside the table.
        """
        self.finish_swaps(table)
        incoming = (self._current(table) / "_incoming").create() / uuid.uuid4().hex
        self._swap(table, self._write(table, df, incoming), is_own=True)

    def finish_swaps(self, table: Table) -> None:
        """Commit any partitions or buckets that an interrupted run fully staged but did not swap in."""
        incoming = self._current(table) / "_incoming"
        for name in incoming.names():
            self._swap(table, incoming / name, is_own=False)

    def publish(self, view: View) -> DataFrame:
        """Create or replace a view. The view reflects later appends to and rebuilds of its source tables."""
        source_names = {table.name: self.catalog_name(table) for table in view.sources}
        self.declare(
            *(table for table in view.sources if table not in self._registered)
        )
        self._create_layer(view.layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(view)} AS {view.query.format(**source_names)}"
        )
        return self.spark.table(self.catalog_name(view))

    def describe(self, table: Table) -> DataFrame:
        """Return the table's columns, comments, partitioning, clustering and location."""
        self._register(table)
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.catalog_name(table)}")

    def superseded(self, table: Table) -> list[str]:
        """List unreferenced data folders: old versions, replaced partitions or buckets, and incomplete writes.

        Call only while no job is writing to the table. Deleting folders from earlier runs is left to their owner.
        """
        folder = self._folder(table)
        unreferenced = [
            name
            for name in folder.names()
            if name.startswith(("replaced-", "_staged-", "_changed-"))
        ]
        return [
            str(folder / name) for name in self._versions(table)[:-1] + unreferenced
        ]

    def _folder(self, table: Table) -> Folder:
        return self.root / f"{table.layer}/{table.name}"

    def _versions(self, table: Table) -> list[str]:
        return self._folder(table).names("v")

    def _current(self, table: Table) -> Folder:
        versions = self._versions(table)
        if not versions:
            raise FileNotFoundError(f"There is no table {table} in {self.root}")
        return self._folder(table) / versions[-1]

    def _next_version(self, table: Table, load_id: str | None = None) -> Folder:
        latest = max(map(_parse_version_number, self._versions(table)), default=0)
        return self._folder(table) / (
            f"v{latest + 1:010d}" + (f"-{load_id}" if load_id else "")
        )

    def _add_version(
        self, table: Table, df: DataFrame, label: str | None, num_buckets: int = 0
    ) -> None:
        written_versions = self._written.setdefault(table, [])
        written_versions.append(
            self._write(table, df, self._next_version(table, label), num_buckets)
        )
        self._schemas[table] = _schema_with_tags(table, df.schema)
        self._register(table)
        # Of the old versions written by this run, retain only the previous one, for in-flight queries.
        if len(written_versions) > 2:
            written_versions.pop(0).delete()

    def _fit_buckets(self, table: Table, max_loads: int) -> int:
        """Rebucket the table if needed and return its bucket count. New buckets are sized to allow 2x growth."""
        current = self._current(table)
        num_buckets = _bucket_count(current)
        size_bytes = current.size()
        if (
            size_bytes >= num_buckets * BUCKET_BYTES
            or len(current.names("load-")) > max_loads
        ):
            num_buckets = max(MIN_BUCKETS, 2 * size_bytes // BUCKET_BYTES)
            if size_bytes:
                self._add_version(
                    table, self.read(table), f"{num_buckets}-buckets", num_buckets
                )
            else:
                self._next_version(table, f"{num_buckets}-buckets").create()
                self._register(table)
        return num_buckets

    def _swap(self, table: Table, incoming: Folder, is_own: bool) -> None:
        """Swap each partition or bucket in ``incoming`` into the table, moving the one it replaces to a backup."""
        current = self._current(table)
        table_folder = self._folder(table)
        # Back up data written by this run separately, so it can be deleted after the next swap.
        own_backup = ManagedFolder(table_folder, "replaced-")
        other_backup = ManagedFolder(table_folder, "replaced-")
        for name in incoming.names(f"{table.partition_by or 'bucket'}="):
            target = current / name
            if target.exists():
                target.move_to(
                    (
                        own_backup if str(target) in self._swapped_in else other_backup
                    ).create()
                    / name
                )
            (incoming / name).move_to(target)
            (self._swapped_in.add if is_own else self._swapped_in.discard)(str(target))
        incoming.move_to((table_folder / "_applied").create() / incoming.name)
        if previous_backup := self._swapped_out.get(table):
            previous_backup.delete()
        self._swapped_out[table] = own_backup
        self._register(table)

    def _stranded(self, table: Table, current: Folder) -> list[Folder]:
        """Return staged partitions or buckets that are missing from the table, e.g. after a crash between renames."""
        if not (table.partition_by or table.bucket_by):
            return []
        pending_swaps = [
            current / f"_incoming/{name}" for name in (current / "_incoming").names()
        ]
        prefix = f"{table.partition_by or 'bucket'}="
        return [
            swap / name
            for swap in pending_swaps
            for name in swap.names(prefix)
            if not (current / name).exists()
        ]

    def _write(
        self, table: Table, df: DataFrame, target: Folder, num_buckets: int = 0
    ) -> ManagedFolder:
        df = _repartition_for_write(_conform_to_schema(df, table), table)
        writer = (
            df.write.partitionBy(table.partition_by) if table.partition_by else df.write
        )
        if num_buckets:
            df = df.withColumn("bucket", _bucket_id(table, num_buckets))
            writer = df.hint("rebalance", "bucket").write.partitionBy("bucket")
        return write_atomically(writer.parquet, self._folder(table), target)

    def _scan(
        self, table: Table, folders: list[Folder], base: str | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(self._schema(table)).options(
            **_read_options(table)
        )
        df = (reader.option("basePath", base) if base else reader).parquet(
            *map(str, folders)
        )
        # Spark puts the partition column last, so restore the declared column order.
        return df.select(table.columns) if table.partition_by else df

    def _schema(self, table: Table) -> StructType:
        """Return the declared schema merged with the column tags stored in the Parquet files."""
        if table not in self._schemas:
            reader = self.spark.read.schema(table.schema).options(
                **_read_options(table)
            )
            files = reader.parquet(str(self._current(table))).inputFiles()
            stored_schema = (
                self.spark.read.parquet(files[0]).schema if files else table.schema
            )
            self._schemas[table] = _schema_with_tags(table, stored_schema)
        return self._schemas[table]

    def _create_layer(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self._prefix}{layer}` "
            f"COMMENT {_quote_sql_literal(LAYERS[layer])} LOCATION {_quote_sql_literal(self.root / layer)}"
        )

    def _register(self, table: Table) -> None:
        """Register the current version in the catalog as an external table."""
        name = self.catalog_name(table)
        schema = self._schema(table)
        location = self._current(table)
        if self._registered.get(table) == schema and not table.partition_by:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_literal(location)}"
            )
            return
        self._create_layer(table.layer)
        self._unregister(name)
        # DDL cannot express column tags, so tagged tables rely on partition discovery instead.
        if table.partition_by and not get_column_tags(schema):
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet PARTITIONED BY ({table.partition_by}) "
                f"COMMENT {_quote_sql_literal(table.description)} LOCATION {_quote_sql_literal(location)} "
                f"TBLPROPERTIES (clustered_by = {_quote_sql_literal(','.join(table.cluster_by))})"
            )
            self.spark.catalog.recoverPartitions(name)
        else:
            options = _read_options(table)
            self.spark.catalog.createTable(
                name, str(location), "parquet", schema, table.description, **options
            )
        self._registered[table] = schema

    def _unregister(self, name: str) -> None:
        """Drop an external table's catalog entry. Raise for other types: dropping a managed table deletes its files."""
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is taken by something else; choose another catalog_prefix"
                )
            self.spark.sql(f"DROP TABLE {name}")


def _quote_sql_literal(value: object) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", str(value)) + "'"


def _parse_version_number(version: str) -> int:
    return int(version[1:].partition("-")[0])


def _bucket_count(version: Folder) -> int:
    """Return the number of buckets in a table version, or 0 if it is not bucketed."""
    match = re.fullmatch(r"v\d+-(\d+)-buckets", version.name)
    return int(match[1]) if match else 0


def _bucket_id(table: Table, num_buckets: int) -> Column:
    return pmod(xxhash64(F.expr(table.bucket_by)), num_buckets)


def _read_options(table: Table) -> dict[str, str]:
    return {} if table.partition_by else {"recursiveFileLookup": "true"}


def _schema_with_tags(table: Table, source_schema: StructType) -> StructType:
    """Return the table's schema with tags inherited from columns of the same name in ``source_schema``."""
    inherited_tags = {
        name: {TAG_KEY: tag} for name, tag in get_column_tags(source_schema).items()
    }
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                field.nullable,
                inherited_tags.get(field.name, {}) | field.metadata,
            )
            for field in table.fields
        ]
    )


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast ``df`` to the table's schema, apply declared and inherited tags, and enforce NOT NULL constraints."""

    def build_column_expr(field: StructField) -> str:
        expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        if not field.nullable and df.schema[field.name].nullable:
            expr = f"coalesce({expr}, raise_error('{table}.{field.name} is required but a row has no value'))"
        return f"{expr} AS `{field.name}`"

    conformed_df = df.selectExpr([build_column_expr(field) for field in table.fields])
    return tag_columns(
        conformed_df, get_column_tags(_schema_with_tags(table, df.schema))
    )


def _repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Repartition so that each small partition is written as one file and large ones are split across tasks."""
    partition_cols = [table.partition_by] if table.partition_by else []
    if table.cluster_by:
        return sort_evenly(df, [*partition_cols, *table.cluster_by])
    return df.hint("rebalance", *partition_cols) if partition_cols else df
