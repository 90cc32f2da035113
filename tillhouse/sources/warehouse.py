"""A directory of Parquet tables updated with the write-audit-publish pattern.

Plain Parquet has no transactions, so data is never modified in place. Every write goes to a new
folder, and a small JSON manifest lists the folders that make up each table. A job commits by
publishing the next manifest as its last step. A job that fails before the commit has no visible
effect and is safe to rerun, and readers never see a fact table without its dimensions.

    <root>/_manifests/0000000007.json
    <root>/<layer>/<table>/<version>-<random>/part-*.parquet

A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy, deepcopy
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.operators.sizes import exceeds_broadcast_threshold
from tillhouse.runtime import create_temp_dir
from tillhouse.schemas import Table, ddl
from tillhouse.sources.files import Folder

INSERTED = "inserted"
DELETED = "deleted"

# Metadata columns stored on merged rows in addition to the table's own columns.
MERGE_COLUMNS = {"merge_action": "string", "merge_no": "int"}
NOT_DELETED = f"merge_action IS DISTINCT FROM '{DELETED}'"

# The folders of a table partitioned by month end in ``month=2016-03`` or ``month=undated``.
MONTH, UNDATED = "month", "undated"
_CATALOG_METADATA_KEY = "catalog.views"


def build_superseded_condition(table: Table) -> str:
    """Build the join condition under which a ``correction`` row supersedes a ``written`` row."""
    same_key = " AND ".join(
        f"written.{column} <=> correction.{column}" for column in table.key
    )
    return f"{same_key} AND coalesce(written.merge_no, 0) < correction.merge_no"


@dataclass
class TableLayout:
    """A table's schema, key and data folders: base data plus the deltas written by merges."""

    columns: dict[str, str]
    key: list[str]
    rows: list[str] = field(default_factory=list)
    inserts: list[str] = field(default_factory=list)
    corrections: list[str] = field(default_factory=list)
    merges: int = 0
    sought: list[str] = field(default_factory=list)

    @classmethod
    def empty(cls, table: Table) -> TableLayout:
        return cls(
            dict(table.columns), list(table.key), sought=[*table.unique, *table.sought]
        )

    @property
    def folders(self) -> list[str]:
        return [*self.rows, *self.inserts, *self.corrections]

    @property
    def by_month(self) -> dict[str, str]:
        """A mapping from each month partition folder to its partition value."""
        split_paths = (folder.partition(f"/{MONTH}=") for folder in self.rows)
        return {"".join(parts): parts[2] for parts in split_paths if parts[1]}

    @property
    def loose_rows(self) -> list[str]:
        """The unpartitioned base data folders, oldest first."""
        by_month = self.by_month
        return [folder for folder in self.rows if folder not in by_month]


@dataclass
class Manifest:
    """One version of a warehouse: table layouts by path, plus job metadata in ``notes``."""

    version: int = 0
    tables: dict[str, TableLayout] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        content = json.loads(text)
        tables = {
            path: TableLayout(**layout)
            for path, layout in content.pop("tables").items()
        }
        return cls(tables=tables, **content)


class Warehouse:
    """The tables under ``root``, at the latest version committed when it was opened or updated.

    If ``root`` is omitted, a new warehouse is created in the session's shared temporary directory,
    which is removed when the application exits. A table is compacted once it has accumulated
    ``max_merges`` merges or its corrections exceed the broadcast threshold. Appended folders are
    also compacted once there are ``max_merges`` of them.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, max_merges: int = 64
    ):
        self.spark = spark
        self.root = Folder(spark, root or create_temp_dir(spark, "warehouse")).uri
        self.max_merges = max_merges
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._manifest = self._published(since=0)
        self._updating = False
        self._shown: dict[str, str] = {}

    def tables(self) -> list[Table]:
        """Return all existing tables, with their columns and keys."""
        return [
            Table(
                *path.split("/"),
                layout.columns,
                tuple(layout.key),
                sought=tuple(layout.sought),
            )
            for path, layout in sorted(self._manifest.tables.items())
        ]

    def has(self, table: Table) -> bool:
        return table.path in self._manifest.tables

    def layout(self, table: Table) -> TableLayout:
        return self._manifest.tables.get(table.path) or TableLayout.empty(table)

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small metadata value that a job committed with its data, such as progress."""
        return self._manifest.notes.get(name, default)

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        layout = self.layout(table)
        if layout.corrections:
            return self.read_merged(table).drop("merge_action")
        return self._scan(layout.folders, table.columns)

    def snapshot(self) -> Warehouse:
        """Return a snapshot of the warehouse for reading, isolated from later updates."""
        snapshot = copy(self)
        snapshot._manifest = deepcopy(self._manifest)
        return snapshot

    def read_months(
        self, table: Table, start: date, end: date, undated: bool
    ) -> DataFrame:
        """Read the table, pruning month partitions outside the range ``start`` to ``end``.

        Rows are not filtered, so the result may still include rows outside the range.
        """
        bounds = (start.isoformat()[:7], end.isoformat()[:7])
        snapshot = self.snapshot()
        for folder, month in self.layout(table).by_month.items():
            if not (undated if month == UNDATED else bounds[0] <= month <= bounds[1]):
                snapshot.layout(table).rows.remove(folder)
        return snapshot.read(table)

    def read_files(self, table: Table) -> DataFrame:
        """Return every stored row, including superseded ones, with its ``file_path``."""
        folders = self.layout(table).folders
        path_expr = "_metadata.file_path" if folders else "string(NULL) AS file_path"
        return self._scan(folders, table.columns).selectExpr("*", path_expr)

    def written_since_months(self, other: Table, table: Table) -> bool:
        """Return whether ``other`` was written to after ``table`` was partitioned by month."""
        base_version = min(map(_parse_version, self.layout(table).by_month), default=0)
        return any(
            _parse_version(folder) > base_version
            for folder in self.layout(other).folders
        )

    def read_merged(self, table: Table, untouched: str = "kept") -> DataFrame:
        """Return the current rows, with the latest merge's action on each in ``merge_action``.

        Superseded rows are removed by an anti join with the corrections. Corrections are stored in
        separate folders, so Spark knows their size and avoids shuffling the table while they are
        small enough to broadcast.
        """
        layout = self.layout(table)
        columns = {**table.columns, **MERGE_COLUMNS}
        written = (
            self._scan(layout.folders, columns).filter(NOT_DELETED).alias("written")
        )
        corrections = self._scan(layout.corrections, columns).alias("correction")
        action = f"if(merge_no = {layout.merges}, merge_action, '{untouched}') AS merge_action"
        current = written.join(
            corrections, expr(build_superseded_condition(table)), "left_anti"
        )
        return current.selectExpr(*table.columns, action)

    @contextmanager
    def update(self) -> Iterator[None]:
        """Commit the block's writes and metadata atomically, or roll them back if it fails.

        Reads within the block see its writes. A nested block joins the outer transaction.
        """
        if self._updating:
            yield
            return
        base_manifest = self._published(self._manifest.version)
        self._manifest, self._updating = deepcopy(base_manifest), True
        try:
            yield
            if self._manifest != base_manifest:
                self._manifest.version += 1
                manifest_json = json.dumps(asdict(self._manifest), indent=1)
                self._manifests.publish_text(
                    _manifest_name(self._manifest.version), manifest_json
                )
        except BaseException:
            self._manifest = base_manifest
            raise
        finally:
            self._updating = False
        self._move_views_on()

    def show_in_catalog(self, schema_prefix: str, templates: Mapping[str, str]) -> None:
        """Maintain a catalog view ``<schema_prefix><layer>.<table>`` of each table's current rows.

        Any job that commits an update also refreshes the views. ``templates`` maps selected table
        paths to a SQL template in which ``{rows}`` is replaced by the query for those rows.
        """
        self.set_note(
            _CATALOG_METADATA_KEY,
            {"schema_prefix": schema_prefix, "wrappers": dict(templates)},
        )

    def set_note(self, name: str, value: Any) -> None:
        with self.update():
            self._manifest.notes[name] = value

    def create(self, *tables: Table) -> None:
        """Create each missing table as an empty table in its layer's folder."""
        with self.update():
            for table in tables:
                if not self.has(table):
                    self._folder(table.path).create()
                    self._manifest.tables[table.path] = TableLayout.empty(table)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        with self.update():
            layout = TableLayout.empty(table)
            layout.rows.append(self._write(table, _cast_to_schema(df, table.columns)))
            self._manifest.tables[table.path] = layout
        return self._scan(layout.rows, table.columns)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` without changing existing rows and return the written rows."""
        if table.key:
            raise ValueError(f"{table.path} has a key, so rows must be merged into it")
        with self.update():
            layout = self._manifest.tables.setdefault(
                table.path, TableLayout.empty(table)
            )
            folder = self._write(table, _cast_to_schema(df, table.columns))
            if (written := self._scan([folder], table.columns)).isEmpty():
                self._folder(folder).remove()
                return self._scan([], table.columns)
            if len(layout.loose_rows) >= self.max_merges:
                self._combine(table, self._small_folders(table))
            layout.rows.append(folder)
        return written

    def merge(self, table: Table, changes: DataFrame) -> DataFrame:
        """Upsert or delete rows by the table's key and return the written changes.

        ``changes`` has one row per key and a ``merge_action``: ``'inserted'`` for a key known to
        be new, ``'deleted'`` to delete the key, and any other value to upsert the row.
        Only the changes are written, so the cost does not grow with the table.
        """
        if not table.key:
            raise ValueError(f"{table.path} has no key to merge on")
        columns = {**table.columns, "merge_action": "string"}
        with self.update():
            if self.layout(table).merges >= self.max_merges:
                self.compact(table)
            layout = self._manifest.tables.setdefault(
                table.path, TableLayout.empty(table)
            )
            layout.merges += 1
            delta = _cast_to_schema(changes, columns).selectExpr(
                "*",
                f"{layout.merges} AS merge_no",
                f"merge_action <=> '{INSERTED}' AS new_keys",
            )
            folder = self._write(table, delta, "new_keys")
            delta_folders = {
                "new_keys=true": layout.inserts,
                "new_keys=false": layout.corrections,
            }
            partitions = sorted(delta_folders.keys() & self._folder(folder).names())
            for partition in partitions:
                delta_folders[partition].append(f"{folder}/{partition}")
            if exceeds_broadcast_threshold(
                self._scan(layout.corrections, columns).select(*table.key)
            ):
                self._apply_corrections(table)
        return self._scan(
            [f"{folder}/{partition}" for partition in partitions], columns
        )

    def compact(self, table: Table) -> None:
        """Compact previous merges or appends into one folder, so reads are a plain scan again."""
        with self.update():
            if self.layout(table).merges:
                self.replace(table, self.read(table))
            else:
                self._combine(table, self.layout(table).loose_rows)

    def replace_by_month(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table like :meth:`replace`, partitioning by the :data:`MONTH` column."""
        with self.update():
            folder = self._write(table, df.select(*table.columns, MONTH), MONTH)
            partitions = (
                name for name in self._folder(folder).names() if name.startswith(MONTH)
            )
            layout = self._manifest.tables[table.path] = TableLayout.empty(table)
            layout.rows = [f"{folder}/{name}" for name in partitions]

    def unused_folders(self) -> list[str]:
        """List orphaned folders from old versions and failed jobs, for a retention job to delete.

        They are never deleted here, because a reader may still be using an earlier version.
        """
        manifest = self._published(since=0)
        next_version = f"{manifest.version + 1:010d}"
        unused = []
        for path, layout in sorted(manifest.tables.items()):
            used = {
                folder.removeprefix(f"{path}/").partition("/")[0]
                for folder in layout.folders
            }
            unreferenced = sorted(set(self._folder(path).names()) - used)
            unused += [
                f"{self.root}/{path}/{name}"
                for name in unreferenced
                if name < next_version
            ]
        return unused

    def _published(self, since: int) -> Manifest:
        """Load the latest committed manifest.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, step = since, 1
        while self._manifests.has(_manifest_name(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._manifests.has(_manifest_name(version + step))
        if not version:
            return Manifest()
        return Manifest.from_json(self._manifests.read_text(_manifest_name(version)))

    def _small_folders(self, table: Table) -> list[str]:
        """Select the appended folders to compact.

        The oldest folders are skipped while each is larger than all newer ones combined. The two
        newest folders are always selected.
        """
        folders = self.layout(table).loose_rows
        sizes = [self._folder(folder).size() for folder in folders]
        small_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return folders[next(small_indices, -2) :]

    def _combine(self, table: Table, folders: Sequence[str]) -> None:
        if len(folders) > 1:
            layout = self.layout(table)
            df = self._scan(folders, table.columns)
            remaining_folders = [
                folder for folder in layout.rows if folder not in folders
            ]
            layout.rows = [*remaining_folders, self._write(table, df)]

    def _apply_corrections(self, table: Table) -> None:
        """Rewrite the table without superseded rows, preserving the latest merge's actions."""
        merged = self.read_merged(table, untouched="")
        current = merged.selectExpr("*", "int(merge_action <> '') AS merge_no")
        layout = TableLayout.empty(table)
        layout.inserts, layout.merges = [self._write(table, current)], 1
        self._manifest.tables[table.path] = layout

    def _move_views_on(self) -> None:
        """Refresh the catalog views.

        Dimensions are refreshed before the fact table, so readers never see orphaned foreign keys.
        """
        catalog_config = self.note(_CATALOG_METADATA_KEY)
        for table in self.tables() if catalog_config else ():
            schema = catalog_config["schema_prefix"] + table.layer
            template = catalog_config["wrappers"].get(table.path, "{rows}")
            view = f"{schema}.{table.name}"
            query = template.format(rows=self._statement(table))
            if self._shown.get(view) != query:
                location = json.dumps(f"{self.root}/_schemas/{table.layer}")
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}"
                )
                self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
                self._shown[view] = query

    def _statement(self, table: Table) -> str:
        """Build the SQL equivalent of :meth:`read` over the table's folders."""
        layout = self.layout(table)
        columns = ", ".join(table.columns)

        def format_source(folders: Sequence[str]) -> str:
            return f"parquet.`{self.root}/{{{','.join(folders)}}}`"

        if not layout.folders:
            return build_empty_query(table.columns)
        if not layout.corrections:
            return f"SELECT {columns} FROM {format_source(layout.folders)}"
        delta_source = format_source([*layout.inserts, *layout.corrections])
        written_query = (
            f"SELECT {columns}, merge_no FROM {delta_source} WHERE {NOT_DELETED}"
        )
        if layout.rows:
            written_query += (
                f" UNION ALL SELECT {columns}, NULL FROM {format_source(layout.rows)}"
            )
        return f"""
            SELECT {columns} FROM ({written_query}) AS written
            LEFT ANTI JOIN {format_source(layout.corrections)} AS correction ON {build_superseded_condition(table)}
        """

    def _folder(self, path: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{path}")

    def _write(self, table: Table, df: DataFrame, *partition_by: str) -> str:
        folder = (
            f"{table.path}/{self._manifest.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        )
        writer = df.write.option("parquet.bloom.filter.adaptive.enabled", True)
        for name in (*table.key, *table.unique, *table.sought):
            writer.option(f"parquet.bloom.filter.enabled#{name}", True)
            # Candidate Bloom filter sizes range from 1 MB down to 1 KB, so small files stay small.
            writer.option(f"parquet.bloom.filter.candidates.number#{name}", 11)
        writer.parquet(f"{self.root}/{folder}", partitionBy=list(partition_by) or None)
        return folder

    def _scan(self, folders: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        if not folders:
            return self.spark.sql(build_empty_query(columns))
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(ddl(columns)).parquet(*paths)


def build_empty_query(columns: Mapping[str, str]) -> str:
    """Build a query that returns no rows and has the given schema."""
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return f"SELECT {nulls} LIMIT 0"


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_version(folder: str) -> int:
    return int(folder.split("/")[2].partition("-")[0])


def _cast_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
    )
