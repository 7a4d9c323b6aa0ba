"""A directory-based table store with atomic multi-table commits.

Jobs must tolerate crashes and duplicate deliveries while using plain Parquet or CSV. Each change
therefore writes regular datasets to a new subfolder, then commits a small JSON manifest listing the
folders of each table. Readers use the latest manifest. Nothing is overwritten or deleted::

    store/_commits/000002.json
    store/000001-3fa85f64/lines/Year=2024/
    store/000002-9c1d77be/lines/Year=2025/
    store/000002-9c1d77be/year_summary/

An append or upsert writes only its own rows as a new layer, and readers resolve each key to the latest layer that
contains it (merge-on-read). Beyond ``MAX_LAYERS``, the newest layers of similar size are compacted, so a row is
rewritten only after a comparable amount of newer data has arrived. Concurrent writers are not supported.
"""

import json
import posixpath
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import chain, groupby
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.frames import stacked
from quayside.operators.joins import broadcast_if_small
from quayside.sources import files
from quayside.sources.tables import build_table_reader, write_dataset

MAX_LAYERS = 8

_TOMBSTONE = "_removed"
_CHANGE_FOLDER_RE = re.compile("(?P<version>[0-9]{6,})-[0-9a-f]{8}")


class NoSuchTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


class ReconciliationError(RuntimeError):
    """Raised to abort a change when a job's output does not reconcile with its input."""


@dataclass(frozen=True)
class _Table:
    fmt: str
    schema: dict
    folders: list[str]
    key: list[str] = field(default_factory=list)

    @property
    def layers(self) -> dict[str, list[str]]:
        """The table's folders grouped by dataset path, oldest first."""
        return {
            path: list(group)
            for path, group in groupby(
                self.folders, lambda folder: "/".join(folder.split("/")[:2])
            )
        }


def _find(
    tables: dict[str, _Table], name: str, or_empty: StructType | None = None
) -> _Table:
    if name in tables:
        return tables[name]
    if or_empty is None:
        raise NoSuchTableError(
            f"No table {name} is stored; there are: {', '.join(sorted(tables)) or 'none'}"
        )
    return _Table("parquet", or_empty.jsonValue(), [])


class Store:
    """A snapshot of the tables under ``path``, as of opening the store or the last commit through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        commits = [
            name
            for name in files.list_child_names(spark, f"{self.path}/_commits")
            if name.endswith(".json")
        ]
        self.version = max(
            (int(name.removesuffix(".json")) for name in commits), default=0
        )
        manifest = (
            json.loads(files.read_text(spark, self._commit_path(self.version)))
            if commits
            else {}
        )
        self._applied: dict[str, int] = manifest.get("applied", {})
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }

    @property
    def tables(self) -> list[str]:
        """The names of the stored tables."""
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the table's current folders. For an upserted table, these may also contain superseded rows."""
        return [f"{self.path}/{folder}" for folder in _find(self._tables, name).folders]

    def partitions(self, name: str) -> dict[int, list[str]]:
        """Return the :meth:`folders` of a partitioned table, grouped by partition value."""
        folders_by_partition: dict[int, list[str]] = {}
        for folder in self.folders(name):
            if value := posixpath.basename(folder).partition("=")[2]:
                folders_by_partition.setdefault(int(value), []).append(folder)
        return folders_by_partition

    def location(self, name: str) -> str:
        """Return the dataset path of a table produced by a single write, such as a report table."""
        table = _find(self._tables, name)
        if len(table.layers) != 1 or table.key:
            raise ValueError(
                f"The table {name} is spread over several changes; read it through the store"
            )
        return f"{self.path}/{next(iter(table.layers))}"

    def read(self, name: str, or_empty: StructType | None = None) -> DataFrame:
        """Read a table. If it is missing and ``or_empty`` is given, return an empty DataFrame with that schema."""
        return self._scan(_find(self._tables, name, or_empty))

    def has_applied(self, change_id: str, step: int = 0) -> bool:
        """Return whether ``change_id`` was committed at ``step`` or later, in which case it can be skipped."""
        return self._applied.get(change_id, -1) >= step

    def superseded_folders(self) -> list[str]:
        """Return the subfolders of past changes that no table references. Deleting them is up to the caller."""
        referenced = {
            folder.partition("/")[0]
            for table in self._tables.values()
            for folder in table.folders
        }
        matches = filter(
            None,
            map(
                _CHANGE_FOLDER_RE.fullmatch,
                files.list_child_names(self.spark, self.path),
            ),
        )
        candidates = [
            match[0] for match in matches if int(match["version"]) <= self.version
        ]
        return [f"{self.path}/{name}" for name in candidates if name not in referenced]

    @contextmanager
    def change(self, change_id: str | None = None, step: int = 0) -> Iterator["Change"]:
        """Open a transaction whose writes commit atomically when the block exits, or not at all if it raises.

        Strictly ordered changes, such as streaming micro-batches, share a ``change_id`` and increment ``step``.
        """
        version = self.version + 1
        change = Change(self, f"{version:06d}-{uuid4().hex[:8]}")
        yield change
        applied = (
            self._applied if change_id is None else {**self._applied, change_id: step}
        )
        manifest = {
            "applied": applied,
            "tables": {name: asdict(table) for name, table in change._tables.items()},
        }
        files.create_text(self.spark, self._commit_path(version), json.dumps(manifest))
        self.version, self._applied, self._tables = version, applied, change._tables

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:06d}.json"

    def _scan(self, table: _Table) -> DataFrame:
        if table.key:
            return (
                self._latest_versions(table)
                .filter(F.col(_TOMBSTONE).isNull())
                .drop(_TOMBSTONE)
            )
        return self._load(table.folders, StructType.fromJson(table.schema), table.fmt)

    def _latest_versions(self, table: _Table) -> DataFrame:
        """Return the rows and tombstones not superseded by a newer layer. Only the newer layers' keys are joined."""
        schema = StructType.fromJson(table.schema).add(_TOMBSTONE, "boolean")
        layers = [
            self._load(folders, schema, table.fmt) for folders in table.layers.values()
        ]
        for i in range(len(layers) - 1):
            newer_keys_df = broadcast_if_small(
                stacked(layer.select(*table.key) for layer in layers[i + 1 :])
            )
            layers[i] = layers[i].join(newer_keys_df, table.key, "left_anti")
        return stacked(layers).select(*schema.names)

    def _load(self, folders: list[str], schema: StructType, fmt: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        # A table's partitions may be spread across several change folders.
        reader = build_table_reader(self.spark, schema, fmt).options(
            basePath=self.path, ignoreInvalidPartitionPaths="true"
        )
        return reader.load([f"{self.path}/{folder}" for folder in folders]).to(
            schema.toNullable()
        )


class Change:
    """A transaction opened by :meth:`Store.change`. Each write returns its input rows, read back from storage.

    ``partition_by`` must name a low-cardinality integer column and be the same for every write to a table.
    Different tables may be written from different threads.
    """

    def __init__(self, store: Store, folder: str):
        self._store = store
        self._folder = folder
        self._tables = dict(store._tables)
        self._writes: Counter[str] = Counter()

    def read(self, name: str, or_empty: StructType | None = None) -> DataFrame:
        """Read a table like :meth:`Store.read`, including this change's uncommitted writes."""
        return self._store._scan(_find(self._tables, name, or_empty))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        fmt: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table with ``df``."""
        written = self._write(name, df, partition_by, fmt)
        # An empty partitioned write creates no files, which would leave external tools without a schema.
        self._tables[name] = (
            written if written.folders else self._write(name, df.limit(0), None, fmt)
        )
        return self.read(name)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite the partitions present in ``df``, leaving all other partitions unchanged."""
        written = self._write(name, df, partition_by)
        partitions = set(map(posixpath.basename, written.folders))
        unchanged_folders = [
            folder
            for folder in self._tables[name].folders
            if posixpath.basename(folder) not in partitions
        ]
        self._tables[name] = replace(
            written, folders=[*unchanged_folders, *written.folders]
        )
        return self._store._scan(written)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        merge: bool = True,
    ) -> DataFrame:
        """Append ``df`` as a new layer. Jobs that run their own compaction afterwards can disable ``merge``."""
        return self._add_layer(
            name, self._write(name, df, partition_by), partition_by, merge
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Insert ``df``, replacing all stored rows whose key appears in ``df`` or ``removed``.

        The key must be the same for every write to a table. Rows are sorted by key so lookups can skip most pages.
        """
        tombstones_df = (df.limit(0) if removed is None else removed).select(
            *key, F.lit(True).alias(_TOMBSTONE)
        )
        layer_df = df.unionByName(
            tombstones_df, allowMissingColumns=True
        ).sortWithinPartitions(*key)
        return self._add_layer(
            name,
            replace(
                self._write(name, layer_df), schema=df.schema.jsonValue(), key=list(key)
            ),
        )

    def drop(self, name: str) -> None:
        """Remove the table from the manifest if it exists. Its data files are not deleted."""
        self._tables.pop(name, None)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        fmt: str = "parquet",
    ) -> _Table:
        self._writes[name] += 1
        folder = f"{self._folder}/{name}" + (
            f".{self._writes[name]}" if self._writes[name] > 1 else ""
        )
        path = f"{self._store.path}/{folder}"
        schema = write_dataset(df, path, fmt, partition_by).jsonValue()
        if partition_by is None:
            return _Table(fmt, schema, [folder])
        children = files.list_child_names(self._store.spark, path)
        return _Table(
            fmt,
            schema,
            [
                f"{folder}/{child}"
                for child in children
                if child.startswith(f"{partition_by}=")
            ],
        )

    def _add_layer(
        self,
        name: str,
        written: _Table,
        partition_by: str | None = None,
        merge: bool = True,
    ) -> DataFrame:
        existing_folders = self._tables[name].folders if name in self._tables else []
        self._tables[name] = replace(
            written, folders=[*existing_folders, *written.folders]
        )
        if merge and len(self._tables[name].layers) > MAX_LAYERS:
            self._merge_newest_layers(name, partition_by)
        return self._store._scan(written)

    def _merge_newest_layers(self, name: str, partition_by: str | None) -> None:
        """Compact the last two layers, adding older ones while each is at most twice the size of all newer layers.

        The compacted rows are sorted by the key, or by the first column if the table has no key.
        """
        store, table = self._store, self._tables[name]
        layers = list(table.layers.values())
        sizes = [
            files.get_size_bytes(store.spark, f"{store.path}/{dataset}")
            for dataset in table.layers
        ]
        start = len(layers) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        to_compact = replace(table, folders=[*chain(*layers[start:])])
        # Tombstones must be retained while there are older layers they could apply to.
        df = (
            store._latest_versions(to_compact)
            if table.key and start
            else store._scan(to_compact)
        ).hint("rebalance")
        compacted = self._write(
            name, df.sortWithinPartitions(*table.key or df.columns[:1]), partition_by
        )
        self._tables[name] = replace(
            table, folders=[*chain(*layers[:start]), *compacted.folders]
        )
