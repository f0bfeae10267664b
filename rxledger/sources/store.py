"""A Parquet table store with atomic multi-table commits.

Every write goes to a new subfolder. It becomes visible once a small versioned manifest, written
last, records it together with the job's progress. A job that fails partway therefore leaves the
previous snapshot readable and can safely be rerun. Nothing is ever overwritten or deleted;
`Store.obsolete_folders` lists what a retention policy may expire. A store supports only one writer
at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxledger.functions.joins import null_safe_join, narrowed_to
from rxledger.session import materialize
from rxledger.sources.files import Folder

# An append or upsert writes only its own rows. Once a table has this many such folders, the newest
# small ones are compacted, which keeps reads cheap and limits write amplification.
MAX_CHANGE_FOLDERS = 16


@dataclass
class _TableMetadata:
    schema: dict | None
    base: list[str]
    changes: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)


class Store:
    """A snapshot of the tables in `root` and the job's `progress` as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.version = self._latest_version()
        manifest = {"progress": {}, "tables": {}}
        if self.version:
            manifest = json.loads(self.folder.read_text(_manifest_name(self.version)))
        self.progress: dict = manifest["progress"]
        self._tables = {
            name: _TableMetadata(**entry) for name, entry in manifest["tables"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return _read_table(self, self._table(name))

    def location(self, name: str) -> str:
        """Return the path of a table stored in a single folder; see `locations`."""
        path, *other_paths = self.locations(name)
        if other_paths:
            raise LookupError(f"{name} lies in several folders; ask for its locations")
        return path

    def locations(self, name: str) -> list[str]:
        """Return a table's data folders, for tools that read the files directly.

        Raises `LookupError` if the table has changes not yet compacted into its base files.
        """
        if self._table(name).changes:
            raise LookupError(
                f"the files of {name} hold replaced rows; read it through the store"
            )
        return [self.folder.path(folder) for folder in self._table(name).base]

    @contextmanager
    def commit(self, **progress: object) -> Iterator["Commit"]:
        """Atomically commit the block's writes and `progress`, unless the block raises."""
        tables = deepcopy(self._tables)
        progress = {**self.progress, **progress}
        yield Commit(self, tables, progress)
        entries = {name: asdict(table) for name, table in tables.items()}
        manifest = json.dumps({"progress": progress, "tables": entries})
        self.folder.create_text(_manifest_name(self.version + 1), manifest)
        self.version, self.progress, self._tables = self.version + 1, progress, tables

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a single table in its own commit and return the stored rows."""
        with self.commit() as commit:
            return commit.replace(name, df)

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted folders, safe to expire once no job uses the store."""
        active = {
            name
            for table in self._tables.values()
            for name in table.base + table.changes
        }
        all_folders = (
            f"{table}/{entry}"
            for table in self._tables
            for entry in self.folder.names_in(table)
        )
        return [self.folder.path(name) for name in all_folders if name not in active]

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise LookupError(f"no table {name} has been stored in {self.folder.root}")
        return self._tables[name]

    def _latest_version(self) -> int:
        """Find the latest manifest version by exponential search, or return 0 if there is none.

        Versions are contiguous, so a few existence checks avoid listing thousands of files.
        """

        def is_missing(version: int) -> bool:
            return not self.folder.has(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


class Commit:
    """The pending writes of one `Store.commit` block. `store` still reads the previous snapshot."""

    def __init__(
        self, store: Store, tables: dict[str, _TableMetadata], progress: dict
    ) -> None:
        self.store = store
        self.progress = progress
        self._tables = tables

    def read(self, name: str) -> DataFrame:
        """Read a table, including this commit's pending writes."""
        return _read_table(self.store, self._tables[name])

    def new_location(self, name: str) -> str:
        """Point `name` at a new folder and return its path, for output such as CSV or a model."""
        self._tables[name] = _TableMetadata(None, [self._new_folder(name)])
        return self.store.folder.path(self._tables[name].base[0])

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the written rows."""
        df.write.partitionBy(*partition_by).parquet(self.new_location(name))
        self._tables[name].schema = df.schema.jsonValue()
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return only the newly written rows."""
        folder = self._write(name, df)
        base = self._tables.setdefault(
            name, _TableMetadata(df.schema.jsonValue(), [])
        ).base
        base.append(folder)
        if len(base) >= MAX_CHANGE_FOLDERS:
            start = self._first_to_merge(base)
            base[start:] = [
                self._write(name, _scan(self.store, base[start:], df.schema))
            ]
        return _scan(self.store, [folder], df.schema)

    def upsert(
        self, name: str, df: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> DataFrame:
        """Upsert `df`, which must have one row per key, replacing all stored rows with that key.

        A row for which `keep` is false or null deletes its key instead. Key matching is null-safe.
        Returns the written rows, excluding deletes.
        """
        keep = F.lit(True) if keep is None else keep
        # Sorting by key lets later merges skip Parquet pages that cannot contain their keys.
        df = df.sortWithinPartitions(*keys)
        if name not in self._tables:
            return self.replace(name, df.filter(keep))
        table = self._tables[name]
        changes = df.withColumns(
            {"_sequence": F.lit(len(table.changes)), "_keep": keep}
        )
        table.keys = list(keys)
        table.changes.append(folder := self._write(name, changes))
        if len(table.changes) >= MAX_CHANGE_FOLDERS:
            self._merge_changes(name)
        return _scan(self.store, [folder], df.schema).filter(keep)

    def accumulate(
        self, name: str, increments: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add `increments`, one row per key, to the stored sums and return the updated sums.

        Null increments are ignored, and a sum stays null until it receives a non-null value.
        """
        if name not in self._tables:
            return self.upsert(name, increments, keys)
        renames = {
            column: f"_was_{column}"
            for column in increments.columns
            if column not in keys
        }
        increments = materialize(increments)
        existing = narrowed_to(self.read(name), increments, keys).withColumnsRenamed(
            renames
        )
        joined = null_safe_join(increments, existing, keys, "left")
        sums = {
            column: F.coalesce(
                F.col(column) + F.col(previous_column), column, previous_column
            )
            for column, previous_column in renames.items()
        }
        return self.upsert(
            name, _cast_to_match_schema(joined.withColumns(sums), increments), keys
        )

    def drop(self, name: str) -> None:
        """Remove a table from the manifest if it exists. Its data files are not deleted."""
        self._tables.pop(name, None)

    def _merge_changes(self, name: str) -> None:
        """Compact change folders, rewriting the whole table only once they reach the base size."""
        table = self._tables[name]
        get_size = self.store.folder.size
        if sum(map(get_size, table.changes)) >= sum(map(get_size, table.base)):
            self.replace(name, self.read(name).sortWithinPartitions(*table.keys))
            return
        start = self._first_to_merge(table.changes)
        merged = _get_latest_changes(
            _scan_changes(self.store, table, start), table.keys
        )
        merged = merged.withColumn("_sequence", F.lit(start)).sortWithinPartitions(
            *table.keys
        )
        table.changes[start:] = [self._write(name, merged)]

    def _first_to_merge(self, folders: Sequence[str]) -> int:
        """Return the index of the first folder to compact.

        Picks the oldest folder no larger than all newer ones combined, or else the second to last.
        """
        sizes = [self.store.folder.size(folder) for folder in folders]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return next(candidates, len(folders) - 2)

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{self.store.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self._new_folder(name)
        df.write.parquet(self.store.folder.path(folder))
        return folder


def require_row_count(name: str, df: DataFrame, expected: int) -> None:
    """Raise an error, aborting the commit, unless `df` has the `expected` row count."""
    actual = df.count()
    if actual != expected:
        raise RuntimeError(
            f"wrote {actual} rows to {name} where {expected} were expected"
        )


def _manifest_name(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _cast_to_match_schema(df: DataFrame, model: DataFrame) -> DataFrame:
    return df.select(
        *(F.col(column.name).cast(column.dataType) for column in model.schema)
    )


def _scan(store: Store, folders: Sequence[str], schema: StructType) -> DataFrame:
    df = store.spark.read.schema(schema).parquet(*map(store.folder.path, folders))
    return df.select(*schema.names)


def _read_table(store: Store, table: _TableMetadata) -> DataFrame:
    if table.schema is None:
        raise LookupError(
            f"{store.folder.path(table.base[0])} holds files, not a Parquet table"
        )
    base = _scan(store, table.base, StructType.fromJson(table.schema))
    if not table.changes:
        return base
    changes = _scan_changes(store, table)
    unchanged = null_safe_join(
        base, changes.select(*table.keys), table.keys, "left_anti"
    )
    if len(table.changes) > 1:
        changes = _get_latest_changes(changes, table.keys)
    return unchanged.unionByName(changes.filter("_keep").select(*base.columns))


def _scan_changes(store: Store, table: _TableMetadata, start: int = 0) -> DataFrame:
    schema = (
        StructType.fromJson(table.schema)
        .add("_sequence", "integer")
        .add("_keep", "boolean")
    )
    return _scan(store, table.changes[start:], schema)


def _get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_columns = [c for c in changes.columns if c not in keys]
    return changes.groupBy(*keys).agg(
        *(F.max_by(c, "_sequence").alias(c) for c in value_columns)
    )
