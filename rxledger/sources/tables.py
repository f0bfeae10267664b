"""The collection of input tables passed to every operator."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.joins import mark_as_bucketed
from rxledger.sources.files import Folder
from rxledger.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from rxledger.sources.store import Store


class Tables:
    """Input tables by name. Each is loaded and validated against its schema on first access."""

    def __init__(
        self,
        load_table: Callable[[str], DataFrame | None],
        origin: str,
        list_table_names: Callable[[], Iterable[str]] = tuple,
    ) -> None:
        self._open_table = load_table
        self._list_names = list_table_names
        self._origin = origin
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, **dataframes: DataFrame) -> "Tables":
        """Create a collection from DataFrames keyed by table name."""
        return cls(dataframes.get, "the given DataFrames", dataframes.keys)

    @classmethod
    def from_source(cls, spark: SparkSession, source: str) -> "Tables":
        """Load tables from a folder, or from a catalog database if `source` is `catalog:NAME`."""
        scheme, _, database = str(source).partition(":")
        if scheme == "catalog" and database:
            return cls.from_catalog(spark, database)
        return cls.from_folder(spark, source)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        """Load tables from `folder`: load job output, or Parquet at `NAME.parquet` or `NAME`."""
        return cls.from_store(Store(spark, folder))

    @classmethod
    def from_store(cls, store: Store) -> "Tables":
        """Load tables from a store, falling back to plain Parquet tables in its folder."""

        def load_table(name: str) -> DataFrame | None:
            if name in store:
                return store.read(name)
            entry = next(filter(store.folder.has, (f"{name}.parquet", name)), None)
            return store.spark.read.parquet(store.folder.path(entry)) if entry else None

        return cls(load_table, store.folder.root, store.folder.visible_names)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Tables":
        """Load tables from a database in the session catalog."""

        def load_table(name: str) -> DataFrame | None:
            full_name = f"{database}.{name}"
            if not spark.catalog.tableExists(full_name):
                return None
            bucket_columns = [
                c.name for c in spark.catalog.listColumns(full_name) if c.isBucket
            ]
            return mark_as_bucketed(spark.table(full_name), bucket_columns)

        def list_table_names() -> list[str]:
            exists = spark.catalog.databaseExists(database)
            return (
                [table.name for table in spark.catalog.listTables(database)]
                if exists
                else []
            )

        return cls(load_table, f"database {database}", list_table_names)

    @classmethod
    def from_inbox(
        cls, spark: SparkSession, inbox: str, max_files: int | None = None
    ) -> "Tables":
        """Stream the Parquet files arriving in `inbox/NAME`, up to `max_files` per micro-batch."""

        def load_table(name: str) -> DataFrame:
            reader = spark.readStream.schema(SCHEMAS[name]).option(
                "recursiveFileLookup", True
            )
            if max_files:
                reader = reader.option("maxFilesPerTrigger", max_files)
            return reader.parquet(Folder(spark, inbox).ensure(name))

        return cls(load_table, inbox)

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden, for example by filtered views."""
        resolved = {**self._opened, **overrides}

        def load_table(name: str) -> DataFrame | None:
            return resolved[name] if name in resolved else self._open_table(name)

        return Tables(load_table, self._origin, self._list_names)

    def __contains__(self, name: str) -> bool:
        return name in self._opened or self._open_table(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table without undeclared columns, which could collide with derived ones."""
        df = self.as_stored(name)
        undeclared = [
            column for column in df.columns if column not in SCHEMAS[name].names
        ]
        return df.drop(*undeclared) if undeclared else df

    def as_stored(self, name: str) -> DataFrame:
        """Return a table with all its columns, including undeclared ones."""
        if name not in SCHEMAS:
            raise SchemaError(
                f"unknown table {name}; the tables are {', '.join(SCHEMAS)}"
            )
        if name not in self._opened:
            df = self._open_table(name)
            if df is None:
                available = ", ".join(self._list_names()) or "nothing"
                raise SchemaError(
                    f"table {name} is missing from {self._origin}; found {available}"
                )
            self._opened[name] = conform_to_schema(name, df)
        return self._opened[name]

    def checked(self, *names: str) -> dict[str, DataFrame]:
        """Load and validate the named tables up front, so a job fails before writing anything."""
        return {name: self[name] for name in names}

    @property
    def medicines(self) -> DataFrame:
        return self["medicine"]

    @property
    def suppliers(self) -> DataFrame:
        return self["drug_supplier"]

    @property
    def purchases(self) -> DataFrame:
        return self["purchase_stock"]

    @property
    def sales(self) -> DataFrame:
        return self["pharmacy_sale"]

    @property
    def lines(self) -> DataFrame:
        return self["pharmacy_sale_item"]

    @property
    def orders(self) -> DataFrame:
        return self["purchase_order"]

    @property
    def profiles(self) -> DataFrame:
        return self["customer_profile"]
