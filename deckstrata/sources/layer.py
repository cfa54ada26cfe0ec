"""A catalog schema in which each table is versioned and replaced atomically.

Overwriting a plain Parquet table deletes the old rows before the new ones exist, so a failed job
leaves readers with no data. Instead, each refresh writes a new table, ``<name>__v<stamp>``, and
readers query a view that is switched to it only after the write completes. Predicate pushdown,
column pruning and bucketing all work through the view.

Assumes a single writer per table at a time.
"""

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from deckstrata.functions.names import quote, text_literal
from deckstrata.session import map_concurrently
from deckstrata.sources.filesystem import resolve_path
from deckstrata.sources.storage import StorageConfig

log = logging.getLogger(__name__)

# Creates and populates a table, given its qualified name.
TableBuilder = Callable[[str], object]

_VERSION_NAME = re.compile(r"(?P<table>\w+)__v\d{20}_[0-9a-f]{6}")

# Versions published by this process, keyed by table, with the current version last. Only versions
# that this process also wrote are ever dropped.
_PUBLISHED_HERE: dict[str, list[str]] = defaultdict(list)
_WRITTEN_HERE: set[str] = set()


class PublishError(RuntimeError):
    """Raised when a table write fails. Readers still see the previous version."""

    def __init__(self, table: str):
        super().__init__(f"could not write {table}; its earlier content is unchanged")
        self.table = table


class Layer:
    """Manages the tables of one schema, stored under one folder.

    ``keep_versions`` is the number of previous versions retained for active readers and rollback.
    Older versions are dropped if this process wrote them, through any ``Layer`` instance. Versions
    written by other runs are never dropped; ``expired_versions`` lists them so that they can be
    cleaned up separately.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        location: str,
        keep_versions: int = 1,
        storage: StorageConfig = StorageConfig(),
    ):
        if keep_versions < 0:
            raise ValueError("keep_versions must not be negative")
        self.spark = spark
        self.schema = schema
        self.location = location
        self.keep_versions = keep_versions
        self.storage = storage
        self.qualified_schema = f"{quote(storage.catalog)}.{quote(schema)}"

    def create_schema(self) -> None:
        """Create the schema if it does not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.qualified_schema}"
            f" LOCATION {text_literal(self.location)}"
        )

    def name_of(self, table: str) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{self.qualified_schema}.{quote(table.lower())}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name_of(table))

    def read(self, table: str) -> DataFrame:
        """Read the current version. The DataFrame stays pinned to it after later publishes."""
        return self.spark.table(self.name_of(table))

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read the current version of each table, keyed by table name."""
        return map_concurrently(self.spark, self.read, tables)

    def refresh(self, table: str) -> None:
        """Refresh cached metadata to pick up files added by another session, such as a stream's."""
        self.spark.catalog.refreshTable(self.name_of(table))

    def describe(self, table: str) -> dict:
        """Return the catalog metadata for a table, version or view."""
        metadata_df = self.spark.sql(f"DESCRIBE EXTENDED {self.name_of(table)} AS JSON")
        return json.loads(metadata_df.collect()[0][0])

    def current_version(self, table: str) -> str:
        """Return the name of the version that a published table's view points to."""
        return _VERSION_NAME.search(self.describe(table)["view_text"]).group()

    def properties(self, table: str) -> dict[str, str]:
        """Return the table properties of the current version."""
        return self.describe(self.current_version(table)).get("table_properties", {})

    def location_of(self, version: str) -> str:
        """Return a version's storage location."""
        return self.describe(version)["location"]

    def size_in_bytes(self, version: str) -> int:
        """Return the total size of a version's files in bytes."""
        filesystem, path = resolve_path(self.spark, self.location_of(version))
        return filesystem.getContentSummary(path).getLength()

    def publish(
        self, table: str, rows: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Atomically replace a table's rows, schema and properties."""
        self.publish_built({table: self.storage.writer(rows).saveAsTable}, properties)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Replace the tables only if every write succeeds, and return their new versions."""
        versions = self.write_versions(tables)
        self.switch(versions)
        return versions

    def publish_built(
        self,
        builders: Mapping[str, TableBuilder],
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Build a new version of each table concurrently, then switch the views to them."""
        self.switch(self._build_versions(builders, properties or {}))

    def write_versions(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Stage new versions of all tables or none. Readers see them only after ``switch``."""
        writers = {
            table: self.storage.writer(rows).saveAsTable
            for table, rows in tables.items()
        }
        return self._build_versions(writers, {})

    def switch(self, versions: Mapping[str, str]) -> None:
        """Point each table's view at a stored version, either to publish or to roll back."""
        map_concurrently(
            self.spark, lambda table: self._switch(table, versions[table]), versions
        )

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to an unversioned, append-only log table."""
        self.create_schema()
        self.storage.writer(rows).mode("append").saveAsTable(self.name_of(table))

    def define_view(self, name: str, query: str) -> None:
        """Create or update a view in this schema. No data is materialized."""
        self.create_schema()
        self._point_view(name, query)

    def versions(self) -> dict[str, list[str]]:
        """Return the stored versions of each table, oldest first."""
        if not self.spark.catalog.databaseExists(self.qualified_schema):
            return {}
        versions_by_table = defaultdict(list)
        for row in self.spark.sql(f"SHOW TABLES IN {self.qualified_schema}").collect():
            if match := _VERSION_NAME.fullmatch(row.tableName):
                versions_by_table[match["table"]].append(row.tableName)
        return {
            table: sorted(versions) for table, versions in versions_by_table.items()
        }

    def expired_versions(self) -> list[str]:
        """List qualified names of old versions beyond ``keep_versions``, which are safe to drop."""
        expired = []
        for table, versions in self.versions().items():
            if self.exists(table):
                current = self.current_version(table)
                expired += self._surplus(
                    [version for version in versions if version <= current]
                )
        return [self.name_of(version) for version in expired]

    def _build_versions(
        self, builders: Mapping[str, TableBuilder], properties: Mapping[str, str]
    ) -> dict[str, str]:
        self.create_schema()
        stamp = f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:6]}"
        versions = {table: f"{table.lower()}__v{stamp}" for table in builders}

        def build_version(table: str) -> None:
            version = self.name_of(versions[table])
            try:
                builders[table](version)
                for key, value in properties.items():
                    property_sql = f"{text_literal(key)} = {text_literal(value)}"
                    self.spark.sql(
                        f"ALTER TABLE {version} SET TBLPROPERTIES ({property_sql})"
                    )
            except Exception as error:
                raise PublishError(f"{self.schema}.{table}") from error

        try:
            map_concurrently(self.spark, build_version, builders)
        except PublishError:
            self._drop(versions.values())
            raise
        _WRITTEN_HERE.update(versions.values())
        return versions

    def _point_view(self, name: str, query: str) -> None:
        # CREATE OR REPLACE drops the view first, so a concurrent reader could find it missing.
        command = "ALTER" if self.exists(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.name_of(name)} AS {query}")

    def _switch(self, table: str, version: str) -> None:
        self._point_view(table, f"SELECT * FROM {self.name_of(version)}")
        log.info("published %s.%s as %s", self.schema, table, version)
        published = _PUBLISHED_HERE[self.name_of(table)]
        published[:] = [
            *(previous for previous in published if previous != version),
            version,
        ]
        expired = self._surplus(published)
        self._drop(_WRITTEN_HERE.intersection(expired))
        _WRITTEN_HERE.difference_update(expired)
        del published[: len(expired)]

    def _surplus(self, versions_through_current: list[str]) -> list[str]:
        return versions_through_current[: -(self.keep_versions + 1)]

    def _drop(self, owned_versions: Iterable[str]) -> None:
        for version in owned_versions:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(version)}")
