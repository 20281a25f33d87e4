"""A Parquet table with atomic commits.

Overwriting a Parquet directory deletes its contents before the new rows are written, so a crash
loses the table and a job cannot read the table it is updating. Instead, every write goes to a new
directory and is committed by a small journal entry listing the table's current directories::

    <table>/data/<folder>/*.parquet     data files from a single write
    <table>/_versions/<number>.json     directories, schema and notes; highest number is current
    <table>/state/<name>/data/...       companion tables committed together with this one

Merges write only their upserts and tombstones. These are applied at read time (merge-on-read)
until ``compact`` rewrites the base files. Files are never overwritten or deleted; ``unused_paths``
lists what can be vacuumed. Where a lakehouse table format is available, this is the only class
that needs replacing.
"""

from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from farehouse.operators.joins import union_all
from farehouse.operators.keys import ALL_KEYS, KeySet, cluster_by_range
from farehouse.operators.membership import filter_by_keys, anti_join
from farehouse.sources.files import Folder, Journal

# Metadata columns in merge files: the merge sequence number and the tombstone flag.
_MERGE_FIELDS = [
    StructField("_merge_no", IntegerType()),
    StructField("_cleared", BooleanType()),
]


class MissingTableError(LookupError):
    """Raised when the table has no committed writes."""


class Table:
    """A snapshot of a table as of opening, plus the changes made through this instance.

    Writes accept ``notes``: small metadata values, such as job progress or the table owner,
    that are committed atomically with the rows. A commit raises ``ConcurrentWriteError`` if
    another writer has modified the table in the meantime.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._journal = Journal(spark, f"{location}/_versions")
        self._version = self._journal.last()

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return "schema" in self._version

    @property
    def notes(self) -> Mapping:
        """The latest value of each note committed since the table was last replaced."""
        return self._version.get("notes", {})

    @property
    def paths(self) -> list[str]:
        """Active directories. A single one, as after ``replace``/``compact``, is plain Parquet."""
        return [self._path_of(part) for part in (*self._parts, *self._merges)]

    def read(self, keys: KeySet = ALL_KEYS) -> DataFrame:
        """Read a snapshot, optionally filtered by ``keys``. Later writes do not affect it."""
        base_df = keys.select_from(self._scan(self._parts, self._schema))
        if not self._merges:
            return base_df
        key = self._version["key"]
        changes = self._merged(self._merges)
        newest_first = Window.partitionBy(*key).orderBy(F.desc("_merge_no"))
        ranked = changes.withColumn("_rank", F.rank().over(newest_first))
        upserts = ranked.filter((F.col("_rank") == 1) & F.isnull("_cleared")).select(
            base_df.columns
        )
        if keys is ALL_KEYS:
            return anti_join(base_df, changes.select(*key), self._merged_rows).union(
                upserts
            )
        unchanged = filter_by_keys(
            base_df, changes.select(*key), self._merged_rows, "anti"
        )
        return unchanged.union(keys.select_from(upserts))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching a row of ``keys`` on all its columns (null-safe equality)."""
        return self.read(KeySet(keys))

    def replace(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Overwrite the table's data with ``df`` and all of its notes with ``notes``."""
        self.publish(self.write_files(df, partition_by), df.schema, notes, partition_by)

    def append(self, df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Append ``df`` and return the written rows. Any merges must be compacted first."""
        if self._merges:
            raise ValueError(
                f"{self.location} must be compacted before rows are appended"
            )
        part = self.write_files(df)
        self._change(df.schema, notes, parts=[*self._parts, part])
        return self.read_files(part, df.schema)

    def replace_partitions(self, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        The partition column appears only in directory names, not in the table schema.
        """
        part = self.write_files(df, partition_col)
        partitions = [
            name
            for name in self._names_in(part)
            if name.startswith(f"{partition_col}=")
        ]
        retained_parts = [
            path for path in self._parts if path.split("/")[-1] not in partitions
        ]
        parts = retained_parts + [f"{part}/{name}" for name in partitions]
        self._change(
            df.drop(partition_col).schema, None, parts=parts, partition_by=partition_col
        )

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        notes: Mapping | None = None,
        scope: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by ``key`` and return the written rows.

        Keys in ``scope`` that are absent from ``df`` are deleted. Key matching is null-safe.
        Existing data is neither read nor rewritten, so the cost depends only on the batch size.
        """
        if not self.exists:
            return self.append(cluster_by_range(df, *key), notes)
        if self._merges and list(key) != self._version["key"]:
            raise ValueError(f"{self.location} is merged by {self._version['key']}")
        tombstones = []
        if scope is not None:
            tombstones.append(
                scope.select(*key).distinct().withColumn("_cleared", F.lit(True))
            )
        changes = union_all([df, *tombstones]).withColumn(
            "_merge_no", F.lit(len(self._merges))
        )
        part = self.write_files(changes)
        change_count = self._merged_rows + self.read_files(part, changes.schema).count()
        merges = [*self._merges, part]
        self._change(
            df.schema, notes, merges=merges, merged_rows=change_count, key=list(key)
        )
        return self._merged([part]).filter(F.isnull("_cleared")).select(df.columns)

    def note(self, notes: Mapping) -> None:
        """Commit notes and pending companion table changes without modifying this table's rows."""
        self._record({"notes": {**self.notes, **notes}})

    def compact(self, *cluster_cols: str) -> None:
        """Compact the table and its companion tables into one directory each.

        Files are range-clustered by ``cluster_cols``, defaulting to the merge key or the first
        column. Partitioned tables are not rewritten, since each partition was written in full.
        """
        for companion in self._companions():
            companion.compact()
        if self._version.get("partition_by"):
            self.note({})
        else:
            df = self.read()
            cluster_cols = cluster_cols or self._version.get("key") or df.columns[:1]
            self.replace(cluster_by_range(df, *cluster_cols), self.notes)

    def unused_paths(self) -> list[str]:
        """List orphaned paths from earlier versions and failed writes that can be vacuumed.

        Call only while no job is writing to the table, and let readers finish before deleting.
        """
        used = {*self._parts, *self._merges}
        partly_used = {part.split("/")[0] for part in used} - used
        stored = [name for name in self._names_in("") if name not in partly_used]
        stored += [
            f"{folder}/{name}"
            for folder in partly_used
            for name in self._names_in(folder)
        ]
        unused = [self._path_of(part) for part in sorted(set(stored) - used)]
        return unused + [
            path for table in self._companions() for path in table.unused_paths()
        ]

    def companion(self, name: str) -> "Table":
        """Open a companion table for job state. Its changes are part of this table's next commit."""
        version = self._version.setdefault("companions", {}).setdefault(name, {})
        return _CompanionTable(self.spark, f"{self.location}/state/{name}", version)

    def write_files(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` to a new, uncommitted directory (the first phase of ``replace``)."""
        part = uuid4().hex
        df.write.parquet(
            self._path_of(part), partitionBy=partition_by, compression="zstd"
        )
        return part

    def read_files(self, part: str, schema: StructType) -> DataFrame:
        """Read a directory written by ``write_files``."""
        return self._scan([part], schema)

    def publish(
        self,
        part: str,
        schema: StructType,
        notes: Mapping | None,
        partition_by: str | None = None,
    ) -> None:
        """Commit ``part`` as the table's entire contents (the second phase of ``replace``)."""
        layout = {"parts": [part], "merges": [], "partition_by": partition_by}
        self._record(
            {**layout, "schema": schema.jsonValue(), "notes": dict(notes or {})}
        )

    @property
    def _parts(self) -> list[str]:
        return self._version.get("parts", [])

    @property
    def _merges(self) -> list[str]:
        return self._version.get("merges", [])

    @property
    def _merged_rows(self) -> int:
        """The number of uncompacted upserts and tombstones; counted if missing from the journal."""
        if not self._merges:
            return 0
        recorded_count = self._version.get("merged_rows")
        return (
            self._merged(self._merges).count()
            if recorded_count is None
            else recorded_count
        )

    @property
    def _schema(self) -> StructType:
        if not self.exists:
            raise MissingTableError(f"no table has been built at {self.location}")
        return StructType.fromJson(self._version["schema"])

    def _path_of(self, part: str) -> str:
        return f"{self.location}/data/{part}"

    def _names_in(self, part: str) -> list[str]:
        return Folder(self.spark, self._path_of(part)).names()

    def _companions(self) -> list["Table"]:
        versions = self._version.get("companions", {})
        return [self.companion(name) for name, version in versions.items() if version]

    def _change(
        self, schema: StructType, notes: Mapping | None, **layout: object
    ) -> None:
        notes = {**self.notes, **(notes or {})}
        self._record({**layout, "schema": schema.jsonValue(), "notes": notes})

    def _record(self, updates: dict) -> None:
        self._journal.add({**self._version, **updates})
        self._version.update(updates)

    def _scan(self, parts: Iterable[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._path_of, parts))

    def _merged(self, parts: Iterable[str]) -> DataFrame:
        return self._scan(parts, StructType([*self._schema, *_MERGE_FIELDS]))


class _CompanionTable(Table):
    """A table whose ``version`` metadata is nested in its parent's and committed with it."""

    def __init__(self, spark: SparkSession, location: str, version: dict):
        self.spark = spark
        self.location = location
        self._version = version

    def _record(self, updates: dict) -> None:
        self._version.update(updates)
