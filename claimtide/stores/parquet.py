"""Parquet tables with atomic commits, so readers never see partial writes.

Each write goes to a new directory, ``<path>/batch_no=<n>``, and becomes visible only once its
commit record exists in ``<path>/_commits``. A failed write leaves the table unchanged, and a job
can read a table while overwriting it. Files are never deleted: ``obsolete_folders`` lists what
a retention job can remove. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from claimtide import files
from claimtide.operators.joins import null_safe_join
from claimtide.operators.ranking import last_per_key
from claimtide.runtime import materialize, new_scratch_folder
from claimtide.stores.journal import Journal

BATCH_COLUMN = "batch_no"
DELETED_COLUMN = "is_deleted"

# Maximum number of batches a reader has to open; exceeding it compacts the newest batches.
MAX_BATCHES = 8


@dataclass(frozen=True)
class _Commit:
    """Table state after a write: the active ``batches``, ending with the new one, and sizes."""

    columns: dict = field(default_factory=lambda: StructType().jsonValue())
    batches: list[int] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    changes_rows: bool = False
    note: dict = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


class StoredTable:
    """A versioned table that supports batch appends and full overwrites.

    Each write can include ``note`` metadata, committed atomically with the data. Jobs use it to
    record progress and to detect already committed batches after a restart.
    """

    parquet_options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Journal(spark, f"{path}/_commits")

    def version(self) -> int:
        """Return the latest commit version, or 0 if there is none."""
        return self._commits.last_number()

    def exists(self) -> bool:
        """Return whether the table has any commit, including a schema-only one."""
        return self.version() > 0

    def note(self) -> dict:
        """Return the most recently committed note, or an empty dict if there is none."""
        return self._commit(self.version()).note

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest). Later writes do not affect it."""
        return self._scan(*self._content(version)).drop(BATCH_COLUMN)

    def changes(self, after_version: int, end_version: int) -> DataFrame:
        """Return the rows written by commits in the range ``(after_version, end_version]``."""
        return self._scan(*self._changed(after_version, end_version)).drop(BATCH_COLUMN)

    def create(self, schema: StructType) -> None:
        """Create the table with ``schema`` if it does not exist, so it can be read while empty."""
        if not self.exists():
            self._commits.write(1, asdict(_Commit(schema.jsonValue())))

    def append(self, df: DataFrame, note: dict | None = None) -> None:
        """Append ``df``, leaving existing rows unchanged."""
        self._add(df, df.schema, note)

    def replace(self, df: DataFrame, note: dict | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, df.schema, note, kept=0)

    def compact(self) -> None:
        """Compact the table into a single batch to make reads cheaper."""
        self._merge(kept=0)

    def obsolete_folders(self) -> list[str]:
        """Batch folders that were superseded or never committed."""
        active_dirs = {f"{BATCH_COLUMN}={batch_no}" for batch_no in self._content()[0]}
        names = set(files.list_names(self.spark, self.path)) - active_dirs
        return sorted(
            f"{self.path}/{name}"
            for name in names
            if name.startswith(f"{BATCH_COLUMN}=")
        )

    def _add(self, df: DataFrame, schema: StructType, note: dict | None) -> None:
        """Append a batch, then compact the newest batches if there are more than ``MAX_BATCHES``.

        An older batch is included only once the newer ones add up to at least its size. This
        limits write amplification and keeps a small write from rewriting a large table.
        """
        sizes = self._write(df, schema, note).sizes
        if len(sizes) > MAX_BATCHES:
            eligible_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            self._merge(kept=min([*eligible_indices, MAX_BATCHES - 1]))

    def _merge(self, kept: int) -> None:
        batches, schema = self._content()
        compacted_df = self._merged(batches[kept:], schema, is_whole=not kept)
        self._write(compacted_df, schema, None, kept, changes_rows=False)

    def _merged(
        self, batches: Sequence[int], schema: StructType, is_whole: bool
    ) -> DataFrame:
        """Combine the given newest batches into one; ``is_whole`` indicates a full compaction."""
        return self._scan(batches, schema).drop(BATCH_COLUMN)

    def _write(
        self,
        df: DataFrame,
        schema: StructType,
        note: dict | None,
        kept: int | None = None,
        changes_rows: bool = True,
    ) -> _Commit:
        """Commit ``df`` as a new batch, retaining the first ``kept`` batches (default: all)."""
        version = self.version()
        previous = self._commit(version)
        if kept != 0:
            self._require_stored_columns(previous.schema, schema)
        # Skip directories left behind by failed writes.
        batch_no = max(previous.batches, default=0) + 1
        while files.exists(self.spark, self._folder(batch_no)):
            batch_no += 1
        df.write.options(**self.parquet_options).parquet(self._folder(batch_no))

        commit = _Commit(
            columns=schema.jsonValue(),
            batches=[*previous.batches[:kept], batch_no],
            sizes=[
                *previous.sizes[:kept],
                files.size_in_bytes(self.spark, self._folder(batch_no)),
            ],
            changes_rows=changes_rows,
            note=previous.note if note is None else note,
        )
        self._commits.write(version + 1, asdict(commit))
        return commit

    def _require_stored_columns(
        self, stored_schema: StructType, new_schema: StructType
    ) -> None:
        """Allow new columns but reject dropped or retyped ones, which would hide stored values."""
        types = {column.name: column.dataType.simpleString() for column in new_schema}
        invalid = [
            c.name
            for c in stored_schema
            if types.get(c.name) != c.dataType.simpleString()
        ]
        if invalid:
            raise ValueError(
                f"rows for {self.path} lack or retype its columns {invalid}"
            )

    def _commit(self, version: int) -> _Commit:
        return _Commit(**self._commits.read(version)) if version else _Commit()

    def _content(self, version: int | None = None) -> tuple[list[int], StructType]:
        """Return a version's batch numbers, oldest first, and its schema."""
        version = self.version() if version is None else version
        if not version:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        commit = self._commit(version)
        return commit.batches, commit.schema

    def _changed(
        self, after_version: int, end_version: int
    ) -> tuple[list[int], StructType]:
        if not after_version:
            return self._content(end_version)
        commits = map(self._commit, range(after_version + 1, end_version + 1))
        return [c.batches[-1] for c in commits if c.changes_rows], self._commit(
            end_version
        ).schema

    def _scan(self, batches: Sequence[int], schema: StructType) -> DataFrame:
        read_schema = StructType([*schema, StructField(BATCH_COLUMN, LongType())])
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batches))

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_no}"


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, treating null as a regular key value.

    An upsert writes only the changed rows, so the cost of a five-minute job scales with its
    changes rather than the table size. Readers apply the change batches to the base batch.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the row for each key as of ``version`` (default: latest)."""
        return self._overlaid(*self._content(version))

    def read_groups(self, group: Column, groups_df: DataFrame) -> DataFrame:
        """Read rows whose ``group``, an expression on the key, is in single-column ``groups_df``.

        A key-only scan finds which requested groups exist and materializes them to scratch.
        If there are few, no other rows are shuffled, however many new groups are requested.
        """
        df = self._written(*self._content())
        matched_df = groups_df.toDF("_group").join(
            df.select(group.alias("_group")), "_group", "semi"
        )
        versions_df = df.join(
            materialize(matched_df, "held-groups"), group == F.col("_group"), "semi"
        )
        latest_df = last_per_key(versions_df, self.key, [BATCH_COLUMN])
        return latest_df.where(~F.col(DELETED_COLUMN)).drop(
            BATCH_COLUMN, DELETED_COLUMN
        )

    def changes(self, after_version: int, end_version: int) -> DataFrame:
        """Return the latest change per key in the commit range; ``is_deleted`` marks deletes."""
        return self._last_changes(*self._changed(after_version, end_version))

    def upsert(self, df: DataFrame, note: dict | None = None) -> None:
        """Upsert ``df``, which must have unique keys, replacing matching rows entirely.

        If it has a boolean ``is_deleted`` column, keys for which it is true are deleted.
        """
        if DELETED_COLUMN in df.columns and not self._commit(self.version()).batches:
            df = df.where(~F.col(DELETED_COLUMN).eqNullSafe(True))
        self._add(df, df.drop(DELETED_COLUMN).schema, note)

    def _merged(
        self, batches: Sequence[int], schema: StructType, is_whole: bool
    ) -> DataFrame:
        # A tombstone must be retained as long as an older batch may contain its key.
        df = (
            self._overlaid(batches, schema)
            if is_whole
            else self._last_changes(batches, schema)
        )
        return df.sortWithinPartitions(*self.key)

    def _overlaid(self, batches: Sequence[int], schema: StructType) -> DataFrame:
        base_df = self._scan(batches[:1], schema).drop(BATCH_COLUMN)
        if len(batches) <= 1:
            return base_df
        changed_keys_df = self._scan(batches[1:], schema).select(*self.key)
        upserts_df = (
            self._last_changes(batches[1:], schema)
            .where(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )
        return null_safe_join(
            base_df, changed_keys_df, self.key, "left_anti"
        ).unionByName(upserts_df)

    def _last_changes(self, batches: Sequence[int], schema: StructType) -> DataFrame:
        changes_df = self._written(batches, schema)
        if len(batches) > 1:
            changes_df = last_per_key(changes_df, self.key, [BATCH_COLUMN])
        return changes_df.drop(BATCH_COLUMN)

    def _written(self, batches: Sequence[int], schema: StructType) -> DataFrame:
        read_schema = StructType([*schema, StructField(DELETED_COLUMN, BooleanType())])
        return self._scan(batches, read_schema).fillna({DELETED_COLUMN: False})


def overwrite_table(df: DataFrame, path: str | None, label: str) -> DataFrame:
    """Overwrite the table at ``path`` (a scratch directory if None) and read it back."""
    table = StoredTable(
        df.sparkSession, path or new_scratch_folder(df.sparkSession, label)
    )
    table.replace(df)
    return table.read()
