"""Secondary index for looking up requests and authorizations by reference without a full scan.

Ids increase in arrival order, so a source can be queried by id range; references are unordered.
A narrow table, sorted by reference hash, maps references to ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide.domain.facts import filter_by_channel
from claimtide.functions.columns import all_not_null
from claimtide.operators.subsets import Subset, covering_filter
from claimtide.runtime import materialize
from claimtide.sources.tables import Tables
from claimtide.stores.parquet import StoredTable

# A row may become visible only after up to this many rows with higher ids. The most recent rows
# are therefore left unindexed and read from the source on every lookup.
UNSETTLED_ROWS_SETTING = "spark.claimtide.unsettledRows"
DEFAULT_UNSETTLED_ROWS = 10_000

_ID_COLUMNS = {"requests": "request_id", "authorizations": "auth_key"}
_HASH_COLUMN = "ref_hash"


class ReferenceLinks(StoredTable):
    """Index from reference to row ids for one channel of the tables in ``table_names``.

    Each commit's note stores a watermark per table: the id up to which it is indexed.
    """

    # Keep pages small, because a lookup reads a whole page for each reference.
    parquet_options = {"parquet.page.row.count.limit": "200"}

    def __init__(self, spark: SparkSession, path: str, channel: str, *table_names: str):
        super().__init__(spark, path)
        self._channel = channel
        self._ids = {name: _ID_COLUMNS[name] for name in table_names}

    def narrow(self, tables: Tables, references: DataFrame) -> Tables:
        """Prune most indexed rows whose ``auth_ref`` is not in ``references`` from ``tables``.

        Pruning is approximate, so callers must still join. Ids present in ``references`` are always
        kept. A reference found in neither the index nor the newer rows falls back to a source scan,
        since its row may have arrived after the watermark passed its id.
        """
        watermarks = self.note()
        if not watermarks:
            return tables
        id_columns = [
            column for column in self._ids.values() if column in references.columns
        ]
        lookup_keys = Subset(
            references.select(_reference_hash(), *id_columns), _HASH_COLUMN
        )
        index_matches = materialize(lookup_keys.children(self.read()), "linked-ids")

        def prune_table(name: str, id_column: str) -> DataFrame:
            is_above_watermark = F.col(id_column) > watermarks[name]
            matched_ids = index_matches.where(F.col(id_column).isNotNull())
            recent_rows = tables.above(name, id_column, watermarks[name]).where(
                is_above_watermark
            )
            resolved_refs = matched_ids.unionByName(self._links(recent_rows, id_column))
            unresolved_refs = (
                lookup_keys.rows.select(_HASH_COLUMN)
                .dropna()
                .join(resolved_refs, _HASH_COLUMN, "left_anti")
            )
            unresolved_refs = materialize(unresolved_refs, "unresolved-references")
            if not unresolved_refs.isEmpty():
                older_links = self._links(
                    tables[name].where(~is_above_watermark), id_column
                )
                late_ids = materialize(
                    older_links.join(unresolved_refs, _HASH_COLUMN, "left_semi"),
                    "late-ids",
                )
                matched_ids = matched_ids.unionByName(late_ids)
            matched_ids = matched_ids.unionByName(
                lookup_keys.rows, allowMissingColumns=True
            )
            return tables[name].where(
                is_above_watermark | covering_filter(matched_ids, id_column)
            )

        return tables.replacing(
            **{name: prune_table(name, self._ids[name]) for name in watermarks}
        )

    def extend(self, tables: Tables) -> None:
        """Index the rows that have left the late-arrival window since the last call."""
        lookback_rows = int(
            self.spark.conf.get(UNSETTLED_ROWS_SETTING, str(DEFAULT_UNSETTLED_ROWS))
        )
        watermarks, links = self.note(), []
        for name, id_column in self._ids.items():
            df, row_id = tables[name], F.col(id_column)
            if name in watermarks:
                df = tables.above(name, id_column, watermarks[name]).where(
                    row_id > watermarks[name]
                )
            ids = df.select(row_id).dropna()
            # Wait for twice the window size to accumulate, to avoid writing the index on every run.
            if ids.count() >= 2 * lookback_rows:
                latest_ids = ids.orderBy(row_id.desc()).limit(lookback_rows + 1)
                cutoff_id = latest_ids.agg(F.min(row_id)).first()[0]
                links.append(self._links(df.where(row_id <= cutoff_id), id_column))
                watermarks[name] = cutoff_id
        if links:
            df = reduce(DataFrame.union, links)
            self.append(
                df.hint("rebalance").sortWithinPartitions(_HASH_COLUMN), watermarks
            )

    def _links(self, df: DataFrame, id_column: str) -> DataFrame:
        df = filter_by_channel(df, self._channel).where(all_not_null("auth_ref"))
        id_exprs = {
            c: F.col(c) if c == id_column else F.lit(None) for c in self._ids.values()
        }
        return df.select(
            _reference_hash(), *(id_exprs[c].cast("bigint").alias(c) for c in id_exprs)
        )

    def _merged(
        self, batches: Sequence[int], schema: StructType, is_whole: bool
    ) -> DataFrame:
        return super()._merged(batches, schema, is_whole).orderBy(_HASH_COLUMN)


def _reference_hash() -> Column:
    return F.when(all_not_null("auth_ref"), F.xxhash64("auth_ref")).alias(_HASH_COLUMN)
