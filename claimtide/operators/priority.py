"""Union multiple sources, taking each key only from its highest-priority source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.operators.joins import skew_join
from claimtide.operators.portions import repartition_by_row_count, find_skewed_keys
from claimtide.runtime import materialize


@dataclass(frozen=True)
class SourcePriority:
    """The values of ``source_column``, highest priority first, and the key to resolve conflicts on.

    Rows from unlisted sources are dropped. Null keys never conflict.
    """

    source_column: str
    sources: tuple[str, ...]
    key: str

    def union(self, df: DataFrame, rivals: DataFrame | None = None) -> DataFrame:
        """Return distinct rows whose key has no higher-priority source in ``rivals``.

        ``rivals`` defaults to ``df``.
        """
        passthrough_df, candidates_df = self._split(df)
        resolved_df = self._distinct_against(
            candidates_df, df if rivals is None else rivals
        )
        return _distinct(passthrough_df).unionByName(resolved_df)

    def unbeaten(self, df: DataFrame, rivals: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key has no higher-priority source in ``rivals``.

        Pass the full table as ``rivals`` so that filtering ``df`` early cannot promote a
        lower-priority source. ``df`` is materialized once, and only the rows of ``rivals`` with
        a matching key are ranked.
        """
        passthrough_df, candidates_df = self._split(materialize(df, "contenders"))
        matching_df = skew_join(
            rivals, candidates_df.select(self.key).distinct(), self.key, "semi"
        )
        return passthrough_df.unionByName(self._against(candidates_df, matching_df))

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into rows that skip the join (top priority or null key) and rows that need it."""
        listed_df = df.where(F.col(self.source_column).isin(*self.sources))
        is_passthrough = (F.col(self.source_column) == self.sources[0]) | F.col(
            self.key
        ).isNull()
        return listed_df.where(is_passthrough), listed_df.where(~is_passthrough)

    def _against(self, df: DataFrame, rivals: DataFrame) -> DataFrame:
        return skew_join(df, self._best(rivals), self._outranked(), "anti")

    def _distinct_against(self, df: DataFrame, rivals: DataFrame) -> DataFrame:
        """Filter like ``_against`` and deduplicate, using the same partitioning for both steps.

        Keys that exceed the target partition size are salted with a hash of the row, and the
        key's best rank is replicated for every salt value.
        """
        skewed_keys_df = F.broadcast(
            find_skewed_keys(df, self.key).toDF("_oversized", "_slices")
        )
        num_salts = F.coalesce("_slices", F.lit(1))
        salted_df = df.join(
            skewed_keys_df, F.col(self.key) == F.col("_oversized"), "left"
        ).select(
            *df.columns, F.pmod(F.xxhash64(*df.columns), num_salts).alias("_slice")
        )
        best_ranks_df = self._best(rivals).join(
            skewed_keys_df, F.col("_key") == F.col("_oversized"), "left"
        )
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        best_ranks_df = best_ranks_df.select(
            "_key", "_best", all_salts.alias("_best_slice")
        )

        row_count = max(df.count(), self._able_to_win(rivals).count())
        distinct_df = repartition_by_row_count(
            salted_df, [self.key, "_slice"], row_count
        ).distinct()
        best_ranks_df = repartition_by_row_count(
            best_ranks_df, ["_key", "_best_slice"], row_count
        )
        is_outranked = self._outranked() & (F.col("_slice") == F.col("_best_slice"))
        return distinct_df.join(best_ranks_df, is_outranked, "anti").drop("_slice")

    def _able_to_win(self, rivals: DataFrame) -> DataFrame:
        return rivals.where(F.col(self.source_column).isin(*self.sources[:-1]))

    def _best(self, rivals: DataFrame) -> DataFrame:
        by_key = self._able_to_win(rivals).groupBy(F.col(self.key).alias("_key"))
        return by_key.agg(F.min(self._rank()).alias("_best"))

    def _outranked(self) -> Column:
        return (F.col(self.key) == F.col("_key")) & (F.col("_best") < self._rank())

    def _rank(self) -> Column:
        source = F.col(self.source_column)
        return F.coalesce(
            *[F.when(source == name, rank) for rank, name in enumerate(self.sources)]
        )


def _distinct(df: DataFrame) -> DataFrame:
    return repartition_by_row_count(df, df.columns, df.count()).distinct()
