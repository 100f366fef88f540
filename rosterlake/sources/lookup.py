"""Look up the keys of an incoming batch in a much larger stored table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.sql import identifier, aliased_columns
from rosterlake.operators import joins

MONTH_COLUMN = "year_month"


@dataclass(frozen=True)
class Lookup:
    """Lookup keys, the months they cover, and whether they are small enough to broadcast.

    The months allow partition pruning, and broadcasting the keys avoids shuffling the remaining
    partitions. For larger key sets, only rows that pass a Bloom filter go through a shuffle join.
    """

    keys: DataFrame
    months: frozenset[str]
    is_broadcast: bool

    @classmethod
    def of(cls, keys: DataFrame) -> "Lookup":
        """Build a lookup from materialized keys, which must include a ``year_month`` column."""
        bytes_by_month = dict(
            keys.groupBy(MONTH_COLUMN)
            .agg(*aliased_columns(size=joins.estimate_size_in_memory(keys)))
            .collect()
        )
        can_broadcast = sum(bytes_by_month.values()) <= joins.MAX_BROADCAST_BYTES
        return cls(keys, frozenset(bytes_by_month), can_broadcast)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter rows by key without a shuffle. The result may include false positives."""
        if self.is_broadcast:
            return df.join(F.broadcast(self.keys), self.keys.columns, "semi")
        return joins.split_by_bloom_filter(df, self.keys, self.keys.columns)[0]

    def confirmed(self, candidates: DataFrame) -> DataFrame:
        """Remove false positives from candidate rows or their per-key aggregates."""
        if self.is_broadcast:
            return candidates
        matched = candidates.join(
            joins.hint_shuffle_join(self.keys), self.keys.columns, "semi"
        )
        return matched.select(*map(identifier, candidates.columns))

    def hits(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a lookup key."""
        return self.confirmed(self.candidates(df))

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match any lookup key."""
        hinted_keys = (
            F.broadcast(self.keys)
            if self.is_broadcast
            else joins.hint_shuffle_join(self.keys)
        )
        return df.join(hinted_keys, self.keys.columns, "anti")
