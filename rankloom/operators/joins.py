"""Many-to-one joins that broadcast small lookup tables and otherwise salt hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.operators.skew import build_hot_key_predicate
from rankloom.schema import ROW_ID
from rankloom.session import get_shuffle_partitions
from rankloom.sources.scratch import checkpoint_rows

BROADCAST_CELLS_SETTING = "spark.rankloom.broadcastCells"
DEFAULT_BROADCAST_CELLS = 8_000_000

_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class Lookup:
    """A reusable lookup table with one row per join key.

    ``size`` is the row count. ``nested_cells`` is an upper bound on the number of array or map values per row.
    """

    table: DataFrame
    keys: Sequence[str]
    size: int
    nested_cells: int = 0

    @classmethod
    def of(
        cls, lookup_df: DataFrame, keys: Sequence[str], nested_cells: int = 0
    ) -> "Lookup":
        """Create a lookup by checkpointing ``lookup_df`` and counting its rows."""
        lookup_df = checkpoint_rows(lookup_df)
        return cls(lookup_df, keys, lookup_df.count(), nested_cells)

    def join(
        self, df: DataFrame, how: str = "left", salt_by: str = ROW_ID
    ) -> DataFrame:
        """Join the lookup table onto ``df`` with a left, inner, left_semi or left_anti join.

        ``salt_by`` is a column of ``df`` that varies within a join key. Deriving the salt from the data
        keeps partitioning deterministic across stage retries.
        """
        spark, keys = df.sparkSession, list(self.keys)
        broadcast_threshold = int(
            spark.conf.get(BROADCAST_CELLS_SETTING, str(DEFAULT_BROADCAST_CELLS))
        )
        num_cells = self.size * (len(self.table.columns) + self.nested_cells)
        if num_cells <= broadcast_threshold:
            return df.join(F.broadcast(self.table), keys, how)
        # Use a shuffle hash join if each lookup partition fits in memory, to avoid sorting and spilling the large side.
        cells_per_partition = num_cells / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        lookup_df = (
            self.table.hint("shuffle_hash")
            if cells_per_partition <= DEFAULT_BROADCAST_CELLS
            else self.table
        )
        return salted_join(
            df, lookup_df, keys, build_hot_key_predicate(df, keys), how, salt_by
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str,
    salt_by: str,
) -> DataFrame:
    """Perform a many-to-one shuffle join, salting hot keys to spread their rows across partitions."""
    if is_hot is None:
        return df.join(lookup_df, list(keys), how)
    num_salts = F.when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    cast_lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated_df = cast_lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df = df.withColumn(_SALT_COLUMN, F.pmod(F.hash(salt_by), num_salts))
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str = ROW_ID
) -> DataFrame:
    """Left join a lookup table with one row per key onto ``df``. Unmatched rows get nulls."""
    return Lookup.of(lookup_df, keys).join(df, "left", salt_by)


def semi_join_keys(
    df: DataFrame, keys_df: DataFrame, salt_by: str = ROW_ID
) -> DataFrame:
    """Keep the rows whose key appears in ``keys_df``, which must contain only the join key columns."""
    return Lookup.of(keys_df.distinct(), keys_df.columns).join(df, "left_semi", salt_by)
