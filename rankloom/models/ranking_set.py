"""The input dataset for all trainers: rows with a feature vector, grouped into lists by query."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.scaling import Scaling, fit_scaling
from rankloom.operators.shaping import feature_vector
from rankloom.operators.splitting import DEFAULT_SEED, TRAIN_SHARE, with_subset
from rankloom.schema import SUBSET, TEST, TRAIN, ListColumns

HOLDOUT_FRACTION = 1 - TRAIN_SHARE


@dataclass(frozen=True)
class RankingSet:
    """Rows to rank, together with the metadata that trainers need.

    An optional ``subset`` column assigns each row to a split: 'train' rows are used for fitting, 'validation' rows
    for evaluation, and 'test' rows, which need no label, only for scoring. Without it, all rows are training rows.
    ``origin`` optionally identifies the data, so that training progress saved for a different dataset is not reused.
    """

    rows: DataFrame
    columns: ListColumns
    feature_names: Sequence[str]
    categorical: Collection[str] = ()
    origin: str | None = None

    @classmethod
    def from_vectors(
        cls, df: DataFrame, columns: ListColumns = ListColumns()
    ) -> "RankingSet":
        """Create a ranking set from rows that already have a feature vector. Features are named f0, f1 and so on."""
        first_row = df.select(F.size(columns.features)).first()
        if first_row is None:
            raise ValueError("the ranking set has no rows")
        return cls(df, columns, [f"f{index}" for index in range(first_row[0])])

    @classmethod
    def from_columns(
        cls,
        df: DataFrame,
        columns: ListColumns,
        feature_names: Sequence[str],
        categorical: Collection[str] = (),
    ) -> "RankingSet":
        """Create a ranking set by assembling the named columns into a feature vector."""
        return cls(
            df.withColumn(columns.features, feature_vector(feature_names)),
            columns,
            feature_names,
            categorical,
        )

    def is_split(self) -> bool:
        """Return whether the rows have a ``subset`` column."""
        return SUBSET in self.rows.columns

    def hold_out(
        self, fraction: float = HOLDOUT_FRACTION, seed: int = DEFAULT_SEED
    ) -> "RankingSet":
        """Return a copy with a random ``fraction`` of the queries assigned to validation."""
        return replace(
            self, rows=with_subset(self.rows, self.columns.query, 1 - fraction, seed)
        )

    def labelled(self) -> DataFrame:
        """Return the training and validation rows."""
        return self.rows.filter(F.col(SUBSET) != TEST) if self.is_split() else self.rows

    def training(self) -> DataFrame:
        """Return the training rows."""
        return (
            self.rows.filter(F.col(SUBSET) == TRAIN) if self.is_split() else self.rows
        )

    def standardization(self) -> Scaling:
        """Fit a scaling that standardizes the features over all rows, regardless of subset."""
        return fit_scaling(self.rows, self.columns.features, self.feature_names)
