"""Ordinal encoding of categorical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.sql_text import quoted
from rankloom.operators.joins import Lookup
from rankloom.operators.ordering import with_running_totals
from rankloom.operators.shaping import melt, existing_columns
from rankloom.schema import CATEGORICAL_FEATURES, LOG_NAME, TEST, TRAIN
from rankloom.sources.scratch import checkpoint_rows


@dataclass(frozen=True)
class CategoryCodes:
    """Encodes a feature's k training values as 0 to k - 1 in ascending order, and unseen or null values as k.

    ``table`` has one row per feature and value found in either log. ``sizes`` maps each feature to its k.
    """

    table: DataFrame
    sizes: Mapping[str, int]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the values of the categorical columns present in ``df`` with their codes."""
        select_exprs = {name: quoted(name) for name in df.columns}
        for feature in existing_columns(df, list(self.sizes)):
            cardinality = self.sizes[feature]
            code_col = quoted(f"_{feature}_code")
            known_df = self.table.filter(
                (F.col("feature") == feature) & (F.col("code") < cardinality)
            )
            codes_df = known_df.selectExpr(
                f"value AS {quoted(feature)}", f"code AS {code_col}"
            )
            df = Lookup(codes_df, [feature], cardinality).join(df)
            select_exprs[feature] = (
                f"coalesce({code_col}, {cardinality}) AS {quoted(feature)}"
            )
        return df.selectExpr(*select_exprs.values())


def fit_category_codes(
    logs_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> CategoryCodes:
    """Fit codes for the ``features`` present in the unioned logs, and count each value's rows per log."""
    features = existing_columns(logs_df, features)
    row_counts = [
        F.count_if(F.col(LOG_NAME) == log_name).alias(f"{log_name}_rows")
        for log_name in (TRAIN, TEST)
    ]
    counts_df = (
        melt(logs_df, [LOG_NAME], features, "bigint", "feature")
        .groupBy("feature", "value")
        .agg(*row_counts)
    )
    known_indicator = {"known": F.expr("IF(train_rows > 0, 1, 0)")}
    totals_df = with_running_totals(
        checkpoint_rows(counts_df), ["feature"], ["value"], known_indicator
    )
    code_expr = "CAST(IF(train_rows > 0, known_before, known_total) AS int) AS code"
    codes_df = checkpoint_rows(totals_df.selectExpr(*counts_df.columns, code_expr))
    cardinalities = dict(
        codes_df.filter("train_rows > 0").groupBy("feature").count().collect()
    )
    return CategoryCodes(
        codes_df, {feature: cardinalities.get(feature, 0) for feature in features}
    )
