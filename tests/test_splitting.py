"""Tests for the train/validation split of searches and the tables derived from it."""

import shutil

import pytest

from rankloom.operators import splitting
from rankloom.operators.splitting import with_subset
from rankloom.queries import features, lists
from rankloom.queries.cleaning_sql import CLEAN_LOGS
from rankloom.queries.features_sql import HOTEL_CLICK_BOOK_RATES
from rankloom.queries.shared_sql import LABEL
from rankloom.schema import BASIC_FEATURES
from tests.compare import assert_same_rows, run_sql


def training_ids(df, **options) -> set:
    return {
        row.id
        for row in with_subset(df, "id", **options).where("subset = 'train'").collect()
    }


@pytest.mark.parametrize(
    ("queries", "share", "training"),
    [(0, 0.85, 0), (1, 0.85, 1), (10, 0.85, 8), (30, 0.85, 26), (9, 0, 0), (9, 1, 9)],
)
def test_split_sizes_are_exact_and_round_half_to_even(spark, queries, share, training):
    assert len(training_ids(spark.range(queries), train_share=share)) == training


def test_split_depends_only_on_seed_and_distinct_ids(spark, monkeypatch):
    ids_df = spark.range(-2_000, 3_000)
    train_ids = training_ids(ids_df)
    assert training_ids(ids_df, seed=0) != train_ids
    monkeypatch.setattr(splitting, "_FINAL_TICKETS", 1)
    assert (
        training_ids(ids_df.union(ids_df.where("id % 2 = 0")).repartition(5))
        == train_ids
    )
    assert all(
        800 < len(train_ids & set(range(start, start + 1_000))) < 900
        for start in range(-2_000, 3_000, 1_000)
    )


def test_split_searches_returns_one_row_per_search(spark, skewed_dir):
    split = lists.split_searches(spark, skewed_dir).toArrow()
    row_counts = run_sql(
        "SELECT srch_id, count(*) AS row_count FROM train_log GROUP BY 1", skewed_dir
    )
    assert_same_rows(split.drop_columns("subset"), row_counts)
    assert split["subset"].to_pylist().count("train") == round(
        0.85 * row_counts.num_rows
    )


def test_holdout_safe_rates_use_only_training_rows(spark, skewed_dir, tmp_path):
    actual = features.holdout_safe_hotel_rates(spark, skewed_dir).toArrow()
    training_sql = "SELECT * FROM train_log WHERE row_id IN (SELECT row_id FROM rated WHERE subset = 'train')"
    expected = run_sql(
        f"""SELECT row_id, srch_id, prop_id, subset, hotel.book_probability, hotel.click_probability
            FROM test_log JOIN ({HOTEL_CLICK_BOOK_RATES}) AS hotel USING (prop_id)""",
        str(tmp_path),
        train_log=run_sql(training_sql, skewed_dir, rated=actual),
        test_log=actual,
    )
    assert_same_rows(actual, expected)
    assert actual.num_rows == run_sql("FROM train_log", skewed_dir).num_rows


def test_saved_subsets_contain_cleaned_features(spark, skewed_dir):
    actual = features.save_model_subsets(spark, skewed_dir).toArrow()
    expected_sql = f"""
        SELECT log_name, row_id, srch_id, prop_id, IF(log_name = 'train', {LABEL}, NULL) AS label,
               [{", ".join(BASIC_FEATURES)}]::DOUBLE[] AS features
        FROM ({CLEAN_LOGS})
    """
    assert_same_rows(actual.drop_columns("subset"), run_sql(expected_sql, skewed_dir))
    subsets_by_search = actual.to_pandas().groupby(["log_name", "srch_id"]).subset
    assert subsets_by_search.nunique().max() == 1 and set(
        subsets_by_search.first()["test"]
    ) == {"test"}
    assert sum(subsets_by_search.first() == "train") == round(
        0.85 * len(subsets_by_search.first()["train"])
    )
