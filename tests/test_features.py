"""Example-based tests for cleaning, scaling, encoding and hotel features."""

from datetime import datetime

import pytest

from rankloom.functions.calendar import extract_calendar_parts
from rankloom.operators.categories import fit_category_codes
from rankloom.operators.cleaning import (
    CleaningStatistics,
    clean_and_union_logs,
    fit_cleaning,
)
from rankloom.operators.hotels import (
    HotelRates,
    compute_attribute_statistics,
    compute_position_statistics,
)
from rankloom.operators.scaling import fit_scaling
from rankloom.operators.shaping import feature_vector, union_logs
from rankloom.plans.exploration import explore_log
from rankloom.schema import TEST_COLUMNS
from tests.builders import collect_column, make_log_df, collect_sorted_rows


@pytest.fixture(scope="module")
def outcomes(spark):
    return make_log_df(
        spark,
        srch_id=[1, 1, 2, 3, 3, 4],
        prop_id=[10, 20, 10, 10, 30, 10],
        random_bool=[0, 0, 0, 1, 1, 0],
        position=[1, 2, 3, 2, 1, 8],
        click_bool=[1, 0, 1, 1, 1, 0],
        booking_bool=[1, 0, 0, 0, 1, 0],
    )


def test_price_cap_is_an_observed_value(spark):
    logs = {
        f"n{n}": spark.range(1, n + 1).selectExpr("double(id) AS price_usd")
        for n in (0, 1, 33, 34, 100, 2_900)
    }
    caps = [statistics.price_cap for statistics in fit_cleaning(logs).values()]
    assert caps == [None, 1, 33, 33, 97, 2_813]


def test_cleaning_imputes_nulls_and_replaces_timestamp_with_calendar_parts(spark):
    log_df = make_log_df(
        spark,
        date_time=[datetime(2013, 4, 1, 8, 30), None, None],
        visitor_hist_starrating=[2.0, 5.0, None],
    )
    cleaned_df = clean_and_union_logs({"train": log_df})
    assert "date_time" not in cleaned_df.columns
    assert collect_sorted_rows(cleaned_df, "month", "hour", "dayofweek")[-2:] == [
        (None, None, None),
        (4, 8, 0),
    ]
    assert collect_column(cleaned_df, "visitor_hist_starrating") == [2.0, 5.0, 3.5]
    imputed_columns = (
        "orig_destination_distance",
        "prop_review_score",
        "srch_query_affinity_score",
        "comp8_inv",
    )
    assert set(
        collect_sorted_rows(
            cleaned_df, *imputed_columns, "visitor_hist_adr_usd", "price_usd"
        )
    ) == {(-1, -1, -350, 0, None, None)}


def test_cleaning_skips_missing_competitor_columns(spark):
    log_df = make_log_df(spark, price_usd=[1.0]).drop("comp1_rate", "comp2_inv")
    cleaned_df = CleaningStatistics().apply(log_df)
    assert "comp1_rate" not in cleaned_df.columns and collect_column(
        cleaned_df, "comp1_inv"
    ) == [0]


@pytest.mark.parametrize(
    "statistics",
    [CleaningStatistics(), CleaningStatistics(0.1, {"visitor_hist_adr_usd": 1 / 3})],
)
def test_cleaning_statistics_round_trip(spark, workspace, statistics):
    assert (
        CleaningStatistics.from_table(
            workspace.table("statistics").write(statistics.to_table(spark))
        )
        == statistics
    )


def test_scaling_preserves_nulls_and_maps_constant_columns_to_zero(spark):
    feature_names = ["price_usd", "prop_review_score", "prop_starrating"]
    log_df = make_log_df(
        spark, price_usd=[1.0, 2.0, 3.0, None], prop_review_score=[0.1, 0.1, None, 0.1]
    ).repartition(3)
    scaled_df = fit_scaling(log_df, feature_vector(feature_names), feature_names).apply(
        log_df
    )
    assert collect_column(scaled_df, "price_usd") == pytest.approx(
        [-1.224745, 0, 1.224745, None]
    )
    assert collect_column(scaled_df, "prop_review_score") == [0, 0, None, 0]
    assert collect_column(scaled_df, "prop_starrating") == [None] * 4


def test_mean_of_mostly_imputed_feature_is_numerically_stable(spark):
    df = spark.range(0, 2_000_000, 1, 1).selectExpr(
        "array(10 / 3D + IF(id < 2, 2 * id - 1, 0)) AS features"
    )
    assert fit_scaling(df, "features", ["x"]).centers == [
        pytest.approx(10 / 3, abs=1e-14)
    ]


def test_unseen_and_null_categories_share_the_last_code(spark):
    train_df = make_log_df(spark, site_id=[30, 7, 30, None])
    test_df = make_log_df(spark, TEST_COLUMNS, site_id=[7, 2, None])
    codes = fit_category_codes(union_logs(train_df, test_df).drop("prop_country_id"))
    assert codes.sizes == {"site_id": 2, "visitor_location_country_id": 0}
    assert collect_column(codes.apply(train_df), "site_id") == [1, 0, 1, 2]
    assert collect_column(
        codes.apply(test_df.drop("visitor_location_country_id")), "site_id"
    ) == [0, 2, 2]


def test_rates_fall_back_to_mean_across_hotels(spark, outcomes):
    rates_df = HotelRates.fit(outcomes).apply(
        make_log_df(spark, prop_id=[10, 20, 30, 40])
    )
    assert collect_column(rates_df, "click_probability") == pytest.approx(
        [0.5, 0, 0.25, 0.25]
    )
    assert collect_column(rates_df, "book_probability") == pytest.approx(
        [0.25, 0, 1, 1.25 / 3]
    )


def test_click_prior_is_null_without_non_randomized_searches(spark):
    log_df = make_log_df(spark, random_bool=[1, None], click_bool=[1, 1])
    assert (
        collect_sorted_rows(
            HotelRates.fit(log_df).apply(log_df),
            "book_probability",
            "click_probability",
        )
        == [(0.0, None)] * 2
    )


def test_position_features_ignore_randomized_searches(outcomes):
    first, second = collect_sorted_rows(compute_position_statistics(outcomes))
    assert (first, second) == (
        pytest.approx((10, 0.25, 1 / 3, 3.605551)),
        (20, 0.5, 0.5, None),
    )


def test_undefined_attribute_statistics_default_to_minus_one(spark):
    stats_df = compute_attribute_statistics(make_log_df(spark, prop_starrating=[4]))
    assert collect_sorted_rows(stats_df) == [
        (1, 4, 4, -1, -1, -1, -1, -1, -1, -1, 0, 0, -1)
    ]


def test_exploration_exposes_funnel_and_search_lookup(outcomes, workspace):
    exploration = explore_log(outcomes, workspace)
    assert collect_sorted_rows(exploration.funnel) == [(2, 4, 2, 2)]
    assert collect_sorted_rows(exploration.search(3)) == [
        (4, 3, 10, 2, 1, 1, 0),
        (5, 3, 30, 1, 1, 1, 1),
    ]


def test_unknown_calendar_part_raises():
    with pytest.raises(ValueError, match="fortnight"):
        extract_calendar_parts(["fortnight"])
