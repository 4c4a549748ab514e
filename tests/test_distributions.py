"""Tests for exact and approximate quantiles, moments and box plot statistics."""

from math import ceil, floor

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.operators.boxes import (
    BOX_PRESETS,
    approximate_quartiles,
    resolve_box_columns,
    compute_column_box_stats,
    find_column_outliers,
    compute_group_box_stats,
)
from rankloom.operators.cleaning import approximate_price_caps
from rankloom.operators.distributions import (
    describe,
    value_counts,
    with_group_statistics,
)
from rankloom.operators.hotels import HOTEL_ATTRIBUTES, approximate_attribute_medians
from rankloom.operators.profiling import approximate_key_overlap
from rankloom.operators.shaping import union_logs
from rankloom.queries import cleaning, features, profiling
from rankloom.queries.cleaning_sql import CLEAN_LOGS
from rankloom.queries.profiling_sql import PROFILE_REPORT
from rankloom.sources.tables import create_small_df
from tests.builders import make_log_df, collect_sorted_rows
from tests.compare import run_sql


def is_within_rank_bounds(
    values, estimate: float, min_rank: float, max_rank: float
) -> bool:
    sorted_values = sorted(value for value in values if value is not None)
    return (
        sorted_values[max(floor(min_rank), 1) - 1]
        <= estimate
        <= sorted_values[min(ceil(max_rank), len(sorted_values)) - 1]
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-400, 400).map(lambda n: n / 8), min_size=1),
        min_size=3,
        max_size=30,
    )
)
def test_statistics_match_numpy(spark, groups):
    df = create_small_df(
        spark,
        [(key, x) for key, group in enumerate(groups) for x in group],
        "key int, value double",
    )
    for row, group in zip(
        collect_sorted_rows(describe(value_counts(df, ["key"]), ["key"])),
        groups,
        strict=True,
    ):
        stddev = np.std(group, ddof=1) if len(group) > 1 else None
        assert row[1:] == pytest.approx(
            (len(group), sum(group), np.mean(group), np.median(group), stddev)
        )
    for row, group in zip(
        collect_sorted_rows(
            compute_group_box_stats(df, ["key"]), "key", "q1", "median", "q3"
        ),
        groups,
        strict=True,
    ):
        assert row[1:] == pytest.approx(np.percentile(group, [25, 50, 75]))


def test_constant_values_have_exactly_zero_stddev(spark):
    df = create_small_df(spark, [(1, 7_072_509.1)] * 7, "key int, value double")
    assert collect_sorted_rows(
        describe(value_counts(df, ["key"]), ["key"]), "mean", "std"
    ) == [(7_072_509.1, 0.0)]


def test_whiskers_are_clamped_to_quartiles(spark):
    log_df = make_log_df(spark, price_usd=[1.0, 2.0, None, 3.0, 10.0])
    assert collect_sorted_rows(compute_column_box_stats(log_df, "price")) == [
        ("price_usd", 4, 1.75, 2.5, 4.75, 1.0, 4.75, 1)
    ]
    assert collect_sorted_rows(find_column_outliers(log_df, "price")) == [
        ("price_usd", 5, 10.0, "high")
    ]


def test_zero_iqr_flags_all_non_median_values_as_outliers(spark):
    log_df = make_log_df(spark, srch_room_count=[0, 1, 1, 1, 1, 1, 2])
    assert collect_sorted_rows(
        find_column_outliers(log_df, ["srch_room_count"]), "value", "side"
    ) == [(0.0, "low"), (2.0, "high")]


def test_box_stats_include_all_null_columns(spark):
    stats_df = compute_column_box_stats(make_log_df(spark, price_usd=[1.0]), "distance")
    assert collect_sorted_rows(stats_df) == [
        ("orig_destination_distance", 0, None, None, None, None, None, 0)
    ]


def test_presets():
    assert {name: len(columns) for name, columns in BOX_PRESETS.items()} == {
        "price": 1,
        "distance": 1,
        "numerical": 10,
        "rating": 3,
        "all": 15,
    }
    with pytest.raises(ValueError, match="unknown preset"):
        resolve_box_columns("price_usd")


def test_group_statistics_distinguish_all_null_values_from_null_key(spark):
    log_df = make_log_df(
        spark, srch_destination_id=[1, 1, 2, None], price_usd=[4.0, None, None, 9.0]
    )
    stats_df = with_group_statistics(
        log_df, "srch_destination_id", "price_usd", "price"
    )
    assert collect_sorted_rows(
        stats_df, "row_id", "price_count", "price_sum", "price_median", "price_std"
    ) == [
        (1, 1, 4.0, 4.0, None),
        (2, 1, 4.0, 4.0, None),
        (3, 0, 0.0, None, None),
        (4, None, None, None, None),
    ]


def test_approximate_quartiles_are_within_rank_error(spark, small_dir):
    logs = {
        log_name: run_sql(f"FROM {log_name}_log", small_dir)
        for log_name in ("train", "test")
    }
    report = profiling.approx_box_stats(spark, small_dir).collect()
    assert len(report) == 30
    for row in report:
        values = logs[row.log_name][row.column_name].drop_null().to_pylist()
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert is_within_rank_bounds(
                values,
                estimate,
                (quantile - 0.001) * len(values),
                (quantile + 0.001) * len(values) + 1,
            )


def test_approximate_price_caps_are_within_rank_error(spark, small_dir):
    for _, log_pdf in (
        cleaning.approx_winsorize_prices(spark, small_dir)
        .toArrow()
        .to_pandas()
        .groupby("log_name")
    ):
        (cap,), prices = log_pdf.price_cap.unique(), log_pdf.price_usd.dropna().tolist()
        assert cap in prices and is_within_rank_bounds(
            prices, cap, 0.969 * len(prices), 0.971 * len(prices)
        )
        np.testing.assert_array_equal(
            log_pdf.capped_price, np.minimum(log_pdf.price_usd, cap)
        )


def test_approximate_hotel_medians_are_within_rank_error(spark, skewed_dir):
    list_aggs = ", ".join(
        f"list({name}) FILTER ({name} IS NOT NULL) AS {name}"
        for name in HOTEL_ATTRIBUTES
    )
    exact = run_sql(
        f"SELECT prop_id, count(*) AS shown, {list_aggs} FROM ({CLEAN_LOGS}) GROUP BY 1 ORDER BY 1",
        skewed_dir,
    )
    estimates = (
        features.approx_hotel_medians(spark, skewed_dir).orderBy("prop_id").collect()
    )
    for hotel, row in zip(exact.to_pylist(), estimates, strict=True):
        assert row.impressions == hotel["shown"]
        for name in HOTEL_ATTRIBUTES:
            values = hotel[name]
            estimate = row[f"{name}_median"]
            assert (
                is_within_rank_bounds(
                    values, estimate, 0.49 * len(values), 0.51 * len(values)
                )
                if values
                else estimate == -1
            )


def test_quantile_sketches_stay_within_rank_error_on_large_input(spark):
    num_rows = 1_000_003
    ranks_df = spark.range(num_rows).selectExpr(
        "id % 2 AS prop_id", f"double(id * 7919 % {num_rows}) AS rank"
    )
    (row,) = approximate_quartiles(ranks_df, ["rank"]).collect()
    assert (row.q1, row.median, row.q3) == pytest.approx(
        (num_rows / 4, num_rows / 2, 3 * num_rows / 4), abs=0.001 * num_rows
    )
    caps = approximate_price_caps({"log": ranks_df.selectExpr("rank AS price_usd")})
    assert caps == {"log": pytest.approx(0.97 * num_rows, abs=0.001 * num_rows)}
    hotels_df = ranks_df.selectExpr(
        "prop_id", *(f"rank AS {name}" for name in HOTEL_ATTRIBUTES)
    )
    for hotel in approximate_attribute_medians(hotels_df).collect():
        assert hotel[2:] == pytest.approx([num_rows / 2] * 4, abs=0.01 * num_rows)


def test_approximate_key_overlap_is_exact_at_low_cardinality(spark, skewed_dir):
    exact = {
        (row["subject"], row["metric"]): row["value"]
        for row in run_sql(PROFILE_REPORT, skewed_dir).to_pylist()
    }
    for name, *estimates in profiling.approx_key_overlap(spark, skewed_dir).collect():
        assert estimates == [
            exact[name, metric] for metric in ("train", "test", "combined", "shared")
        ]


def test_approximate_key_overlap_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    logs_df = union_logs(spark.range(0, 200_000), spark.range(150_000, 270_000))
    (estimate,) = collect_sorted_rows(approximate_key_overlap(logs_df, ["id"]))
    assert estimate[1:4] == pytest.approx((200_000, 120_000, 270_000), rel=0.03)
    assert estimate[4] == pytest.approx(50_000, abs=10_000)
    assert collect_sorted_rows(
        approximate_key_overlap(
            logs_df.union(logs_df.where("id % 3 = 0")).repartition(3), ["id"]
        )
    ) == [estimate]
