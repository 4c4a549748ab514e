"""Schema of the hotel search logs and the column roles used by the ranking code."""

from dataclasses import dataclass

ROW_ID = "row_id"
SEARCH_ID = "srch_id"
HOTEL_ID = "prop_id"
DESTINATION_ID = "srch_destination_id"
TIME = "date_time"
PRICE = "price_usd"
LOG_NAME = "log_name"
SUBSET = "subset"

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

COMPETITOR_COLUMNS = {
    f"comp{competitor}_{measure}": sql_type
    for competitor in range(1, 9)
    for measure, sql_type in (
        ("rate", "int"),
        ("inv", "int"),
        ("rate_percent_diff", "double"),
    )
}

# Column names and SQL types of the labelled log, in file order.
TRAIN_COLUMNS = {
    "srch_id": "bigint",
    "date_time": "timestamp_ntz",
    "site_id": "bigint",
    "visitor_location_country_id": "bigint",
    "visitor_hist_starrating": "double",
    "visitor_hist_adr_usd": "double",
    "prop_country_id": "bigint",
    "prop_id": "bigint",
    "prop_starrating": "int",
    "prop_review_score": "double",
    "prop_brand_bool": "int",
    "prop_location_score1": "double",
    "prop_location_score2": "double",
    "prop_log_historical_price": "double",
    "position": "int",
    "price_usd": "double",
    "promotion_flag": "int",
    "srch_destination_id": "bigint",
    "srch_length_of_stay": "int",
    "srch_booking_window": "int",
    "srch_adults_count": "int",
    "srch_children_count": "int",
    "srch_room_count": "int",
    "srch_saturday_night_bool": "int",
    "srch_query_affinity_score": "double",
    "orig_destination_distance": "double",
    "random_bool": "int",
    **COMPETITOR_COLUMNS,
    "click_bool": "int",
    "gross_bookings_usd": "double",
    "booking_bool": "int",
}

# Known only after the results are displayed, so absent from the test log.
OUTCOME_COLUMNS = ("position", "click_bool", "gross_bookings_usd", "booking_bool")
TEST_COLUMNS = {
    name: sql_type
    for name, sql_type in TRAIN_COLUMNS.items()
    if name not in OUTCOME_COLUMNS
}
LOG_COLUMNS = {TRAIN: TRAIN_COLUMNS, TEST: TEST_COLUMNS}

ID_COLUMNS = (
    SEARCH_ID,
    "site_id",
    "visitor_location_country_id",
    "prop_country_id",
    HOTEL_ID,
    DESTINATION_ID,
)
FLAG_COLUMNS = (
    "prop_brand_bool",
    "promotion_flag",
    "srch_saturday_night_bool",
    "random_bool",
)

# Search-level columns, as opposed to those that describe an individual hotel.
SEARCH_COLUMNS = (
    "date_time",
    "site_id",
    "visitor_location_country_id",
    "visitor_hist_starrating",
    "visitor_hist_adr_usd",
    "srch_destination_id",
    "srch_length_of_stay",
    "srch_booking_window",
    "srch_adults_count",
    "srch_children_count",
    "srch_room_count",
    "srch_saturday_night_bool",
    "random_bool",
)

RAW_FEATURES = tuple(
    name for name in TEST_COLUMNS if name not in (SEARCH_ID, TIME, HOTEL_ID)
)
CALENDAR_FEATURES = ("month", "hour", "dayofweek")
BASIC_FEATURES = RAW_FEATURES + CALENDAR_FEATURES
CATEGORICAL_FEATURES = (
    "site_id",
    "visitor_location_country_id",
    "prop_country_id",
    *CALENDAR_FEATURES,
)


@dataclass(frozen=True)
class ListColumns:
    """Column names for a ranking set, which has one row per query and candidate.

    ``order`` is unique within a query. It defines the candidates' input order and is the tiebreaker.
    ``label`` is a non-negative integer relevance grade and ``features`` is a fixed-length ``array<double>``.
    """

    query: str = "qid"
    order: str = ROW_ID
    label: str = "label"
    features: str = "features"


SEARCH_LIST_COLUMNS = ListColumns(query=SEARCH_ID)
