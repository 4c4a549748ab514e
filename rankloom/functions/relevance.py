"""Column expressions for relevance labels and the gain and discount terms of DCG."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relevance labels of an impression.
BOOKED_LABEL = 5
CLICKED_LABEL = 1
IGNORED_LABEL = 0


def is_set(flag_col: str) -> Column:
    """Return true where a 0/1 flag is 1. A null flag evaluates to null."""
    return F.col(flag_col) == 1


def is_unset(flag_col: str) -> Column:
    """Return true where a 0/1 flag is 0. A null flag evaluates to null."""
    return F.col(flag_col) == 0


def is_ordered_traffic() -> Column:
    """Return true where results were shown in the site's ranking order rather than in random order."""
    return is_unset("random_bool")


def relevance_label() -> Column:
    """Return the relevance label of an impression. A booking gets the top label even if no click was logged."""
    return (
        F.when(is_set("booking_bool"), BOOKED_LABEL)
        .when(is_set("click_bool"), CLICKED_LABEL)
        .otherwise(IGNORED_LABEL)
    )


def display_order_score() -> Column:
    """Return a score that reproduces the order in which the hotels were displayed."""
    return -F.col("position").cast("double")


def gain(label: Column | str) -> Column:
    """Return the exponential gain of a relevance label: 2^label - 1."""
    return F.pow(2.0, label) - 1


def discount(rank: Column) -> Column:
    """Return the logarithmic discount of a 1-based rank."""
    return 1 / F.log2(rank + 1)
