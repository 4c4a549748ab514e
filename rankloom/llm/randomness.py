"""A battery of tests of whether a token was drawn at random from its encoding's alphabet, as built-in functions.

Every test takes randomness as its hypothesis, so a small p-value speaks for structure: a word, a path, a counter.
"""

from math import sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The alphabets of the usual encodings of keys, narrowest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# The approximation 7.1.26 of the error function in Abramowitz and Stegun.
_ERF_SCALE = 0.3275911
_ERF_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)

# For the false-discovery cutoff, p-values are rounded up to a grid of so many steps per power of ten.
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-30


def infer_encoding(token: Column) -> Column:
    """The narrowest encoding that has all the token's characters; null if none has."""
    return F.coalesce(
        *(
            F.when(token.rlike(f"^[{letters}]+$"), name)
            for name, letters in ALPHABETS.items()
        )
    )


def _two_sided_p_value(z: Column) -> Column:
    x = F.abs(z) / sqrt(2)
    t = 1 / (1 + _ERF_SCALE * x)
    return sum(
        factor * t**power for power, factor in enumerate(_ERF_COEFFICIENTS, 1)
    ) * F.exp(-x * x)


def _fisher_combined_p_value(z_scores: Column) -> Column:
    """Fisher's p-value for three two-sided tests."""
    return F.aggregate(
        z_scores,
        F.lit(0.0),
        lambda surprise, z: surprise - F.log(_two_sided_p_value(z) + _MIN_P_VALUE),
        lambda surprise: F.exp(-surprise) * (1 + surprise + surprise**2 / 2),
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def with_randomness_tests(rows: DataFrame) -> DataFrame:
    """Test each ``token`` of two or more characters, adding its ``encoding``, three z-scores and ``p_random``.

    ``uniformity_z`` is Pearson's chi-squared over the alphabet, made normal by the Wilson-Hilferty cube root.
    ``runs_z`` counts the runs below and above the middle of the alphabet, and ``serial_z`` correlates neighbours.
    Fisher's method combines the three. All are null for a null token and for one that fits no encoding.
    """
    token = F.col("token")
    codes = F.col("codes")
    alphabet = F.col("alphabet")
    alphabets = F.create_map(
        *(F.lit(text) for pair in ALPHABETS.items() for text in pair)
    )
    length = F.size(codes)
    letters = F.length(alphabet)

    def neighbours(term) -> Column:
        return _total(
            F.zip_with(
                F.slice(codes, 1, length - 1), F.slice(codes, 2, length - 1), term
            )
        )

    squares = _total(
        F.transform(
            F.split(alphabet, ""),
            lambda c: (length - F.length(F.replace(token, c))) ** 2,
        )
    )
    chi_squared = squares * letters / length - length
    variance = 2 / (9 * (letters - 1))
    changes = neighbours(lambda left, right: (left * right < 0).cast("double"))
    scores = {
        "uniformity_z": (F.cbrt(chi_squared / (letters - 1)) - 1 + variance)
        / F.sqrt(variance),
        "runs_z": (2 * changes - (length - 1)) / F.sqrt(length - 1),
        "serial_z": neighbours(lambda left, right: left * right)
        * 12
        / (letters**2 - 1)
        / F.sqrt(length - 1),
    }
    return (
        rows.withColumn("encoding", infer_encoding(token))
        .withColumn("alphabet", F.try_element_at(alphabets, F.col("encoding")))
        .withColumn(
            "codes",
            F.transform(
                F.split(token, ""),
                lambda c: F.position(c, alphabet) - (letters + 1) / 2,
            ),
        )
        .withColumns(scores)
        .withColumn("p_random", _fisher_combined_p_value(F.array(*scores)))
        .drop("alphabet", "codes")
    )


def with_random_flag(tested: DataFrame, rate: float) -> DataFrame:
    """Add ``is_random`` to rows with an ``encoding``, a ``length`` and ``p_random``; false where that is null.

    The Benjamini-Hochberg procedure dismisses tokens as structured, so that an expected share of at most ``rate``
    of the dismissed ones is in fact random. The tests gain power with length, so each encoding and each doubling
    of the length gets its own cutoff, found from all its tokens. That makes at most 8 x 31 cutoffs to broadcast.
    """
    step = F.floor(-_STEPS_PER_DECADE * F.log10(F.col("p_random") + _MIN_P_VALUE))
    graded = tested.withColumns({"band": F.floor(F.log2("length")), "step": step})
    family = Window.partitionBy("encoding", "band")
    share = F.sum("count").over(family.orderBy(F.desc("step"))) / F.sum("count").over(
        family
    )
    cutoffs = (
        graded.filter(F.col("step").isNotNull())
        .groupBy("encoding", "band", "step")
        .count()
        .withColumn("share", share)
        .filter(10 ** (-F.col("step") / _STEPS_PER_DECADE) <= rate * F.col("share"))
        .groupBy("encoding", "band")
        .agg(F.min("step").alias("cutoff"))
    )
    is_random = F.coalesce(F.col("step") < F.col("cutoff"), F.col("step").isNotNull())
    judged = graded.join(F.broadcast(cutoffs), ["encoding", "band"], "left")
    return judged.select(*tested.columns, is_random.alias("is_random"))
