"""Finding credentials by their form and by their randomness, with built-in functions only.

One pass over the texts extracts and tests the matches. Only their lengths and p-values are stored and shuffled,
so no secret is ever written to an intermediate file.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.randomness import with_randomness_tests, with_random_flag
from rankloom.llm.staging import staged
from rankloom.llm.texts import DOC_ID, TEXT


@dataclass(frozen=True)
class SecretRule:
    """A match of ``pattern`` is a secret if its value, the ``group`` that ends it, has ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


RANDOM = "random"

RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 0, 32),
    SecretRule(RANDOM, r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 0, 20),
)

# Words and numbers, alone or joined by separators, are no encoding, however evenly their characters are spread.
_PLAIN_WORDS_PATTERN = (
    r"^(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[a-z]|[A-Z]++)?[0-9]*+(?:[+/_-]|$))++$"
)


def _find_rule_matches(rule_no: int, rule: SecretRule) -> Column:
    """Every match in order: its ``width``, its ``value``, and by how many characters it ends after the last."""
    text, pattern = F.col(TEXT), F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    matches = F.transform(
        F.filter(pieces, lambda piece: piece["match"].isNotNull()),
        lambda piece, number: F.struct(
            F.lit(rule_no).alias("rule"),
            number.alias("number"),
            (F.length(piece["gap"]) + F.length(piece["match"])).alias("advance"),
            F.length(piece["match"]).alias("width"),
            piece["value"].alias("value"),
        ),
    )
    return F.when(text.rlike(rule.pattern), matches).otherwise(F.array())


def _get_rule_field(field: str) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("rule") == rule_no, getattr(rule, field))
            for rule_no, rule in enumerate(RULES)
        )
    )


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """One row for each row of ``docs``: its doc_id and ``secrets``, ordered by start and then as in ``RULES``.

    A secret has a ``kind``, a ``start`` and an ``end`` (code points from 0, without the end), and a ``value_start``
    behind any name that it is assigned to. Assigned passwords, access keys and long hex strings count by their form
    alone. Any other token of 20 or more characters that fits an encoding counts as ``random``, with its ``encoding``
    and ``p_random``, unless the battery of ``rankloom.llm.randomness`` dismisses it at the given rate or a secret of
    another kind contains it.

    Null and empty texts have no secrets. Repeated rows and rows without an id each get their own result, and
    other columns are ignored.
    """
    matches = F.concat(
        *(_find_rule_matches(rule_no, rule) for rule_no, rule in enumerate(RULES))
    )
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), DOC_ID, TEXT)
    value = F.col("value")
    kind = _get_rule_field("kind")
    found = (
        numbered.select("row", DOC_ID, F.explode_outer(matches).alias("match"))
        .select("row", DOC_ID, "match.*")
        .withColumns(
            {
                "length": F.length(value),
                "token": F.when(
                    (kind == RANDOM) & ~value.rlike(_PLAIN_WORDS_PATTERN), value
                ),
            }
        )
    )
    tested = with_randomness_tests(found).drop("value", "token")
    judged = with_random_flag(
        staged(tested, "secret-matches"), false_discovery_rate
    ).repartition("row")

    end = F.sum("advance").over(Window.partitionBy("row", "rule").orderBy("number"))
    by_form = (kind != RANDOM) & (F.col("length") >= _get_rule_field("shortest"))
    covered_to = F.max(F.when(by_form, F.col("end"))).over(
        Window.partitionBy("row").orderBy("start", "rule")
    )
    is_secret = by_form | F.col("is_random") & (
        F.col("end") > F.coalesce(covered_to, F.lit(0))
    )
    value_start = (F.col("end") - F.col("length")).alias("value_start")
    secret = F.struct(
        "start", "rule", "end", kind.alias("kind"), value_start, "encoding", "p_random"
    )
    return (
        judged.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("width"))
        .withColumn("secret", F.when(is_secret, secret))
        .groupBy("row", DOC_ID)
        .agg(
            F.transform(
                F.sort_array(F.collect_list("secret")), lambda s: s.dropFields("rule")
            ).alias("secrets")
        )
        .drop("row")
    )
