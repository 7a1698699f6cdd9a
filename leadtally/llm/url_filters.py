"""Classify URLs by explicit rules, falling back to a trained model, using only Spark SQL functions.

The model is a logistic regression on hashed character n-grams of the host and the path. Its weights are embedded in
the query plan as a single literal, so classification is a projection with no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.llm.logistic import MAX_EXAMPLES, LinearModel, fit_logistic

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
NUM_BUCKETS = 1 << 16
REGULARIZATION = 0.5
THRESHOLD = 0.5

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fit_url_model(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> LinearModel:
    """Fit a model on up to ``max_examples`` distinct rows of ``url`` and ``unwanted`` (0 or 1; null is ignored).

    With no examples, the model allows every URL.
    """
    parsed = examples.filter("unwanted IS NOT NULL").withColumns(
        _parse_url(F.col("url"))
    )
    train_df = parsed.select(
        _features().alias("features"), F.col("unwanted").alias("label")
    )
    return fit_logistic(train_df, NUM_BUCKETS, REGULARIZATION, max_examples)


def classify_urls(
    pages: DataFrame,
    model: LinearModel,
    rules: Mapping[str, str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``score`` and ``verdict``, replacing columns with those names.

    ``rules`` maps a host and path prefix, such as ``example.org/fr/``, to ``allow`` or ``block``. A rule matches its
    host and all subdomains. The longest matching rule takes precedence, with ties going to the longer host. If no rule
    matches, a URL scoring at least ``threshold`` is blocked. A URL that is null or lacks ``://`` has an empty host and
    path. URLs are never truncated, and duplicate rows are preserved.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise InputError(f"a rule is a host and a path, and says {ALLOW} or {BLOCK}")
    ordered_rules = sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    )
    best_match = F.coalesce(
        *(F.when(_matches_rule(rule), rule) for rule in ordered_rules),
        F.lit(None).cast("string"),
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = F.nvl2(
        "rule", F.col("rule").isin(block_rules), F.col("score") >= threshold
    )
    return (
        pages.withColumns(_parse_url(F.col("url")))
        .withColumns({"rule": best_match, "score": model.probability(_features())})
        .withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
    )


def _parse_url(url: Column) -> dict[str, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return {"host": F.translate(host, _UPPER, _UPPER.lower()), "path": path}


def _matches_rule(rule: str) -> Column:
    host, _, path = rule.partition("/")
    return F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(
        f"/{path}"
    )


def _features() -> Column:
    """Return the distinct hash buckets of the n-grams. Each run of digits and punctuation is one word boundary."""

    def hash_ngrams(url_part: str) -> Column:
        words = F.regexp_replace(
            F.concat(F.lit("."), F.lower(url_part), F.lit(".")), r"\P{L}+", "."
        )
        ngrams = F.concat(
            *(
                F.regexp_extract_all(words, F.lit(f"(?=(.{{{length}}}))"))
                for length in NGRAM_LENGTHS
            )
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(url_part), ngram), F.lit(NUM_BUCKETS)),
        )

    return F.array_union(hash_ngrams("host"), hash_ngrams("path"))
