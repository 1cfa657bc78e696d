"""Filter URLs by rule, falling back to character language models when no rule matches.

URLs labelled as allowed or blocked by the rules train one variable-order Markov model per class,
with Witten-Bell smoothing. A URL's score is its per-character log-likelihood ratio under the two
models, and the threshold is calibrated on a holdout set of rule-labelled URLs.

Uses only DataFrame operations; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    left,
    lit,
    log,
    lower,
    md5,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillworks.llm.rows import quoted_col, unpack_struct
from tillworks.llm.text import let, lower_ascii, coalesce_empty
from tillworks.operators.ordering import with_prefix_sum
from tillworks.operators.skew import lookup
from tillworks.session import get_shuffle_partitions
from tillworks.sources.frames import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Model alphabet: letters, 0 for any digit, this punctuation, * for the rest, and an end marker.
_PUNCTUATION = "./:?&=#%_~+@-"
_START, _END = "^", "$"
_ALPHABET_SIZE = 26 + len(_PUNCTUATION) + 3


@dataclass(frozen=True)
class UrlRule:
    """Matches a host and all of its subdomains when the URL's path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is '{ALLOW}' or '{BLOCK}', not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Model settings. Contexts have up to `max_order` characters and are used if seen at least
    `min_context_count` times. One in `holdout_one_in` rule-labelled URLs calibrates the threshold.
    """

    max_order: int = 4
    min_context_count: int = 2
    holdout_one_in: int = 5
    seed: int = 42


def extract_url_parts(url: Column) -> Column:
    """Return a struct of the ASCII-lowercased `host` and the `path`, both empty without '://'."""
    host, path = (
        regexp_extract(coalesce_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return struct(lower_ascii(host).alias("host"), path.alias("path"))


def match_url_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule (first on ties), or null."""

    def find_longest_match(parts: Column) -> Column:
        dotted_host = concat(lit("."), parts["host"])
        matches = (
            when(
                dotted_host.endswith(f".{rule.host}")
                & parts["path"].startswith(rule.path),
                struct(
                    lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        )
        return coalesce(
            *matches, lit(None).cast("struct<name: string, verdict: string>")
        )

    return let(extract_url_parts(url), find_longest_match)


def _char_ngrams(max_order: int) -> Column:
    """Build an n-gram for each `url` character and the end marker, with context `max_order` long."""
    normalized = regexp_replace(lower("url"), "[1-9]", "0")
    normalized = regexp_replace(normalized, f"[^a-z0{_PUNCTUATION}]", "*")

    def extract_ngrams(padded: Column) -> Column:
        starts = sequence(lit(1), F.length(padded) - max_order)
        return transform(
            starts, lambda start: substring(padded, start, max_order + 1).cast("string")
        )

    # Binary supports constant-time indexing, whereas strings are scanned from the start.
    return let(
        concat(lit(_START * max_order), normalized, lit(_END)).cast("binary"),
        extract_ngrams,
    )


def _ngram_suffixes(max_order: int) -> Column:
    """Return the suffixes of `gram`, with context lengths from 0 to `max_order`."""
    return array(
        *(substring("gram", -length, length) for length in range(1, max_order + 2))
    )


def _log_probability(verdict: str, model: UrlModel) -> Column:
    """Interpolate an n-gram's `orders`, from the uniform distribution up to its longest context."""

    def interpolate(lower_order_prob: Column, order: Column) -> Column:
        total = order[f"{verdict}_total"]
        num_distinct = order[f"{verdict}_kinds"]
        smoothed = (order[verdict] + num_distinct * lower_order_prob) / (
            total + num_distinct
        )
        return when(total >= max(1, model.min_context_count), smoothed).otherwise(
            lower_order_prob
        )

    return log(aggregate("orders", lit(1 / _ALPHABET_SIZE), interpolate))


def _log_ratios(urls: DataFrame, model: UrlModel) -> DataFrame:
    """For each distinct `gram`, compute its last character's `log_ratio` under the two models."""
    verdicts = (ALLOW, BLOCK)
    train_label = when(~col("held_out"), col("verdict"))
    ngrams = materialize(
        urls.select(
            train_label.alias("verdict"),
            explode(_char_ngrams(model.max_order)).alias("gram"),
        )
        .groupBy("gram")
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in verdicts
            )
        )
    )
    suffixes = ngrams.select(
        "*", posexplode(_ngram_suffixes(model.max_order)).alias("order", "ending")
    )
    # The collected list is bounded: a context has at most one suffix per alphabet character.
    counts = materialize(
        suffixes.groupBy("ending")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in verdicts))
        .groupBy(left("ending", F.length("ending") - 1).alias("context"))
        .agg(
            collect_list(struct("ending", *verdicts)).alias("endings"),
            *(F.sum(verdict).alias(f"{verdict}_total") for verdict in verdicts),
            *(
                count_if(col(verdict) > 0).alias(f"{verdict}_kinds")
                for verdict in verdicts
            ),
        )
        .select("*", inline("endings"))
        .drop("context", "endings")
    )
    log_ratio = _log_probability(ALLOW, model) - _log_probability(BLOCK, model)
    return (
        lookup(suffixes.select("gram", "order", "ending"), counts, ["ending"], "inner")
        .groupBy("gram")
        .agg(sort_array(collect_list(struct("order", *counts.columns))).alias("orders"))
        .select("gram", log_ratio.alias("log_ratio"))
    )


def _with_scores(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Score each URL by its mean log ratio, summed as decimals to be independent of row order."""
    ngrams = urls.withColumn("gram", explode(_char_ngrams(model.max_order)))
    total = F.sum(col("log_ratio").cast("decimal(8, 5)")).cast("double")
    return (
        lookup(
            ngrams.drop("url"), materialize(_log_ratios(urls, model)), ["gram"], "inner"
        )
        .groupBy("digest", "verdict", "held_out")
        .agg((total / count("*")).alias("score"))
    )


def calibrate_threshold(holdout: DataFrame) -> float:
    """Find the `score` that separates allowed from blocked URLs with the best balanced accuracy.

    The threshold is the midpoint of two adjacent scores, the lowest on ties. It is 0, where both
    models are equally likely, if a `verdict` class is missing or no threshold beats chance.
    """
    is_allowed = col("verdict") == ALLOW
    num_allowed, num_blocked = holdout.agg(
        count_if(is_allowed), count_if(~is_allowed)
    ).first()
    if not (num_allowed and num_blocked):
        return 0.0
    gain_delta = (
        count_if(~is_allowed) / num_blocked - count_if(is_allowed) / num_allowed
    )
    gain_deltas = holdout.groupBy("score").agg(gain_delta.alias("step"))
    gains = with_prefix_sum(gain_deltas, "gain", "step", ["score"])
    candidates = gains.select(F.round("gain", 12).alias("gain"), "score")
    best_gain, upper_score = candidates.orderBy(desc("gain"), "score").first()
    if best_gain <= 0:
        return 0.0
    return (
        upper_score
        + holdout.filter(col("score") < upper_score).agg(F.max("score")).first()[0]
    ) / 2


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel = UrlModel(),
    *,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, the model `score` and `threshold`, and `verdict`.

    A matching rule decides the verdict. Otherwise, a URL is blocked if it scores strictly below the
    threshold. If the rules leave either model without training URLs, the models can't be compared:
    the threshold is null and only rules block.

    Null URLs are treated as empty, and long ones are scored in full. URLs are deduplicated before
    training, and rows with the same URL get the same result.
    """
    url = coalesce_empty(quoted_col(url_column))
    digest = unhex(md5(url)).alias("digest")
    is_holdout = pmod(xxhash64(lit(model.seed), "url"), lit(model.holdout_one_in)) == 0
    urls = materialize(
        pages.select(digest, url.alias("url"))
        .distinct()
        .withColumns(
            {
                "verdict": match_url_rule(col("url"), rules)["verdict"],
                "held_out": is_holdout,
            }
        )
    )
    # Each URL explodes to one row per character, so file size understates the work.
    repartitioned = urls.repartition(
        get_shuffle_partitions(urls.sparkSession), "digest"
    )
    scores = materialize(_with_scores(repartitioned, model))
    train_labels = urls.filter(~col("held_out")).agg(collect_set("verdict")).first()[0]
    holdout = scores.filter(col("held_out") & col("verdict").isNotNull())
    threshold = lit(
        calibrate_threshold(holdout) if len(train_labels) == 2 else None
    ).cast("double")

    packed = pages.select(digest, struct("*").alias("page"))
    page_url = col("page")[url_column]
    score = col("score")
    rule = match_url_rule(page_url, rules)
    output_columns = {
        "host": extract_url_parts(page_url)["host"],
        "path": extract_url_parts(page_url)["path"],
        "rule": rule["name"],
        "score": score,
        "threshold": threshold,
        "verdict": coalesce(
            rule["verdict"], when(score < threshold, BLOCK).otherwise(ALLOW)
        ),
    }
    return unpack_struct(
        lookup(packed, scores.select("digest", "score"), ["digest"]),
        "page",
        output_columns,
    )
