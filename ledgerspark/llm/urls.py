"""URL filtering with host/path rules, falling back to character n-gram models trained on the rule matches.

Implemented entirely with built-in Spark functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    rint,
    struct,
    substring,
    translate,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerspark.llm.frames import nest_row, unnest_row, stored
from ledgerspark.operators.joins import lookup
from ledgerspark.runtime import spread

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROB = 1 / 256
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-3
# Multiples of this step sum without rounding error, so scores do not depend on row order after a shuffle.
_RATIO_STEP = 2.0**-36


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"A verdict is one of {VERDICTS}, not {self.verdict!r}.")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    broadcast_grams: int = 100_000,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each row of `pages` by its `url`, adding host, path, rule, log_ratio, p_block and verdict.

    The longest matching rule sets the verdict, with ties going to the first rule. Matched URLs are the
    training data for `score_urls`. Unmatched URLs are blocked if `p_block` exceeds `block_threshold`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the path
    from there to the next `?` or `#`. If a URL is null or lacks `://`, both are empty and the URL is
    classified as usual. Existing columns with the same names are overwritten. Empty input returns no rows.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = nest_row(
        pages, url=url, host=host, path=regexp_extract(url, _HOST_PATH_PATTERN, 2)
    )
    parsed = parsed.withColumn(
        "rule", _longest_matching_rule(rules, col("host"), col("path"))
    )
    scores = score_urls(
        parsed.select("url", col("rule.verdict").alias("label")), order, broadcast_grams
    )
    return unnest_row(
        lookup(parsed, scores, ["url"]),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce(
            "rule.verdict",
            when(col("p_block") > block_threshold, BLOCK).otherwise(ALLOW),
        ),
        log_ratio=col("log_ratio"),
        p_block=col("p_block"),
    )


def score_urls(
    urls: DataFrame, order: int = 4, broadcast_grams: int = 100_000
) -> DataFrame:
    """Deduplicate `urls` (url, label: allow, block or null) and add `log_ratio` and `p_block`.

    Trains one Markov model per label on every n-gram of its training URLs, interpolating contexts of
    0 to `order` characters with Witten-Bell smoothing. `log_ratio` is the per-character log-likelihood
    ratio of the block model to the allow model. Scores for the `broadcast_grams` most frequent windows
    use a broadcast join and the rest use a shuffle join, so this setting does not affect the result.

    One fifth of the labelled URLs is held out to calibrate the ratio into `p_block`.
    If the holdout set is missing either label, `p_block` is 0.5 for every row.
    """
    urls = stored(urls.select("url", "label").distinct())
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    ngrams = stored(
        _count_ngrams(urls.withColumn("label", when(~is_holdout, col("label"))), order)
    )
    ratios = stored(
        _compute_url_log_ratios(
            urls,
            stored(_compute_window_log_ratios(ngrams, order)),
            order,
            broadcast_grams,
        )
    )
    slope, intercept = _fit_calibration(ratios.where(is_holdout))
    return ratios.withColumn(
        "p_block", F.round(1 / (1 + exp(-slope * col("log_ratio") - intercept)), 9)
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    matches = (
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _extract_char_windows(urls: DataFrame, order: int) -> DataFrame:
    """Explode URLs into one `window` per character and end marker, each including the preceding `order` characters."""
    padded = concat(lit(_START * order), lower("url"), lit(_END))
    windows = regexp_extract_all(padded, lit(rf"(?s)(?=(.{{{order + 1}}}))."), 1)
    # Key by hash to avoid copying the full URL into every exploded row.
    keyed = spread(urls, "url").select(*_url_key(), "label", windows.alias("windows"))
    return keyed.select(
        "key", "check", "label", explode_outer("windows").alias("window")
    )


def _url_key() -> tuple[Column, Column]:
    return xxhash64("url", "label").alias("key"), xxhash64(lit(1), "url").alias("check")


def _count_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Return each n-gram's frequency (`uses`) and per-label count, context total and distinct successors (`kinds`).

    Shorter n-gram counts are rolled up from the longest. N-grams seen only in unlabelled URLs have label counts of 0.
    """
    label_counts = (count_if(col("label") == label).alias(label) for label in VERDICTS)
    suffixes = array(
        *(substring("window", -size, size) for size in range(1, order + 2))
    )
    window_counts = (
        _extract_char_windows(urls, order)
        .groupBy("window")
        .agg(count("*").alias("uses"), *label_counts)
    )
    sums = (F.sum(name).alias(name) for name in ("uses", *VERDICTS))
    ngrams = (
        window_counts.withColumn("gram", explode(suffixes)).groupBy("gram").agg(*sums)
    )
    # Each window partition has at most one row per character of the alphabet.
    context_window = Window.partitionBy(expr("left(gram, length(gram) - 1)"))

    def build_label_stats(label: str) -> Column:
        total = F.sum(label).over(context_window)
        num_successors = count_if(col(label) > 0).over(context_window)
        return struct(
            col(label).alias("count"),
            total.alias("total"),
            num_successors.alias("kinds"),
        ).alias(label)

    return ngrams.select("gram", "uses", *map(build_label_stats, VERDICTS))


def _compute_window_log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Return `uses` and the log `ratio` for each distinct `window`, interpolating over successively longer suffixes."""

    def filter_by_length(size: int) -> DataFrame:
        return ngrams.where(length("gram") == size).withColumn(
            "ending", substring("gram", 2, order)
        )

    probs = filter_by_length(1).withColumns(
        {label: _interpolated_prob(label, lit(_UNSEEN_CHAR_PROB)) for label in VERDICTS}
    )
    for size in range(2, order + 2):
        lower_order = probs.select(
            col("gram").alias("ending"), struct(*VERDICTS).alias("shorter")
        )
        interpolated = {
            label: _interpolated_prob(label, col("shorter")[label])
            for label in VERDICTS
        }
        probs = (
            lookup(filter_by_length(size), lower_order, ["ending"])
            .withColumns(interpolated)
            .drop("shorter")
        )
    ratio = rint(log(col(BLOCK) / col(ALLOW)) / _RATIO_STEP) * _RATIO_STEP
    return probs.select(col("gram").alias("window"), "uses", ratio.alias("ratio"))


def _compute_url_log_ratios(
    urls: DataFrame, scores: DataFrame, order: int, broadcast_grams: int
) -> DataFrame:
    # Frequent windows are the hot keys and cover most rows. Broadcast their scores so only the long tail is shuffled.
    frequent_scores = (
        scores.orderBy(desc("uses"), "window").limit(broadcast_grams).drop("uses")
    )
    windows = _extract_char_windows(urls, order).join(
        broadcast(frequent_scores), "window", "left"
    )
    rare_windows = lookup(
        windows.where(isnull("ratio")).drop("ratio"), scores.drop("uses"), ["window"]
    )
    scored = windows.where(isnotnull("ratio")).unionByName(rare_windows)
    ratios = scored.groupBy("key", "check").agg(avg("ratio").alias("log_ratio"))
    return (
        urls.select("url", "label", *_url_key())
        .join(ratios, ["key", "check"])
        .drop("key", "check")
    )


def _interpolated_prob(label: str, lower_order_prob: Column) -> Column:
    """Apply Witten-Bell smoothing, weighting `lower_order_prob` by the context's number of distinct successors."""
    stats = col(label)
    backoff_weight = greatest(stats["kinds"], lit(1))
    return (stats["count"] + backoff_weight * lower_order_prob) / (
        stats["total"] + backoff_weight
    )


def _fit_calibration(ratios: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept from log ratio to block log-odds, assuming Gaussian classes with shared variance."""

    def compute_moments(label: str) -> tuple[Column, Column, Column]:
        label_ratio = when(col("label") == label, col("log_ratio"))
        return count(label_ratio), avg(label_ratio), var_pop(label_ratio)

    (allow_count, allow_mean, allow_variance), (
        block_count,
        block_mean,
        block_variance,
    ) = map(compute_moments, VERDICTS)
    pooled_variance = try_divide(
        allow_count * allow_variance + block_count * block_variance,
        allow_count + block_count,
    )
    slope = greatest(block_mean - allow_mean, lit(0.0)) / greatest(
        pooled_variance, lit(_MIN_VARIANCE)
    )
    intercept = (
        log(try_divide(block_count, allow_count))
        - slope * (allow_mean + block_mean) / 2
    )
    return tuple(ratios.agg(slope, zeroifnull(intercept)).first())
