"""Allow or block URLs by rules, and judge the rest by what the ruled ones look like. Built-in functions only.

The URLs that rules allow and those that they block each train a character Markov model. A character is predicted from
the longest context that the model has seen often enough, interpolated with all shorter ones by Witten-Bell smoothing.
A URL's score is the difference of the two log-likelihoods per character, and held-out URLs calibrate it.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from ratemill.llm.frames import (
    Workspace,
    broadcast_if_small,
    columns,
    materialize,
    unwrap,
    wrap,
)
from ratemill.operators.joins import lookup_join

VERDICTS = ("allow", "block")
RULES_DDL = "verdict string, host string, path string"
# The control characters "start of text" and "end of text" frame a URL.
_START, _END = "\x02", "\x03"


@dataclass(frozen=True)
class UrlModelConfig:
    """Contexts have up to `order` characters, and count once a model has seen them `min_context` times.

    One in `folds` of the ruled URLs is held out for calibration. A URL that no rule fits is blocked if the calibrated
    probability of that is above `threshold`.
    """

    order: int = 4
    min_context: int = 2
    folds: int = 5
    threshold: float = 0.5

    def __post_init__(self):
        if self.order < 0 or self.min_context < 1 or self.folds < 2:
            raise ValueError(
                "The order must not be negative, a context needs one occurrence, and folds must be two."
            )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://`, with the host's A to Z lower-cased. Both are empty if there is no such mark."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest fitting `rule` and what it has `ruled`, by joining on each suffix of the host."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rules = rules.filter(col("verdict").isin(*VERDICTS) & host.isNotNull())
    rules = (
        rules.select(col("verdict"), host, path)
        .toDF("ruled", "suffix", "prefix")
        .distinct()
    )
    depth = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(
            *(substring_index("host", ".", -labels) for labels in range(1, depth + 1))
        )
    )
    tried = lookup_join(
        urls.select("url_id", "path", explode(suffixes).alias("suffix")),
        rules,
        "suffix",
    )
    rule = concat("suffix", "prefix")
    longest = F.max(
        struct(length(rule).alias("length"), "ruled", rule.alias("rule"))
    ).alias("longest")
    fitting = tried.filter(startswith("path", "prefix")).groupBy("url_id").agg(longest)
    return urls.join(
        fitting.select("url_id", "longest.rule", "longest.ruled"), "url_id", "left"
    )


def _explode_ngrams(order: int) -> Column:
    """A row for each character after the scheme, and for the end, with the `order` characters before it."""
    address = _ascii_lower(regexp_replace("url", r"(?s)\A.*?://", ""))
    framed = concat(lit(_START * order), address, lit(_END))
    return explode(
        regexp_extract_all(framed, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _expand_ngram_orders(grams: DataFrame, order: int) -> DataFrame:
    """Add each gram's last `depth` + 1 characters as `event`, and all but the last of those as `context`."""
    deep = grams.withColumn("depth", explode(sequence(lit(0), lit(order))))
    event = right("gram", col("depth") + 1)
    return deep.withColumns({"event": event, "context": left(event, "depth")})


def _count_events(training: DataFrame, order: int) -> DataFrame:
    """How often each model saw each character after each context: (event, context, allow, block)."""
    per_model = (
        count_if(col("ruled") == verdict).alias(verdict) for verdict in VERDICTS
    )
    longest = (
        training.select("ruled", _explode_ngrams(order)).groupBy("gram").agg(*per_model)
    )
    totals = (F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    return _expand_ngram_orders(longest, order).groupBy("event", "context").agg(*totals)


def _log_ratios(
    grams: DataFrame, events: DataFrame, model: UrlModelConfig
) -> DataFrame:
    """For each gram, the `log_ratio` of its last character's probability under the two models."""
    sizes = [F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS]
    sizes += [
        count_if(col(verdict) > 0).alias(f"{verdict}_kinds") for verdict in VERDICTS
    ]
    contexts = events.groupBy("context").agg(*sizes)
    alphabet = events.filter("context = ''").count() + 1
    levels = _expand_ngram_orders(grams, model.order).join(
        events.drop("context"), "event", "left"
    )
    levels = lookup_join(levels, contexts, "context", "left").drop("event", "context")
    counts = struct(
        "depth", *(name for name in levels.columns if name not in ("gram", "depth"))
    )
    stacked = levels.groupBy("gram").agg(
        sort_array(collect_list(counts)).alias("levels")
    )

    def probability(verdict: str) -> Column:
        def refine(shorter: Column, level: Column) -> Column:
            total = level[f"{verdict}_total"]
            kinds = level[f"{verdict}_kinds"]
            smoothed = (zeroifnull(level[verdict]) + kinds * shorter) / (total + kinds)
            return when(total >= model.min_context, smoothed).otherwise(shorter)

        return aggregate("levels", lit(1 / alphabet), refine)

    return stacked.select(
        "gram", log(probability("block") / probability("allow")).alias("log_ratio")
    )


def _block_probability(held_out: DataFrame) -> Column:
    """Calibrate the score as two normal distributions of equal variance, which makes the log-odds linear in it.

    Each verdict also gets two imagined URLs, scored 0 and 2 on its own side, so the fit exists for any number of rows.
    """
    score = col("log_ratio")
    sums = (
        held_out.groupBy("ruled")
        .agg(F.count("*"), F.sum(score), F.sum(score * score))
        .collect()
    )
    moments = {verdict: values for verdict, *values in sums}
    sizes, means, scatter = [], [], 0.0
    for verdict, imagined in zip(VERDICTS, (-2, 2)):
        count, total, squares = moments.get(verdict, (0, 0.0, 0.0))
        sizes.append(count + 2)
        means.append((total + imagined) / sizes[-1])
        scatter += squares + imagined**2 - sizes[-1] * means[-1] ** 2
    slope = max(means[1] - means[0], 0.0) * sum(sizes) / scatter
    return 1 / (
        1 + exp(math.log(sizes[0] / sizes[1]) - slope * (score - sum(means) / 2))
    )


def _classify_distinct_urls(
    addresses: DataFrame, rules: DataFrame, model: UrlModelConfig
) -> DataFrame:
    host, path = parse_host_and_path(col("url"))
    ruled = col("ruled").isNotNull()
    held_out = crc32(col("url").cast("binary")) % model.folds == 0
    with Workspace(addresses.sparkSession) as work:
        parsed = addresses.distinct().withColumns({"host": host, "path": path})
        urls = work.keep(
            _match_rules(
                work.keep(parsed.withColumn("url_id", monotonically_increasing_id())),
                rules,
            )
        )
        training = urls.filter(ruled & ~held_out)
        events = work.keep(_count_events(training, model.order))
        characters = urls.select("url_id", _explode_ngrams(model.order))
        ratios = work.keep(
            _log_ratios(characters.select("gram").distinct(), events, model)
        )
        per_character = characters.join(
            broadcast_if_small(ratios, 64 + 4 * model.order), "gram"
        )
        scores = per_character.groupBy("url_id").agg(
            avg("log_ratio").alias("log_ratio")
        )
        scored = work.keep(urls.join(scores, "url_id"))

        knows_both = training.select("ruled").distinct().count() == len(VERDICTS)
        probability = (
            _block_probability(scored.filter(ruled & held_out))
            if knows_both
            else lit(None).cast("double")
        )
        verdict = coalesce(
            "ruled", when(probability > model.threshold, "block"), lit("allow")
        )
        return materialize(
            scored.withColumns({"verdict": verdict, "block_probability": probability})
        )


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModelConfig = UrlModelConfig()
) -> DataFrame:
    """Add to each row with a `url` its `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_probability`.

    `rules` has the columns of `RULES` and may be of any size. A rule fits its host and all subdomains, where the path
    starts with its own; the longest host and path together wins, and "block" wins a tie. Rules without a host or a
    known verdict are ignored. `rule` is null where none fits, and the models decide. Unless they have training URLs of
    both kinds, the probability is null and the URL is allowed.

    Each distinct URL is learned from and scored once, whole, however often it repeats. A null URL is judged as an
    empty one, and an empty table gives an empty result.
    """
    rows = wrap(pages, url=coalesce("url", lit("")))
    judged = rows.join(_classify_distinct_urls(rows.select("url"), rules, model), "url")
    return unwrap(
        judged,
        columns("host", "path", "rule", "verdict", "log_ratio", "block_probability"),
    )
