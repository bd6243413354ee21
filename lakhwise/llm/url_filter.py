"""Allow or block URLs: by rule where one fits, else by trees on how the URL is written.

The gradient-boosted trees see only lexical features (length, depth, digit ratio, entropy,
parameters, and how often URLs with the same host ending were blocked), so they judge hosts
that no rule names. They learn from labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs that the trees are fitted on, about.
TRAINING_URLS = 20_000
#: Host endings share this many counters, however many there are.
SUFFIX_BUCKETS = 1024
#: Weight of the overall block rate in each ending's rate, in URLs.
PRIOR_URLS = 20
_CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789-._~%/?=&:#"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def parse_rules(text: str) -> list[Rule]:
    """Rules from lines like ``block example.org/es/``."""
    parts = [line.split() for line in text.strip().splitlines()]
    return [Rule(verdict, *_split(place)) for verdict, place in parts]


def _split(place: str) -> tuple[str, str]:
    host, _, path = place.partition("/")
    return host.lower(), f"/{path}"


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z as a-z) and ``path``; empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url_col), parts, i), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def matching_rule(rules: list[Rule]) -> Column:
    """``name`` and ``verdict`` of the longest rule for ``host`` and ``path``, else null.

    A rule holds for its host and all subdomains; at equal length the longer host wins, then
    ``block``.
    """
    order = sorted(rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != "block", r.name))
    fits = lambda r: (F.concat(F.lit("."), "host").endswith(f".{r.host}") & F.col("path").startswith(r.path))
    none = F.lit(None).cast("struct<name:string,verdict:string>")
    return reduce(lambda rest, r: F.when(fits(r), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
                  .otherwise(rest), reversed(order), none)


def _features(url_col: str) -> dict[str, Column]:
    url = F.coalesce(F.col(url_col), F.lit(""))
    low, size = F.translate(url, _UPPER, _LOWER), F.greatest(F.length(url), F.lit(1))
    count = lambda text, chars: F.length(text) - F.length(F.translate(text, chars, ""))
    share = [count(low, c) / size for c in _CHARACTERS]
    entropy = reduce(Column.__add__, [F.when(p > 0, -p * F.log2(p)).otherwise(0.0) for p in share])
    return {"length": F.length(url), "host_length": F.length("host"), "depth": count(F.col("path"), "/"),
            "labels": count(F.col("host"), "."), "hyphens": count(F.col("host"), "-"),
            "digit_ratio": count(url, "0123456789") / size, "entropy": entropy,
            "parameters": F.when(url.contains("?"), 1 + count(url, "&")).otherwise(0)}


def _suffix_bucket() -> Column:
    """Counter of the host's last two labels."""
    return F.pmod(F.xxhash64(F.substring_index("host", ".", -2)), F.lit(SUFFIX_BUCKETS)).cast("int")


@dataclass
class UrlModel:
    """Fitted trees (none if the labels had one value) with the block rates they use."""

    trees: GBTClassificationModel | None
    rates: list[float]
    usual: float

    def score(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """Add ``block_score`` (0 to 1) to URLs with ``host`` and ``path``."""
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(self.usual))
        names = [f"_{k}" for k in [*_features(url_col), "suffix_rate"]]
        scored = self.trees.transform(_vectors(urls, url_col, self.rates))
        return scored.withColumn("block_score", vector_to_array("_probability")[1]).drop(
            *names, "_features", "_raw", "_probability", "_prediction")


def _vectors(urls: DataFrame, url_col: str, rates: list[float]) -> DataFrame:
    rate = F.get(F.array(*map(F.lit, rates)), _suffix_bucket())
    columns = {f"_{k}": v.cast("double") for k, v in (_features(url_col) | {"suffix_rate": rate}).items()}
    return VectorAssembler(inputCols=list(columns), outputCol="_features").transform(urls.withColumns(columns))


def train_url_filter(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked",
                     most: int = TRAINING_URLS, seed: int = 42) -> UrlModel:
    """Fit the trees on URLs with ``host``, ``path`` and a boolean label.

    Half of the URLs give the host endings' block rates, about ``most`` of the other half
    the trees, so that no tree sees a rate that its own label went into.
    """
    blocked = F.col(label_col).cast("int")
    draw = F.pmod(F.xxhash64(url_col, F.lit(seed)), F.lit(1 << 20))
    rows = labelled.filter(F.col(label_col).isNotNull() & F.col(url_col).isNotNull()).withColumns({"_draw": draw, "_label": blocked})
    counts = rows.filter("_draw % 2 = 0").groupBy(_suffix_bucket().alias("b")).agg(F.count("*"), F.sum("_label")).collect()
    n, hits = rows.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0))).first()
    usual = hits / n if n else 0.0
    rates = [usual] * SUFFIX_BUCKETS
    for bucket, seen, bad in counts:
        rates[bucket] = (bad + PRIOR_URLS * usual) / (seen + PRIOR_URLS)
    if hits in (0, n):
        return UrlModel(None, rates, usual)
    part = rows.filter((F.col("_draw") % 2 == 1) & (F.col("_draw") < min(1.0, 2 * most / n) * (1 << 20)))
    sample = _vectors(part, url_col, rates).select("_features", "_label").cache()
    seen = sample.agg(F.countDistinct("_label")).first()[0]
    model = UrlModel(None, rates, usual)
    if seen == 2:
        trees = GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                              maxIter=10, maxDepth=4, stepSize=0.3, seed=seed).fit(sample)
        model.trees = trees.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    sample.unpersist()
    return model


def judge_urls(urls: DataFrame, rules: list[Rule], model: UrlModel, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits), ``block_score`` and ``verdict``.

    Null and malformed URLs have an empty host, so no rule fits them and the trees decide.
    Existing columns with these names are replaced.
    """
    found = model.score(with_host_and_path(urls, url_col).withColumn("_rule", matching_rule(rules)), url_col)
    learned = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return found.withColumns({"rule": F.col("_rule.name"), "verdict": F.coalesce("_rule.verdict", learned)}).drop("_rule")
