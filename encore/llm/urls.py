"""URL filtering: host and path rules first, then gradient-boosted trees on the URL's wording.

The trees see lengths, depth, digit share, entropy, parameter counts and how often labelled URLs under
the same host suffixes were bad.  Features are DataFrame expressions.  The suffixes are counted over all
labelled URLs; only the trees are fitted on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.sources.workspace import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ["length", "host_length", "depth", "host_labels", "digit_ratio", "hyphens", "entropy", "parameters",
            "bad_share_2", "seen_2", "bad_share_3", "seen_3"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule is ``host/path``: it fits the host and its subdomains, for paths that start with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, outcome in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, _, start = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{start}"))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, outcome).otherwise(verdict)
    return rule, verdict


def _suffix(host: Column, labels: int) -> Column:
    return F.substring_index(host, ".", -labels)


def _lexical(urls: DataFrame) -> DataFrame:
    """Add the features that need the URL alone (null counts as empty)."""
    url = F.coalesce("url", F.lit(""))
    host, path = url_parts(url)
    length = F.char_length(url)
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: length - F.char_length(F.replace(url, c, F.lit(""))))
    entropy = F.aggregate(F.filter(counts, lambda n: n > 0), F.lit(0.0), lambda s, n: s - n / length * F.log2(n / length))

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    return urls.withColumns({
        "length": length.cast("double"), "host_length": F.char_length(host).cast("double"), "depth": count(path, "/[^/]"),
        "host_labels": count(host, "[^.]+"), "digit_ratio": count(url, "[0-9]") / F.greatest(length, F.lit(1)),
        "hyphens": count(host, "-"), "entropy": entropy, "parameters": count(url, "[?&][^=&#]+="),
        "suffix_2": _suffix(host, 2), "suffix_3": _suffix(host, 3)})


@dataclass
class UrlModel:
    """Fitted trees, and for each suffix length how many labelled URLs a suffix has (``seen_n``) and how many are bad."""

    trees: GBTClassificationModel | None
    suffixes: dict[int, DataFrame]
    base: float

    def features(self, urls: DataFrame) -> DataFrame:
        out = _lexical(urls)
        for n, table in self.suffixes.items():
            out = out.join(table, f"suffix_{n}", "left").fillna(0.0, [f"bad_{n}", f"seen_{n}"])
            out = out.withColumn(f"bad_share_{n}", (F.col(f"bad_{n}") + self.base) / (F.col(f"seen_{n}") + 1))
        return out

    def bad_probability(self, urls: DataFrame) -> DataFrame:
        """(key, bad): for each row of ``urls`` (``key``, ``url``) the probability that it is bad."""
        known = self.features(urls)
        if self.trees is None:
            return known.select("key", F.when(F.col("seen_3") > 0, F.col("bad_share_3")).otherwise(F.col("bad_share_2")).alias("bad"))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
        scored = self.trees.transform(vectors.select("key", "features"))
        return scored.select("key", vector_to_array("probability")[1].alias("bad"))


def _by_suffix(urls: DataFrame, n: int) -> DataFrame:
    host, _ = url_parts(F.col("url"))
    return urls.groupBy(_suffix(host, n).alias(f"suffix_{n}")).agg(F.sum("bad").alias(f"bad_{n}"), F.sum("seen").alias(f"seen_{n}"))


def train_urls(labelled: DataFrame, max_urls: int = 20_000, rounds: int = 10, depth: int = 4) -> UrlModel:
    """Learn from ``labelled`` (``url``, ``bad`` 0 or 1): suffix statistics from all rows, trees from a sample.

    The sample holds at most ``max_urls`` different URLs, and about half of them at most, drawn by a hash;
    a URL with several labels has the more frequent one.  While the trees are fitted, the sample's own labels
    are taken out of the statistics, so the trees learn how far to trust these on new URLs.  If the sample
    has one kind of label only, the statistics alone decide.
    """
    known = stored(labelled.where(F.col("url").isNotNull() & F.col("bad").isin(0, 1)).groupBy("url").agg(
        F.sum(F.col("bad").cast("double")).alias("bad"), F.count(F.lit(1)).cast("double").alias("seen")), "urls")
    base = known.agg(F.sum("bad") / F.sum("seen")).first()[0] or 0.0
    model = UrlModel(None, {n: stored(_by_suffix(known, n), "urls") for n in (2, 3)}, base)
    drawn = known.where(F.pmod(F.xxhash64("url", F.lit(1)), F.lit(2)) == 1).orderBy(F.xxhash64("url"), "url").limit(max_urls)
    taught = labelled.sparkSession.createDataFrame(drawn.toPandas(), known.schema)  # a bounded sample, drawn once
    label = (2 * F.col("bad") >= F.col("seen")).cast("double").alias("label")
    if taught.select(label).distinct().count() < 2:
        return model
    others = {}
    for n, table in model.suffixes.items():
        own = _by_suffix(taught, n).withColumnsRenamed({f"bad_{n}": "own_bad", f"seen_{n}": "own_seen"})
        others[n] = table.join(own, f"suffix_{n}").select(
            f"suffix_{n}", (F.col(f"bad_{n}") - F.col("own_bad")).alias(f"bad_{n}"), (F.col(f"seen_{n}") - F.col("own_seen")).alias(f"seen_{n}"))
    known_to_trees = UrlModel(None, others, base).features(taught.select("url", label))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known_to_trees)
    model.trees = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=1).fit(vectors.select("features", "label"))
    return model


def judge_urls(pages: DataFrame, key: str, rules: list[tuple[str, str]], model: UrlModel, cut: float = 0.5) -> DataFrame:
    """``key``, host, path, rule and verdict (allow or block) for each row of ``pages`` (``key``, ``url``).

    The longest fitting rule decides; without one the model blocks URLs that are bad with at least
    probability ``cut``.  Null URLs are judged like empty ones.
    """
    host, path = url_parts(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = pages.select(F.struct(key, host.alias("host"), path.alias("path")).alias("key"), "url")
    scored = model.bad_probability(rows).select("key.*", "bad")
    return scored.select(key, "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, F.when(F.col("bad") >= cut, "block").otherwise("allow")).alias("verdict"))
