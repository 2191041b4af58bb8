"""Block or allow web pages by their URL.

Rules decide where one fits; the longest wins. Gradient-boosted trees over lexical
features, trained on the URLs that rules decide, judge all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import corpus_table, stored

# (host, path prefix, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
TREES, DEPTH = 12, 4
TRAINING_ROWS = 50_000
FOLDS = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty where the URL is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.regexp_extract(rest, r"(?s)^[^?#]*", 0)
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1)


def match_rules(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for name, prefix, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        rule, verdict = F.when(fits, name + prefix).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def entropy(text: Column) -> Column:
    """Bits per character of the text's own letter frequencies."""
    letters, size = F.split(text, ""), F.greatest(F.length(text), F.lit(1))

    def share(c: Column) -> Column:
        return F.size(F.filter(letters, lambda x: x == c)) / size

    return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def lexical_features() -> dict[str, Column]:
    url, path = F.coalesce("url", F.lit("")), F.col("path")
    size = F.greatest(F.length(url), F.lit(1))
    return {
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "path_length": F.length(path),
        "depth": F.regexp_count(path, F.lit("/[^/]")),
        "host_labels": F.regexp_count("host", F.lit("[^.]+")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "sign_ratio": F.regexp_count(url, F.lit("[^A-Za-z0-9/.:]")) / size,
        "entropy": entropy(url),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "suffix_rate": F.coalesce("suffix_rate", F.lit(0.5)),
        "suffix_rows": F.log1p(F.coalesce("suffix_rows", F.lit(0))),
    }


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, threshold: float = 0.5) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and block_score (null where a rule decided).

    The trees learn from at most about ``TRAINING_ROWS`` of the pages that rules decide,
    picked by a hash of the URL. While the trees learn, a suffix's statistics leave out a tenth
    of all pages, the row's own among them, so that they do not hold its answer. Where these pages are all of one verdict, that verdict goes to
    the rest; where there are none, the rest is allowed. Null and odd URLs have an empty
    host and path and are judged like any other; an empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", F.col("url").cast("string")).select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = match_rules(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "decided": verdict, "suffix": F.substring_index("host", ".", -1)})
    labelled = parts.filter("decided is not null").withColumn("label", (F.col("decided") == "block").cast("double"))
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("page_id", "url"), F.lit(FOLDS)))
    folds = labelled.groupBy("suffix", "fold").agg(F.sum("label").alias("own_blocked"), F.count(F.lit(1)).alias("own_rows"))
    folds = stored(folds, "url-suffixes")
    whole = folds.groupBy("suffix").agg(F.sum("own_blocked").alias("blocked"), F.sum("own_rows").alias("suffix_rows"))
    suffixes = whole.select("suffix", (F.col("blocked") / F.col("suffix_rows")).alias("suffix_rate"), "suffix_rows")
    other_rows = F.col("suffix_rows") - F.col("own_rows")
    other_rate = F.when(other_rows > 0, (F.col("blocked") - F.col("own_blocked")) / other_rows)
    others = folds.join(whole, "suffix").select("suffix", "fold", other_rate.alias("suffix_rate"), other_rows.alias("suffix_rows"))
    counts = labelled.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()

    assemble = VectorAssembler(inputCols=list(lexical_features()), outputCol="features")

    def features(df: DataFrame, statistics: DataFrame, *keys: str) -> DataFrame:
        joined = df.join(statistics, list(keys), "left")
        return assemble.transform(joined.withColumns(lexical_features()))

    if counts.n and 0 < counts.rate < 1:
        share = min(1.0, TRAINING_ROWS / counts.n)
        chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000)
        training = stored(features(labelled.filter(chosen), others, "suffix", "fold").select("features", "label"), "url-training")
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(training)
        judged = model.transform(features(parts, suffixes, "suffix")).withColumn("score", vector_to_array("probability")[1])
    else:
        judged = parts.withColumn("score", F.lit(float(counts.rate or 0.0)))
    learned = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("score")).alias("block_score"),
    )


def run_judge_urls(spark: SparkSession, base: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    return judge_urls(corpus_table(spark, base, "pages"))
