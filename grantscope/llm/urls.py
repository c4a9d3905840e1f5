"""URL filter from association rules mined on labelled pages.

A page's URL is a basket of tokens: parts of its host, scheme, words of its
path and keys of its query.  FP-growth finds token combinations that are
frequent among labelled pages, and those that go with unwanted pages with
enough confidence become rules.  Each rule is indexed by its rarest token, so a
URL is only compared with rules whose rarest token it has.  Fixed rules on host and path
come first.  Everything runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.plans.materialize import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
UNWANTED = "label=unwanted"
MIN_CONFIDENCE = 0.6
#: A rule needs as many unwanted pages, however few are labelled.
MIN_PAGES = 10


class PathRule(NamedTuple):
    """A verdict for the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: Rules that hold whatever the mined ones say.
PATH_RULES = (
    PathRule("allow", "org"),
    PathRule("block", "example.org", "/es/"),
    PathRule("block", "example.org", "/en/1"),
    PathRule("allow", "com", "/fr/"),
    PathRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[PathRule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path))
    fits = lambda r: ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
    told = lambda r: F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
    return F.coalesce(*[F.when(fits(r), told(r)) for r in ranked]) if ranked else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: scheme, host and its parents, words of host and path but for plain numbers, keys of the query."""
    host, path = url_host(url), url_path(url)
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host="), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    # The last label is a parent already.
    names = F.transform(F.regexp_extract_all(host, F.lit(r"([^.\-]+)(?=.*\.)")), lambda x: F.concat(F.lit("name="), x))
    words = F.transform(F.regexp_extract_all(F.lower(path), F.lit(r"([^/._\-]+)")), lambda x: F.concat(F.lit("path="), x))
    words = F.filter(words, lambda x: ~x.rlike("^path=[0-9]+$"))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    keys = F.transform(F.regexp_extract_all(query, F.lit(r"(?:^|&)([^=&]+)")), lambda x: F.concat(F.lit("query="), x))
    scheme = F.array(F.concat(F.lit("scheme="), F.lower(F.substring_index(url, "://", 1))))
    return F.when(url.contains("://"), F.array_distinct(F.concat(scheme, parents, names, words, keys))).otherwise(F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, min_confidence: float = MIN_CONFIDENCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(rule_id, antecedent, confidence, rarest)`` from ``labelled(url, unwanted)``.

    A rule is a token combination with at least ``min_pages`` unwanted pages, which are at least
    ``min_confidence`` of the labelled pages with the combination; ``rarest`` is the one of its tokens that the
    fewest of these pages have.  Rows with a null label or URL are left out; no rows give no rules.
    """
    known = labelled.where(F.col("unwanted").isNotNull() & F.col("url").isNotNull())
    label = F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))
    baskets = known.select(F.concat(url_tokens(F.col("url")), label).alias("items"))
    support = min(1.0, (min_pages - 0.5) / max(1, baskets.count()))
    support = min(1.0, (min_pages - 0.5) / max(1, baskets.count()))
    tasks = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = FPGrowth(itemsCol="items", minSupport=support, numPartitions=tasks).fit(baskets).freqItemsets
    # Of all rules that the combinations allow, only those about unwanted pages are worked out.
    unwanted = F.array_contains("items", UNWANTED)
    counted = frequent.groupBy(F.array_sort(F.array_remove("items", UNWANTED)).alias("antecedent")).agg(
        F.max(F.when(unwanted, F.col("freq"))).alias("bad"), F.max(F.when(~unwanted, F.col("freq"))).alias("all")
    )
    confident = counted.where(F.col("bad") >= min_confidence * F.col("all"))
    rules = materialize(confident.select(F.xxhash64("antecedent").alias("rule_id"), "antecedent", (F.col("bad") / F.col("all")).alias("confidence")))
    tokens = rules.select("rule_id", F.explode("antecedent").alias("token"))
    pages = baskets.select(F.explode("items").alias("token")).groupBy("token").count()
    return rules.join(tokens.join(pages, "token").groupBy("rule_id").agg(F.min_by("token", F.struct("count", "token")).alias("rarest")), "rule_id")


def judge_urls(pages: DataFrame, mined: DataFrame, rules: tuple[PathRule, ...] = PATH_RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, mined_rule)`` per row of ``pages(page_id, url)``.

    The longest fitting path rule decides; else a page is blocked if a mined rule's tokens are all in its
    URL, and ``mined_rule`` holds the most confident one.  A null URL, or one without ``://``, has an empty
    host and path, fits nothing and is allowed.  Repeated rows each give a row; other columns are ignored.
    """
    urls = pages.select("page_id", "url")
    wanted = mined.select("confidence", "antecedent", F.array_join(F.array_sort("antecedent"), " ").alias("tokens"), F.col("rarest").alias("token"))
    asked = urls.select("url").where(F.col("url").isNotNull()).distinct().select("url", url_tokens(F.col("url")).alias("held"))
    hits = (
        asked.select("url", "held", F.explode("held").alias("token"))
        .join(wanted, "token")
        .where(F.size(F.array_except("antecedent", "held")) == 0)
        .groupBy("url")
        .agg(F.max_by("tokens", F.struct("confidence", "tokens")).alias("mined_rule"))
    )
    told = urls.join(hits, "url", "left").select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "mined_rule")
    told = told.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")
    return told.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"), "mined_rule"
    )


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``(url, unwanted)``: pages whose path ends with the number of a labelled document.

    A document of low quality or a toxic one makes its page unwanted; a null label says nothing.
    """
    number = F.expr("try_cast(regexp_extract(url, '/([0-9]{1,18})(?:[.][a-z]+)?/?(?:[?#].*)?$', 1) AS BIGINT)")
    known = labels.select(F.col("doc_id").alias("number"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    return pages.select("url", number.alias("number")).join(known, "number").select("url", "unwanted")


def url_verdicts(spark, tables_dir: str) -> DataFrame:
    """Verdict on every URL of the ``pages`` table, with rules mined from the ``labels`` table."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, mine_rules(labelled_urls(pages, spark.read.parquet(f"{tables_dir}/labels.parquet"))))
