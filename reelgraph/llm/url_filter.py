"""Verdicts on page addresses: stated rules first, and boosted trees on lexical features for the rest.

The trees learn from what pages show, not from the rules: rules name single
places, so their verdicts say little about addresses elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.common import staged


@dataclass(frozen=True)
class Rule:
    """``where`` is a host and the start of a path; it fits the host's subdomains too."""

    verdict: str
    where: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.where.partition("/")
        return ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))


RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))
FEATURES = ("url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "host_parts", "hyphens", "suffix_share")
SPAM_TERMS = (r"ads?[ -]track\w*", "adult", "bets", "betting", "casino", "escorts", "jackpot", "pills", "poker", "porn", "spam", "viagra", "xxx")


def with_parts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``host`` and ``path``; addresses without ``://`` have neither host nor path."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    place = F.instr(url, "://")
    rest = F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise("")
    return pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url"), rest.alias("rest"), "html").select(
        "page_id", "url", "html", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))


def shows_spam(html: Column, terms: Sequence[str] = SPAM_TERMS) -> Column:
    """1.0 if the visible text has one of the ``terms`` (regular expressions) as a word, 0.0 if not, and null for a page without text."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.when(F.rlike(text, F.lit(r"\S")), F.rlike(text, F.lit(rf"(?i)\b(?:{'|'.join(terms)})\b")).cast("double"))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Figures that the address alone shows; ``suffix`` is the last part of the host."""
    length = F.greatest(F.length("url"), F.lit(1))
    share = lambda c: (F.length("url") - F.length(F.replace("url", c, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split("url", "")), F.lit(0.0), lambda s, c: s - F.when(
        F.length(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return pages.withColumns({
        "url_length": F.length("url").cast("double"), "host_length": F.length("host").cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace("url", "[^0-9]", "")) / length, "entropy": entropy,
        "parameters": F.size(F.filter(F.split(F.regexp_extract("url", r"\?([^#]*)", 1), "&"), lambda p: p != "")).cast("double"),
        "host_parts": F.size(F.split("host", r"\.")).cast("double"),
        "hyphens": F.length(F.regexp_replace("url", "[^-]", "")).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, sample: int = 20_000, trees: int = 10, depth: int = 4) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` of every page.

    The longest rule that fits decides.  Trees judge the other pages by their
    address alone.  They learn from all pages with text, whether a rule fits or
    not, each labelled by ``shows_spam``; at most ``sample`` of them are used,
    chosen by a hash of the id.  The suffix statistics cover all labelled pages.

    Null addresses are empty and have no host.  Pages without html are judged
    like any other.  If the labels are all the same, or there are none, pages
    that no rule fits are allowed.  Repeated rows come back as often as they came.
    """
    longest = sorted(rules, key=lambda r: -len(r.where))
    rule = F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.where)) for r in longest], F.lit(None))
    ruled = F.coalesce(*[F.when(F.col("rule") == r.where, F.lit(r.verdict)) for r in longest], F.lit(None))
    # Written out so that the html is read once.
    parts = staged(with_parts(pages).select("page_id", "url", "host", "path", shows_spam(F.col("html")).alias("label")), "addresses")
    judged = lexical_features(parts).withColumn("rule", rule).withColumn("ruled", ruled)
    suffixes = judged.where("label is not null").groupBy("suffix").agg(((F.sum("label") + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_share"))
    judged = judged.join(suffixes, "suffix", "left").withColumn("suffix_share", F.coalesce("suffix_share", F.lit(0.5)))
    labelled = judged.where("label is not null").select("page_id", *FEATURES, "label").orderBy(
        F.xxhash64("page_id"), "page_id").limit(sample).persist()
    out = ("page_id", "host", "path", "rule")
    if labelled.select("label").distinct().count() < 2:
        labelled.unpersist()
        return judged.select(*out, F.coalesce("ruled", F.lit("allow")).alias("verdict"), F.lit(None).cast("double").alias("block_probability"))
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(assemble.transform(labelled))
    labelled.unpersist()
    chance = vector_to_array("probability")[1]
    return model.transform(assemble.transform(judged)).select(
        *out, F.coalesce("ruled", F.when(chance >= 0.5, "block").otherwise("allow")).alias("verdict"), chance.alias("block_probability"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page, by its address."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
