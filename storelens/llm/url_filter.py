"""URL filtering: allow and block rules, and a classifier for every other URL.

The classifier is a logistic regression on hashed character n-grams of host and
path. It learns from a small labelled table: the words of ``SITES``, alone and joined
to common ``COMPANIONS``, in the usual surroundings of ``ADDRESSES``. Since both
verdicts get the same surroundings, only the words themselves count. Unwanted words
that resemble none of the table are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
FEATURES = 1 << 18

# Words of site names by verdict: advertising, adult content, gambling, drugs, fraud and piracy, or none of these.
SITES = {
    "block": """
        ads adserver advert popup banner clicks tracker tracking affiliate adult xxx porn sex erotic nude naked escort fetish
        hentai webcamgirls hookup casino gambling bet bets betting wager slots jackpot poker roulette blackjack bingo lottery
        lotto pills viagra cialis steroids weightloss payday quickloan freemoney getrich prizes giveaway forex cryptoprofit
        warez crack cracked keygen torrent pirated serials malware phishing scam spam hacked cheats fakeid replica counterfeit
    """,
    "allow": """
        news daily times herald tribune journal magazine radio television docs library museum university college school academy
        history science physics chemistry biology weather climate recipes cooking kitchen bakery garden flowers travel hotel flights
        maps music concert orchestra theatre film cinema art gallery photo design sports football tennis cycling running swimming
        health hospital doctor dentist clinic city council parliament government police forum wiki encyclopedia dictionary code
        software developer python database network research paper store market fashion shoes furniture books bookshop bank insurance
        law court tax jobs career family children parents baby animals birds dogs horses forest river mountain island ocean beach
        nation region village church charity energy solar engine motor cars trains aviation shipping farm tractor winery brewery
        coffee tea pizza restaurant catering wedding events calendar language translation grammar poetry stories letters opinion
        economy business startup finance accounting property housing building architecture carpenter plumbing electric tools garage
    """,
}
# Words that go with any site name; each name is also learnt inside a few longer ones.
COMPANIONS = "my the best top new free online world club zone hub point center group live today".split()
ADDRESSES = ("{}.example.com/", "www.{}.example.net/en/100", "m.{}.example.org/de/2000", "blog.{}.example.com/fr/30000.html")


class Rule(NamedTuple):
    """Holds for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """The host of a URL, A-Z in lower case; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path of a URL, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def character_grams(host: Column, path: Column) -> Column:
    """All character n-grams of host and path; digits all read 0."""
    address = F.concat(F.lit("^"), F.translate(F.concat(host, path), "123456789", "000000000"), F.lit("$"))

    def grams(a: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(a) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(a, i, F.lit(n)))

    # As a lambda's variable, the address is computed once and not again for every gram.
    return F.flatten(F.flatten(F.transform(F.array(address), lambda a: F.array(*[grams(a, n) for n in GRAMS]))))


def site_names(word: str, number: int) -> list[str]:
    """A word as a site name, and in longer names with three of the companions."""
    before, after, joined = (COMPANIONS[(number * k + k) % len(COMPANIONS)] for k in (1, 3, 7))
    return [word, f"{before}-{word}", f"{word}-{after}", f"{joined}{word}"]


def train_url_model(spark: SparkSession, sites: dict[str, str] = SITES) -> PipelineModel:
    """Fits the classifier on words listed by verdict."""
    rows = [
        (float(verdict == "block"), "http://" + address.format(site))
        for verdict, names in sites.items()
        for number, word in enumerate(names.split())
        for site in site_names(word, number)
        for address in ADDRESSES
    ]
    # The table is small and fixed: one task learns from it, without sending all weights around at every step.
    table = spark.createDataFrame(rows, "label double, url string").coalesce(1)
    grams = table.select("label", character_grams(url_host(F.col("url")), url_path(F.col("url"))).alias("_grams"))
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(featuresCol="_features", regParam=0.002, threshold=0.65, predictionCol="_blocked", probabilityCol="_odds", rawPredictionCol="_raw")
    return Pipeline(stages=[hashing, regression]).fit(grams)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: PipelineModel, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every URL.

    The longest fitting rule decides; where none fits, the classifier does.
    Null URLs and those without ``://`` have an empty host and path and go to
    the classifier too. Columns already called so are replaced.
    """
    split = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    ruled = split.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "_grams", character_grams(F.col("host"), F.col("path"))
    )
    guess = F.when(F.col("_blocked") == 1.0, "block").otherwise("allow")
    return (
        model.transform(ruled)
        .withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce(F.col("_rule.verdict"), guess)})
        .drop("_rule", "_grams", "_features", "_raw", "_odds", "_blocked")
    )
