"""Mix documents to target weights per domain, with soft membership.

A document belongs to every domain to some degree: a classifier learnt from a
labelled table gives the probabilities. Documents get nonnegative rates (how
often each is used) whose expected token totals per domain meet the targets,
and which otherwise stay as near to 1 as they can. All work on documents is
made of built-in column functions; only the domain totals reach the driver.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import stored

log = logging.getLogger(__name__)

#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 6_000
FEATURES = 1 << 12


class DomainModel(NamedTuple):
    domains: tuple[str, ...]
    model: LogisticRegressionModel | None


def words_of(text: Column) -> Column:
    return F.split(F.translate(F.lower(F.coalesce(text.cast("string"), F.lit(""))), "\n", " "), " ")


def features(df: DataFrame) -> DataFrame:
    return HashingTF(inputCol="__words", outputCol="__features", numFeatures=FEATURES, binary=True).transform(
        df.withColumn("__words", words_of(F.col("text")))).drop("__words")


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: tuple[str, ...],
                sample_rows: int = SAMPLE_ROWS) -> DomainModel:
    """A classifier of domains, learnt from at most ``sample_rows`` rows of (doc_id, domain).

    Rows with a null or other domain don't count. With fewer than two domains
    in the sample there is no model, and every document gets even shares.
    """
    known = labelled.where(F.col("domain").isin(*domains)).select(F.col("doc_id").cast("long"), "domain")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample_rows).dropDuplicates(["doc_id"])
    label = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    sample = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(known), "doc_id")  # sample_rows at most
    sample = stored(sample.withColumn("label", label.cast("double")), "domain-sample").coalesce(2)
    if sample.select("label").distinct().count() < 2:
        return DomainModel(domains, None)
    learner = LogisticRegression(featuresCol="__features", labelCol="label", family="multinomial", regParam=0.01, maxIter=30)
    return DomainModel(domains, learner.fit(features(sample).select("label", "__features").cache()))


def domain_shares(docs: DataFrame, fitted: DomainModel) -> DataFrame:
    """Adds ``shares``: the probability of each domain, in the order of the model's domains."""
    count = len(fitted.domains)
    if fitted.model is None:
        return docs.withColumn("shares", F.array(*[F.lit(1.0 / count)] * count))
    model = fitted.model.setFeaturesCol("__features").setProbabilityCol("__probability").setPredictionCol("").setRawPredictionCol("")
    known = vector_to_array("__probability")
    # The classifier ends at the last domain it has seen.
    shares = F.slice(F.concat(known, F.array_repeat(F.lit(0.0), count)), 1, count)
    return model.transform(features(docs)).withColumn("shares", shares).drop("__features", "__probability")


def rate(shares: Column, multipliers: np.ndarray) -> Column:
    """A document's rate for given domain multipliers: 1 plus its shares' pull, never below 0."""
    pull = sum((F.get(shares, F.lit(i)) * float(m) for i, m in enumerate(multipliers)), F.lit(1.0))
    return F.greatest(pull, F.lit(0.0))


def fit_rates(documents: DataFrame, weights: dict[str, float], steps: int = 40, tolerance: float = 1e-6) -> np.ndarray:
    """Domain multipliers whose rates bring the expected token totals to the target weights.

    This is projected gradient descent on the squared distance between the
    totals and the targets. Each step moves a document's rate along its shares
    times the domains' misses; since all start at 1, the sum of the steps is
    one multiplier per domain, and the projection to nonnegative rates is taken
    when they are used. Steps are scaled by the domains' overlap, so few are
    needed. Each is one aggregation over (tokens, shares) rows.
    """
    count = len(weights)
    get = lambda i: F.get("shares", F.lit(i))
    tokens = documents.agg(F.sum("tokens")).first()[0] or 0
    target = tokens * np.array(list(weights.values())) / sum(weights.values())
    multipliers = np.zeros(count)
    best, least = multipliers, np.inf
    for _ in range(steps if tokens else 0):
        now = rate(F.col("shares"), multipliers)
        row = documents.agg(
            *(F.sum(F.col("tokens") * now * get(i)) for i in range(count)),
            *(F.sum(F.when(now > 0, F.col("tokens")).otherwise(0) * get(i) * get(j)) for i in range(count) for j in range(count)),
        ).first()
        miss = target - np.array(row[:count], float)
        if np.abs(miss).sum() < least:
            best, least = multipliers, np.abs(miss).sum()
        if least <= tolerance * tokens:
            break
        overlap = np.array(row[count:], float).reshape(count, count)
        multipliers = multipliers + np.linalg.lstsq(overlap + 1e-9 * tokens * np.eye(count), miss, rcond=None)[0]
    else:
        if tokens:
            log.warning("after %s steps the mix still misses its targets by %.3g of all tokens", steps, least / tokens)
    return best


def with_copies(shared: DataFrame, multipliers: np.ndarray) -> DataFrame:
    """Adds a document's rate, and copies: the rate rounded up or down by a hash, so that totals are kept on average."""
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id", "text_hash"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return shared.withColumn("rate", rate(F.col("shares"), multipliers)).withColumn(
        "copies", F.floor(F.col("rate") + chance).cast("int"))


def measured(docs: DataFrame, fitted: DomainModel, *more: str) -> DataFrame:
    """doc_id, text_hash, tokens (words) and shares of every document, and ``more`` of its columns."""
    words = F.size(F.array_remove(words_of(F.col("text")), ""))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *more)
    return domain_shares(docs, fitted).select("doc_id", F.xxhash64("text").alias("text_hash"),
                                              words.cast("long").alias("tokens"), "shares", *more)


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Rates that bring the documents' tokens to the target weights of the domains.

    ``docs`` has doc_id and text, ``labelled`` doc_id and domain, ``weights``
    maps domains to shares of the tokens. Returns doc_id, text_hash, tokens,
    shares (an array in the order of ``weights``), rate and copies. Null texts
    are empty and have no tokens. An empty table gives an empty result.
    """
    known = stored(measured(docs, fit_domains(docs, labelled, tuple(weights))), "domain-shares")
    return with_copies(known, fit_rates(known, weights))


def mixed(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The documents themselves, each as often as its copies say, in all their columns."""
    fitted = fit_domains(docs, labelled, tuple(weights))
    whole = docs.select(F.struct("*").alias("__row"), "doc_id", "text")
    known = stored(measured(whole, fitted, "__row"), "domain-shares")
    copies = with_copies(known, fit_rates(known.select("tokens", "shares"), weights)).where("copies > 0")
    return copies.select("__row", F.explode(F.sequence(F.lit(1), "copies"))).select("__row.*")
