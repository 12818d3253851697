"""Weigh documents so that domains reach target shares of the training tokens.

A document need not belong to one domain: a naive Bayes classifier, counted
from a table of labelled documents, gives it a probability for each.  Its rate
(how often it is used) then comes from nonnegative least squares: the expected
tokens of every domain, summed over all documents, should match the targets.
Projected gradient steps solve that; one step is one aggregation over documents
grouped by equal probabilities.  Everything is a built-in expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.session import new_work_dir

BINS = 32
#: What the classifier looks at: each a number from 0 to ``BINS - 1``.
TRAITS = ("source", "lang", "length", "word_length", "line_length", "symbols")


def with_traits(docs: DataFrame) -> DataFrame:
    """Add ``_tokens`` (words) and ``_trait``, an array of the binned traits; nulls have a bin like any value."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.length(text)
    words = F.size(F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != ""))
    scale = lambda x: F.least(F.lit(BINS - 1), F.greatest(F.lit(0), F.coalesce(F.floor(x), F.lit(0)))).cast("int")
    named = lambda c: F.pmod(F.xxhash64(F.col(c).cast("string")), F.lit(BINS)).cast("int") if c in docs.columns else F.lit(0)
    out = docs.withColumn("_tokens", words)
    symbols = size - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))
    lines = size - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return out.withColumn("_trait", F.array(
        named("source"), named("lang"), scale(F.log2(size + 1)), scale(2 * F.try_divide(size, F.col("_tokens"))),
        scale(2 * F.log2(F.try_divide(size, lines) + 1)), scale(F.sqrt(1000 * F.try_divide(symbols, size)))))


@dataclass
class Mixture:
    """Fitted classifier and the gradient steps that lead to the rates."""

    domains: list[str]
    prior: list[float]             # log probability of each domain
    traits: np.ndarray             # log probability of each bin, by trait and domain
    steps: list[list[float]]       # scaled gradients, one number per domain
    expected: dict[str, float]     # share of tokens that each domain reaches

    def with_posterior(self, traits: DataFrame) -> DataFrame:
        """Add ``_p``, an array of domain probabilities, worked out from ``_trait``."""
        logs = [F.lit(p) + sum(F.get(F.array(*map(F.lit, t[d].tolist())), F.get("_trait", F.lit(i)))
                               for i, t in enumerate(self.traits)) for d, p in enumerate(self.prior)]
        return traits.withColumn("_log", F.array(*logs)) \
            .withColumn("_most", F.array_max("_log")) \
            .withColumn("_part", F.transform("_log", lambda x: F.exp(x - F.col("_most")))) \
            .withColumn("_sum", F.aggregate("_part", F.lit(0.0), lambda a, b: a + b)) \
            .withColumn("_p", F.transform("_part", lambda p: F.round(p / F.col("_sum"), 3))) \
            .drop("_log", "_most", "_part", "_sum")

    def rate(self, posterior: Column) -> Column:
        return _walk(self.steps, posterior)["rate"]


def _walk(steps: list[list[float]], posterior: Column) -> Column:
    """Rate and look-ahead rate after the gradient steps (with momentum), both from 1."""
    start = F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("ahead"), F.lit(1.0).alias("k"))
    if not steps:
        return start

    def step(now: Column, gradient: Column) -> Column:
        pull = F.aggregate(F.zip_with(posterior, gradient, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
        rate = F.greatest(F.lit(0.0), now["ahead"] - pull)
        return F.struct(rate.alias("rate"), (rate + (now["k"] - 1) / (now["k"] + 2) * (rate - now["rate"])).alias("ahead"),
                        (now["k"] + 1).alias("k"))

    return F.aggregate(F.array(*[F.array(*map(F.lit, s)) for s in steps]), start, step)


def fit_mixture(traits: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                close: float = 0.005, patience: int = 10) -> Mixture:
    """Fit on ``traits`` (``doc_id, _tokens, _trait``) and ``labelled`` (``doc_id, domain``).

    ``targets`` gives the wanted share of tokens per domain; shares are made to
    add up to one, and labels of other domains are ignored.  Ends when every
    domain is within ``close`` of its target.  Targets that no nonnegative rates
    can reach are approached until ``patience`` steps bring less than one
    percent of what is missing; the closest rates count.
    """
    spark = traits.sparkSession
    domains = [d for d, share in targets.items() if share > 0]
    wanted = np.array([targets[d] for d in domains]) / sum(targets[d] for d in domains)
    known = labelled.select(F.col("doc_id").alias("_of"), "domain").filter(F.col("domain").isin(domains))
    counts = traits.join(known, F.col("doc_id") == F.col("_of")) \
        .select("domain", F.posexplode("_trait").alias("trait", "bin")).groupBy("domain", "trait", "bin").count().collect()
    table = np.ones((len(TRAITS), len(domains), BINS))
    for r in counts:
        table[r["trait"], domains.index(r["domain"]), r["bin"]] += r["count"]
    size = table[0].sum(axis=1)
    result = Mixture(domains, np.log(size / size.sum()).tolist(), np.log(table / table.sum(axis=2, keepdims=True)), [], {})

    # Documents with equal probabilities keep equal rates: one row stands for all of them.
    path = new_work_dir(spark, "mixture") + "/cells"
    result.with_posterior(traits).select(F.col("_p").alias("p"), "_tokens").groupBy("p").agg(F.sum("_tokens").cast("double").alias("tokens")) \
        .filter("tokens > 0").write.parquet(path)
    cells = spark.read.parquet(path)
    d = range(len(domains))
    pairs = cells.agg(F.sum("tokens").alias("all"), *[F.sum(F.col("tokens") * F.get("p", F.lit(i)) * F.get("p", F.lit(j)))
                                                      .alias(f"{i}_{j}") for i in d for j in d]).first()
    if not pairs["all"]:
        return result
    # Residuals count relative to their targets, so a small domain converges as fast as a large one.
    overlap = np.array([[pairs[f"{i}_{j}"] / pairs["all"] / math.sqrt(wanted[i] * wanted[j]) for j in d] for i in d])
    size_of_step = 1 / np.linalg.eigvalsh(overlap)[-1]
    best, best_steps, goal, since = math.inf, 0, math.inf, 0
    while True:
        walked = cells.withColumn("at", _walk(result.steps, F.col("p")))
        sums = walked.agg(*[F.sum(F.col("tokens") * F.col("at")[which] * F.get("p", F.lit(i))).alias(f"{which}{i}")
                            for i in d for which in ("rate", "ahead")]).first()
        reached, ahead = (np.array([sums[f"{which}{i}"] for i in d]) / pairs["all"] for which in ("rate", "ahead"))
        missing, since = float(((reached - wanted) ** 2 / wanted).sum()), since + 1
        close_enough = np.abs(reached - wanted).max() <= close
        if missing < best or close_enough:
            best, best_steps, result.expected = missing, len(result.steps), dict(zip(domains, reached.tolist()))
        if missing < 0.99 * goal:
            goal, since = missing, 0
        if close_enough or since >= patience:
            del result.steps[best_steps:]
            return result
        result.steps.append((size_of_step * (ahead - wanted) / wanted).tolist())


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """``docs`` with ``n_tokens``, a probability ``p_...`` per domain, ``rate``, ``copies`` and ``reached``.

    ``rate`` is how often the document should be used on average, ``copies``
    the same as a whole number, rounded up or down by a hash of the id.
    ``reached`` holds the share of the tokens that each domain gets by these
    rates, the same on every row.  Columns of ``docs`` with one of these names
    are replaced.  Every input row stays; null and empty texts have no tokens.
    Without labels or tokens every rate is 1, and nothing is ``reached``.
    """
    docs = docs.drop("n_tokens", "rate", "copies", "reached", *[f"p_{d}" for d in targets])
    path = new_work_dir(docs.sparkSession, "traits") + "/rows"
    with_traits(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "_tokens", "_trait").write.parquet(path)
    mixture = fit_mixture(docs.sparkSession.read.parquet(path), labelled, targets)
    out = mixture.with_posterior(with_traits(docs))
    out = out.withColumn("rate", mixture.rate(F.col("_p")))
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return out.withColumns({
        **{f"p_{d}": F.get("_p", F.lit(i)) for i, d in enumerate(mixture.domains)},
        "reached": F.struct(*[F.lit(mixture.expected.get(d)).cast("double").alias(d) for d in mixture.domains]),
        "copies": (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int"),
    }).withColumnRenamed("_tokens", "n_tokens").drop("_trait", "_p")


def label_domains(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, domain`` of the labelled documents: ``poor`` by their label, else their language."""
    known = labels.select(F.col("doc_id").alias("_of"), "quality").filter("quality in (0, 1)")
    return docs.select("doc_id", "lang").join(known, F.col("doc_id") == F.col("_of")) \
        .select("doc_id", F.when(F.col("quality") == 0, "poor").otherwise(F.col("lang")).alias("domain"))
