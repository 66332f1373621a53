"""Document quality from the text and from the site it came from.

A small classifier turns each text into evidence, the log odds that its form
speaks for good quality. Sites add what is known about their other pages: the
share of good documents of a host is drawn towards that of all hosts, and the
share of a path towards that of its host, the more so the fewer documents there
are (hierarchical empirical Bayes). A document takes no part in its own prior.
Evidence and prior add up to a posterior.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklots.llm.tables import stored
from sparklots.llm.training import labelled_texts
from sparklots.llm.words import SPACED, word_blocks

#: Labelled documents of each class that the classifier is fitted to, at most.
SAMPLE_PER_CLASS = 1_500
#: A document is kept when good quality is at least this likely.
KEEP_FROM = 0.5
#: One text's form never counts for more than these log odds.
MAX_EVIDENCE = 12.0
#: Sites that tell nothing are drawn to the mean as by so many documents.
MAX_STRENGTH = 1e6

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_MARKS = np.isin(_BYTES, list(b"!#$%&*|+=<>{}[]\\^_~@"))
_STOPS = np.isin(_BYTES, list(b".,;:?'\"()-"))
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of kinds of characters and words, and its length.

    Texts that are null, empty or blank have zeros.
    """
    parts = []
    for block in word_blocks(texts, SPACED, fold_case=True):
        size = np.maximum(np.diff(block.offsets), 1)
        words = np.maximum(block.counts, 1)

        def share(flags: np.ndarray, edges: np.ndarray, of: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags)])
            return (sums[edges[1:]] - sums[edges[:-1]]) / of

        hashes = block.hashes
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        order = np.lexsort([hashes, block.document])
        copies = np.zeros(len(hashes), bool)
        copies[1:] = (hashes[order][1:] == hashes[order][:-1])
        parts.append(np.column_stack([
            share(_UPPER[block.data], block.offsets, size),
            share(_MARKS[block.data], block.offsets, size),
            share(_STOPS[block.data], block.offsets, size),
            share(_DIGITS[block.data], block.offsets, size),
            share(again, block.first, words),
            share(copies, block.first, words) / np.log(words + 2),
            share(block.ends - block.starts, block.first, words) / 10,
            np.log1p(block.counts) / 10,
        ]))
    return np.concatenate(parts) if parts else np.zeros((0, 8))


def fit_evidence(texts: list[str], labels: list[int]) -> np.ndarray:
    """Weights of a logistic regression whose output is evidence, without a prior.

    Both classes weigh the same. With fewer than two classes all weights are 0
    and texts are no evidence.
    """
    features = text_features(pa.array(texts, pa.string()))
    wanted = np.array(labels, float)
    weights = np.zeros(features.shape[1] + 1)
    if 0 < wanted.sum() < len(wanted):
        inputs = np.column_stack([features, np.ones(len(features))])
        balance = np.where(wanted == 1, 0.5 / wanted.mean(), 0.5 / (1 - wanted.mean()))
        penalty = np.diag([1e-2] * features.shape[1] + [1e-6])
        for _ in range(30):
            likely = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope = inputs.T @ (balance * (wanted - likely)) - penalty @ weights
            curve = (inputs * (balance * likely * (1 - likely))[:, None]).T @ inputs + penalty
            weights += np.linalg.solve(curve, slope)
    return weights


def text_evidence(text: Column, weights: np.ndarray) -> Column:
    """The log odds for good quality that the form of ``text`` gives."""

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        odds = text_features(texts) @ weights[:-1] + weights[-1]
        return pa.array(np.clip(odds, -MAX_EVIDENCE, MAX_EVIDENCE))

    return evidence(text)


def _likely(evidence: Column) -> Column:
    """The chance that a document is good by its text alone."""
    return F.lit(1) / (F.lit(1) + F.exp(-evidence))


def shrinkage(hosts: DataFrame) -> tuple[float, float]:
    """The share of good documents over all hosts, and how strongly sites are drawn to it.

    ``hosts`` has host_good and host_n. The strength counts like that many further
    documents with the mean share. It follows from how much hosts differ beyond
    what chance makes of hosts of their sizes (moments of a beta-binomial): hosts
    of one document each tell nothing about sites, and are drawn to the mean whole.
    """
    share = F.col("host_good") / F.col("host_n")
    sums = hosts.agg(
        F.count("*").alias("hosts"),
        F.coalesce(F.sum("host_n"), F.lit(0)).alias("n"),
        F.sum("host_good").alias("good"),
        F.sum(F.col("host_n") * share * share).alias("squares"),
        F.sum(F.col("host_n").cast("double") * F.col("host_n")).alias("sizes"),
    ).first()
    if not sums["n"]:
        return 0.5, MAX_STRENGTH
    mean = min(max(sums["good"] / sums["n"], 1e-3), 1 - 1e-3)
    by_chance = sums["hosts"] - 1
    beyond = (sums["squares"] - sums["n"] * mean * mean) / (mean * (1 - mean)) - by_chance
    room = sums["n"] - sums["sizes"] / sums["n"] - by_chance
    if beyond <= 0 or room <= 1e-9:
        return mean, MAX_STRENGTH
    alike = min(beyond / room, 1.0)
    return mean, min(max(1 / alike - 1, 1.0), MAX_STRENGTH)


def site_sums(evidence: DataFrame) -> DataFrame:
    """Expected good documents and all documents of each path (good, n) and its host (host_good, host_n).

    ``evidence`` has host, path and evidence.
    """
    paths = stored(
        evidence.groupBy("host", "path").agg(
            F.sum(_likely(F.col("evidence"))).alias("good"), F.count("*").alias("n")
        ),
        "site_paths",
    )
    hosts = paths.groupBy(F.col("host").alias("_of")).agg(
        F.sum("good").alias("host_good"), F.sum("n").alias("host_n")
    )
    return paths.join(hosts, F.col("host").eqNullSafe(F.col("_of"))).drop("_of")


def site_prior(own: Column, sums: Column, mean: float, strength: float) -> Column:
    """What the other documents of a site say about one whose own chance is ``own``.

    ``sums`` is a row of :func:`site_sums`. The host's share is drawn to the
    ``mean`` of all, the path's share to that of the host.
    """
    host = (sums["host_good"] - own + strength * mean) / (sums["host_n"] - 1 + strength)
    path = (sums["good"] - own + strength * host) / (sums["n"] - 1 + strength)
    return F.least(F.greatest(path, F.lit(1e-6)), F.lit(1 - 1e-6))


def with_quality(
    documents: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
    key: str = "doc_id", text: str = "text", label: str = "quality", name: str = "quality",
) -> DataFrame:
    """Add the column ``name``, the posterior chance that a document is good, from 0 to 1.

    Documents without host or path form a site of their own. Texts that are null
    or empty are judged like any other, by their features of 0. A column of
    that name is replaced; the text is not shuffled unless the table of sites is
    too large to be sent to all tasks.
    """
    weights = fit_evidence(*labelled_texts(documents, labels, label, SAMPLE_PER_CLASS, key=key, text=text))
    evidence = text_evidence(F.col(text), weights)
    judged = documents.select(
        F.col(host).alias("host"), F.col(path).alias("path"), evidence.alias("evidence")
    )
    sites = stored(
        site_sums(judged).select(
            F.col("host").alias("_host"), F.col("path").alias("_path"),
            F.struct("good", "n", "host_good", "host_n").alias("_site"),
        ),
        "site_sums",
    )
    hosts = sites.groupBy("_host").agg(
        F.first("_site.host_good").alias("host_good"), F.first("_site.host_n").alias("host_n")
    )
    prior = site_prior(_likely(F.col("_evidence")), F.col("_site"), *shrinkage(hosts))
    return (
        # Were it nullable, a filter on quality would judge each text once more, before the join.
        documents.withColumn("_evidence", F.coalesce(evidence, F.lit(0.0)))
        .join(
            sites,
            F.col(host).eqNullSafe(F.col("_host")) & F.col(path).eqNullSafe(F.col("_path")),
            "left",
        )
        .withColumn(name, _likely(F.col("_evidence") + F.ln(prior / (1 - prior))))
        .drop("_evidence", "_host", "_path", "_site")
    )
