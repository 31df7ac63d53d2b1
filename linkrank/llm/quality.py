"""Text quality from a document's own signs and the record of its site.

A logistic classifier on surface features gives each document's evidence.  A
hierarchy of beta posteriors gives the prior: the quality found at a host is
shrunk toward the whole corpus, that of a path toward its host, the more the
fewer documents there are.  How strongly is itself estimated from how much
hosts and paths differ (empirical Bayes).  A document has no say in its own
prior, so prior odds and evidence multiply.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import word_blocks
from linkrank.session import stored

#: Most labelled documents that the classifier is fitted to, chosen by a hash of the id.
SAMPLE = 20_000
FEATURES = 10
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_SIGN = ~(_LETTER | _DIGIT | np.isin(np.arange(256), [*range(33), 127]))


def features(texts: pa.Array) -> np.ndarray:
    """A row of surface features for each text; all 0 without words."""
    out = np.zeros((len(texts), FEATURES))
    for block in word_blocks(texts):
        n = np.bincount(block.row, minlength=block.texts)
        some = np.maximum(n, 1)
        of_words = lambda flag, block=block, some=some: np.bincount(block.row[flag], minlength=block.texts) / some
        sums = lambda kind, block=block: np.append(0, np.cumsum(kind[block.data]))
        of_bytes = lambda kind, block=block, sums=sums: np.diff(sums(kind)[block.offsets])
        letters, size = np.maximum(of_bytes(_LETTER), 1), np.maximum(np.diff(block.offsets), 1)
        last, before = block.data[block.ends - 1], block.data[np.maximum(block.ends - 2, block.starts)]
        lettered = np.diff(np.stack([sums(_LETTER | _DIGIT)[block.starts], sums(_LETTER | _DIGIT)[block.ends]]), axis=0)[0] > 0
        again = np.append(False, (block.hashes[1:] == block.hashes[:-1]) & (block.row[1:] == block.row[:-1]))[: len(block.row)]
        order = np.lexsort((block.hashes, block.row))
        new = np.append(True, (np.diff(block.row[order]) != 0) | (block.hashes[order][1:] != block.hashes[order][:-1]))[: len(order)]
        rows = slice(block.first, block.first + block.texts)
        out[rows] = np.stack(
            [
                np.log1p(n),
                np.log1p(size / some),
                of_words(again),
                np.bincount(block.row[order][new], minlength=block.texts) / some**0.85,
                of_bytes(_UPPER) / letters,
                of_bytes(_SIGN) / size,
                of_words(~lettered),
                of_words(_SIGN[last] & (last == before) & (block.ends - block.starts > 1)),
                of_bytes(_DIGIT) / size,
                (n > 0).astype(float),
            ],
            axis=1,
        )
        out[rows][n == 0] = 0
    return out


@dataclass
class Classifier:
    """Logistic regression on standardized features and their squares."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    base: float

    @classmethod
    def fit(cls, found: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> Classifier:
        mean, spread = found.mean(0), found.std(0) + 1e-6
        model = cls(mean, spread, np.zeros(2 * found.shape[1] + 1), 0.0)
        inputs = model._inputs(found)
        for _ in range(30):  # Newton's method
            chance = _logistic(inputs @ model.weights)
            slope = inputs.T @ (good - chance) - penalty * model.weights
            curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty * np.eye(len(model.weights))
            model.weights = model.weights + np.linalg.solve(curve, slope)
        share = (good.sum() + 1) / (len(good) + 2)
        model.base = float(np.log(share / (1 - share)))
        return model

    def _inputs(self, found: np.ndarray) -> np.ndarray:
        scaled = np.clip((found - self.mean) / self.spread, -6, 6)
        return np.concatenate([scaled, scaled**2, np.ones((len(found), 1))], axis=1)

    def evidence(self, found: np.ndarray) -> np.ndarray:
        """Log likelihood ratio of good against bad."""
        return np.clip(self._inputs(found) @ self.weights, -12, 12) - self.base


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> Classifier | None:
    """A classifier fitted to labelled documents (1 good, 0 bad); None if there are none.

    Rows with a null id, text or label teach nothing.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("good"))
        .where("id is not null and good in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(sample)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(features(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("good"), values], names=["good", "found"])

    rows = texts.join(F.broadcast(chosen), "id").select("good", "text").mapInArrow(describe, "good double, found array<double>").collect()
    if not rows:
        return None
    rows.sort()  # so that partitions make no difference
    return Classifier.fit(np.array([r.found for r in rows]), np.array([r.good for r in rows]))


def judge_quality(
    docs: DataFrame, classifier: Classifier | None, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, evidence, host_prior, path_prior, quality`` for each row, texts left behind before anything is shuffled.

    ``quality`` is the probability that a document is good, ``evidence`` the
    text's log likelihood ratio; ``host_prior`` and ``path_prior`` are the
    shrunken shares of good ones among the other documents there.  ``path``
    need only be distinct within a host.  Null hosts and paths count as one of
    their own.  A null or blank text has quality 0 and no say about its site.
    Without a classifier every other text has evidence 0.  Repeated rows and
    rows without an id are judged like others.
    """
    judge = _judge(docs.sparkSession.sparkContext.broadcast(classifier))
    chance = 1 / (1 + F.exp(-F.col("evidence") - (classifier.base if classifier else 0.0)))
    judged = stored(
        docs.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), judge(text_col).alias("evidence")).withColumn("own", chance),
        "judged",
    )
    paths = stored(judged.where("own is not null").groupBy("host", "path").agg(F.sum("own").alias("good"), F.count("*").alias("n")), "paths")
    hosts = stored(paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n")), "hosts")
    total = hosts.agg(F.sum("host_good"), F.sum("host_n")).first()
    mean = F.lit((total[0] or 0.0) / total[1] if total[1] else 0.5)
    of_hosts = _strength(hosts.select(F.col("host_good").alias("good"), F.col("host_n").alias("n")), mean)
    sites = stored(paths.join(hosts, paths.host.eqNullSafe(hosts.host)).drop(hosts.host), "sites")
    of_paths = _strength(sites, _shrunk(F.col("host_good"), F.col("host_n"), mean, of_hosts))
    joined = judged.join(sites, judged.host.eqNullSafe(sites.host) & judged.path.eqNullSafe(sites.path), "left")
    own, one = F.coalesce("own", F.lit(0.0)), F.col("own").isNotNull().cast("int")
    others = lambda name: F.coalesce(F.col(name), F.lit(0))
    host_prior = _shrunk(others("host_good") - own, others("host_n") - one, mean, of_hosts)
    path_prior = _shrunk(others("good") - own, others("n") - one, F.col("host_prior"), of_paths)
    odds = F.log(F.col("path_prior") / (1 - F.col("path_prior"))) + F.col("evidence")
    return (
        joined.withColumn("host_prior", host_prior)
        .withColumn("path_prior", path_prior)
        .select("id", "evidence", "host_prior", "path_prior", F.coalesce(1 / (1 + F.exp(-odds)), F.lit(0.0)).alias("quality"))
    )


def _shrunk(good: Column, n: Column, toward: Column, strength: float) -> Column:
    """Posterior mean under a beta prior worth ``strength`` documents, kept off 0 and 1."""
    return F.least(F.greatest((good + strength * toward) / (n + strength), F.lit(0.001)), F.lit(0.999))


def _strength(sites: DataFrame, mean: Column) -> float:
    """Documents that the common prior is worth, by the method of moments.

    Compares how far sites lie from the mean with what chance alone gives.
    """
    chance = mean * (1 - mean)
    found = sites.agg(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2).alias("apart"),
        F.sum(chance).alias("by_chance"),
        F.sum(F.col("n") * chance).alias("most"),
    ).first()
    if not found.most:
        return 1.0
    beyond = max(found.apart - found.by_chance, 0.0) / found.most
    return min(max(1 / max(beyond, 1e-4) - 1, 1.0), 10_000.0)


def _judge(classifier):
    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        found = features(texts)
        evidence = classifier.value.evidence(found) if classifier.value else np.zeros(len(found))
        return pa.array(evidence, mask=found[:, -1] == 0)

    return judge
