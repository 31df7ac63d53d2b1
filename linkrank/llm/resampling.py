"""Documents drawn so that, taken together, their wording comes close to a target's.

Every run of one to three words is a feature, hashed into a bucket.  A bucket
that the target uses more often than the documents do has a gain; a document's
weight is the sum of its features' gains.  Random noise that depends on the
id alone is added to the weights, and the highest scores are drawn, which is
sampling without replacement by weight.

Finding the cut does not sort the documents.  A quantile sketch proposes two
scores around it, exact counts of the rows outside prove that the cut lies
between them or widen the bracket, and only rows inside are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import PLAIN
from linkrank.operators.report import numbered
from linkrank.session import stored

#: Bytes of a text that are cut into words at a time.
SLICE = 1 << 20
#: Rows that are sorted to find the cut; a bracket with more is bracketed again.
SORTED = 100_000
#: Share of the rows on either side of the cut that the first bracket takes in.
MARGIN = 0.0005


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, n_words, n_features, weight, score, rank`` for each row of ``docs`` with an id.

    ``rank`` counts the drawn documents from 1, highest score first, ties to
    the smaller id; it is null for those not drawn.  ``percent`` of the
    documents with at least ``least_words`` words are drawn, rounded down.
    Words are runs of letters, digits and characters beyond ASCII, with A-Z as
    a-z.  A null or empty text has no words and weight 0, and an empty target
    gives features of rare buckets the higher gains.  Repeated rows have equal
    scores and are drawn one by one, in any order.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    gains = _gains(_counted(texts, buckets), _counted(target.select(F.col(text_col).alias("text")), buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    weighed = texts.where("id is not null").mapInArrow(_weights(shared), "id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(seed)), "scores")
    fit = scored.where(F.col("n_words") >= least_words)
    wanted = percent * fit.count() // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    cut = -nth_smallest(fit.select((-F.col("score")).alias("value")), wanted)
    taken = (F.col("n_words") >= least_words) & (F.col("score") >= cut)
    # Rows that tie with the last one drawn are numbered too, and those beyond it lose their number.
    ranked = numbered(scored.where(taken).orderBy(F.desc("score"), "id"), "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~taken), allowMissingColumns=True)


def word_runs(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and CRC-32 of every run of one to three words joined by a space, slice by slice."""
    plain, start, last = text.translate(PLAIN), 0, []
    while start < len(plain):
        end = plain.find(b" ", start + SLICE)
        end = len(plain) if end < 0 else end
        words, old = last + plain[start:end].split(), len(last)
        spaced = [b" " + word for word in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = list(map(crc32, spaced[2:], two))
        new = one[old:], two[max(old - 1, 0) :], three[max(old - 2, 0) :]
        yield len(words) - old, np.fromiter(chain(*new), np.int64, sum(map(len, new)))
        last, start = words[-2:], end


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text").cast(pa.large_binary()):
        yield text.as_py() or b""


def _counted(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch):
                for _, runs in word_runs(text):
                    np.add.at(total, runs % buckets, 1)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bucket": some, "n": total[some]})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in found.collect():  # at most one row a bucket
        total[row.bucket] = row.n
    return total


def _gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of a bucket's smoothed shares in the target and in the documents."""
    size, all_docs, all_target = len(docs), float(docs.sum()), float(target.sum())
    ratios = (target + 1.0) * (all_docs + size) / ((docs + 1.0) * (all_target + size))
    return np.array([floor(1000 * log(ratio)) for ratio in ratios.tolist()], np.int64)


def _weights(gains):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = gains.value
        for batch in batches:
            rows = np.zeros((len(batch), 3), np.int64)
            for row, text in enumerate(_texts(batch)):
                for words, runs in word_runs(text):
                    rows[row] += words, len(runs), gain[runs % len(gain)].sum()
            yield pa.record_batch([batch.column("id"), *map(pa.array, rows.T.copy())], names=["id", "n_words", "n_features", "weight"])

    return weigh


def _noise(seed: int):
    """A thousand times Gumbel noise, rounded down, from a digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(even)))


def nth_smallest(rows: DataFrame, n: int, margin: float = MARGIN, most: int = SORTED) -> int:
    """The ``n``-th smallest, from 1, of the integers in ``value``."""
    value, wide = F.col("value"), margin
    total = rows.count()
    if not 1 <= n <= total:
        raise ValueError(f"there is no row {n} among {total}")
    while total > most:
        ends = F.array(F.lit(max(n / total - wide, 0.0)), F.lit(min(n / total + wide, 1.0)))
        low, high = rows.agg(F.percentile_approx("value", ends, 10_000)).first()[0]
        below, to_low, below_high, to_high = rows.agg(
            F.count_if(value < low), F.count_if(value <= low), F.count_if(value < high), F.count_if(value <= high)
        ).first()
        if not below < n <= to_high:
            wide *= 4  # the sketch missed the cut
        elif n <= to_low:
            return low
        elif n > below_high:
            return high
        else:
            rows, n, total, wide = rows.where((value > low) & (value < high)), n - to_low, below_high - to_low, margin
    return rows.orderBy("value").offset(n - 1).limit(1).first()[0]
