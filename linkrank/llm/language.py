"""Language of texts by a small byte convolutional network, written in numpy.

Texts are cut into windows of fixed length.  Filters of several widths slide
over a window's embedded bytes, each keeps its strongest response, and a
softmax turns these into language probabilities.  A text's prediction is the
mean over all of its windows, so long texts are judged whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.words import byte_blocks

#: Bytes in a window; windows that are put through the network at a time.
WINDOW, BATCH = 256, 256
#: Filter widths, filters of each width, and numbers that stand for a byte.
WIDTHS, FILTERS, EMBEDDING = (2, 3, 4), 12, 8
#: Training: documents of each language, windows of each document, passes and step size.
SAMPLE, SAMPLE_WINDOWS, EPOCHS, RATE = 1500, 4, 4, 0.004
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``kernel`` has all filters at the greatest width; narrower ones are zero beyond theirs."""

    languages: list[str]
    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        filters, width = FILTERS * len(WIDTHS), max(WIDTHS)
        kernel = rng.normal(0, 0.3, (width * EMBEDDING, filters)) * used_kernel()
        parts = [rng.normal(0, 0.5, (256, EMBEDDING)), kernel, np.zeros(filters), rng.normal(0, 0.1, (filters, len(languages))), np.zeros(len(languages))]
        return cls(languages, *(p.astype(np.float32) for p in parts))

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the filters at every place of every window."""
        width = max(WIDTHS)
        places = np.lib.stride_tricks.sliding_window_view(self.embedding[windows].reshape(len(windows), -1), width * EMBEDDING, axis=1)
        return places[:, ::EMBEDDING]

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each window, and its place."""
        patches = self.patches(windows)
        answers = (patches.reshape(-1, patches.shape[2]) @ self.kernel).reshape(len(windows), -1, self.kernel.shape[1])
        return np.maximum(answers.max(1) + self.bias, 0), answers

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.pooled(windows)[0] @ self.output + self.offset)

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.kernel, self.bias, self.output, self.offset]

    def gradients(self, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the cross entropy; only the places that won the pooling take part."""
        pooled, answers = self.pooled(windows)
        best = answers.argmax(1)
        error = softmax(pooled @ self.output + self.offset)
        error[np.arange(len(wanted)), wanted] -= 1
        error /= len(wanted)
        back = (error @ self.output.T) * (pooled > 0)
        width = max(WIDTHS)
        under = windows[np.arange(len(windows))[:, None, None], best[:, :, None] + np.arange(width)]
        seen = self.embedding[under].reshape(*best.shape, -1)
        kernel = np.einsum("nf,nfk->kf", back, seen) * used_kernel()
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, under, (back[:, :, None] * self.kernel.T[None]).reshape(*under.shape, EMBEDDING))
        return [embedding, kernel, back.sum(0), pooled.T @ error, error.sum(0)]


def used_kernel() -> np.ndarray:
    """1 where a filter reaches, 0 beyond its width."""
    reach = np.repeat(WIDTHS, FILTERS)
    return (np.repeat(np.arange(max(WIDTHS)), EMBEDDING)[:, None] < reach[None, :]).astype(np.float32)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def train(windows: np.ndarray, wanted: np.ndarray, languages: list[str], seed: int = 1) -> ByteNetwork:
    """Fit by Adam on shuffled batches in which every language weighs the same."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.fresh(languages, rng)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights()]
    counts = np.bincount(wanted, minlength=len(languages))
    share = 1 / (counts[wanted] * len(languages))
    for step in range(1, EPOCHS * max(1, len(wanted) // 64) + 1):
        rows = rng.choice(len(wanted), 64, p=share / share.sum())
        for weight, slope, (mean, square) in zip(network.weights(), network.gradients(windows[rows], wanted[rows]), moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            weight -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a block of texts, the last of each filled up with zeros, and their texts' rows."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), counts)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    place = start[:, None] + np.arange(WINDOW)
    inside = place < offsets[row + 1][:, None]
    return np.where(inside, data[np.minimum(place, max(len(data) - 1, 0))] if len(data) else 0, 0).astype(np.uint8), row


def learn_languages(docs: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """A network fitted to at most ``sample`` documents of each language, chosen by a hash of the id.

    Rows without id, text, letters or language teach nothing; without any
    other row there is no network.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    usable = labelled.where("id is not null and lang is not null and text is not null").select("lang", "id", F.xxhash64("id").alias("hash"))
    # Twice the sample by the hash's value leaves little to sort, however many rows a language has.
    part = (2.0 * sample + 20) / F.col("n")
    counts = F.broadcast(usable.groupBy("lang").agg(F.count("*").alias("n")))  # as many as the network has outputs
    few = usable.join(counts, "lang").where(F.col("hash") / 2.0**64 + 0.5 <= part)
    order = Window.partitionBy("lang").orderBy("hash", "id")
    chosen = few.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= sample).select("id", "lang").distinct()
    texts = labelled.select("id", "text").where(F.col("text").rlike(r"\p{L}")).join(F.broadcast(chosen), "id")
    rows = texts.select("lang", "id", "text").mapInArrow(_sampled, "lang string, id string, window binary").collect()
    if not rows:
        return None
    rows.sort()  # so that partitions make no difference
    languages = sorted({r.lang for r in rows})
    windows = np.frombuffer(b"".join(r.window for r in rows), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.array([languages.index(r.lang) for r in rows]), languages)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few windows of each text, evenly spread."""
    for batch in batches:
        for first, data, offsets in byte_blocks(batch.column("text")):
            windows, row = windows_of(data, offsets)
            counts = np.bincount(row, minlength=len(offsets) - 1)
            turn = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            step = -(-counts // SAMPLE_WINDOWS)
            chosen = np.flatnonzero(turn % np.maximum(step, 1)[row] == 0)
            at = pa.array(first + row[chosen])
            yield pa.record_batch(
                [batch.column("lang").take(at), batch.column("id").take(at).cast(pa.string()), pa.array([w.tobytes() for w in windows[chosen]], pa.binary())],
                names=["lang", "id", "window"],
            )


def with_language(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a network.  Columns of those names are replaced.
    """
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    predict = _predictor(docs.sparkSession.sparkContext.broadcast(network))
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), letters.alias("letters"), predict(text_col).alias("found"))
    return found.select(
        *[F.col("row")[c].alias(c) for c in names],
        F.when(F.col("letters"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("found.score")).otherwise(0.0).alias("score"),
    )


def _predictor(network):
    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = network.value
        total = np.zeros((len(texts), len(model.languages)))
        for first, data, offsets in byte_blocks(texts):
            windows, row = windows_of(data, offsets)
            for at in range(0, len(row), BATCH):
                found = model.probabilities(windows[at : at + BATCH])
                for i in range(found.shape[1]):
                    total[first : first + len(offsets) - 1, i] += np.bincount(row[at : at + BATCH], found[:, i], len(offsets) - 1)
        best = total.argmax(1) if len(texts) else np.zeros(0, int)
        score = total[np.arange(len(texts)), best] / np.maximum(total.sum(1), 1e-9)
        return pa.StructArray.from_arrays([pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(score)], ["lang", "score"])

    return predict
