"""Text quality by a byte-level convolutional network in numpy.

Filters of 8 bytes slide over the whole text in steps of 2. Their strongest response is taken in each
of the overlapping chunks that cover the text; the mean and the maximum over all chunks are weighed
into one probability. A filter is a table of one weight per place and byte value, so a response is
eight look-ups and sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.llm.labelled import fold, labelled_sample, score_texts
from fieldstone.llm.texthash import chunks
from fieldstone.sources.tables import read_table

WIDTH, STRIDE, HALF = 8, 2, 128
FILTERS = 12
SAMPLE = 4_000
ACCEPT = 0.3


class ByteNetwork:
    """Filter tables ``[place, byte, filter]``, output weights for means and maxima, and the bias."""

    def __init__(self, tables: np.ndarray, out: np.ndarray, bias: float):
        self.tables, self.out, self.bias = tables.astype(np.float32), out.astype(np.float32), np.float32(bias)

    def _halves(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The bytes that each place of the filter sees, the responses of each half chunk, and each text's first half chunk.

        Every text gets zero bytes behind it up to a whole half chunk; filters that reach beyond see zero bytes too.
        """
        counts = np.maximum(1, -(-np.diff(offsets) // (HALF * STRIDE)))
        first = np.concatenate(([0], np.cumsum(counts)))
        padded = np.zeros(first[-1] * HALF * STRIDE + WIDTH, np.uint8)
        shift = np.repeat(first[:-1] * HALF * STRIDE - offsets[:-1], np.diff(offsets))
        padded[np.arange(len(data)) + shift] = data
        places = [padded[k:k + first[-1] * HALF * STRIDE:STRIDE].copy() for k in range(WIDTH)]
        for k in range(STRIDE, WIDTH):
            for back in range(1, k // STRIDE + 1):
                places[k][first[1:] * HALF - back] = 0
        response = np.take(self.tables[0], places[0], axis=0)
        for k in range(1, WIDTH):
            response += np.take(self.tables[k], places[k], axis=0)
        return places, response.reshape(first[-1], HALF, -1), first

    def _pooled(self, halves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each chunk's strongest responses (two neighbouring half chunks of one text), and the texts' features."""
        last = np.zeros(len(halves), bool)
        last[first[1:] - 1] = True
        chunk = np.where(last[:, None], halves, np.maximum(halves, np.roll(halves, -1, 0)))
        active = np.tanh(np.maximum(chunk, 0))
        mean = np.add.reduceat(active, first[:-1]) / np.diff(first)[:, None]
        return active, np.concatenate((mean, np.maximum.reduceat(active, first[:-1])), axis=1)

    @classmethod
    def fit(cls, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, passes: int = 12, rate: float = 0.02, decay: float = 1e-4) -> ByteNetwork:
        """Adam on the logistic loss, in batches of 32 texts."""
        random = np.random.default_rng(7)
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        net = cls(random.normal(0, 0.15, (WIDTH, 256, FILTERS)), random.normal(0, 0.3, 2 * FILTERS), np.log(share / (1 - share)))
        if not len(labels):
            net.bias = np.float32(-np.inf)
            return net
        state = [np.zeros((2, *np.shape(p)), np.float32) for p in (net.tables, net.out, net.bias)]
        step = 0
        for _ in range(passes):
            for batch in np.array_split(random.permutation(len(labels)), -(-len(labels) // 32)):
                step += 1
                part = np.concatenate([data[offsets[k]:offsets[k + 1]] for k in batch])
                own = np.concatenate(([0], np.cumsum(offsets[batch + 1] - offsets[batch])))
                places, response, first = net._halves(part, own)
                where = response.argmax(1)
                halves = np.take_along_axis(response, where[:, None], 1)[:, 0]
                active, features = net._pooled(halves, first)
                error = (1 / (1 + np.exp(-np.clip(features @ net.out + net.bias, -35, 35))) - labels[batch]) / len(batch)
                text = np.repeat(np.arange(len(batch)), np.diff(first))
                slope = error[:, None] * net.out
                top = active == features[text, FILTERS:]
                flow = (slope[text, :FILTERS] / np.diff(first)[text, None] + slope[text, FILTERS:] * top / np.maximum(np.add.reduceat(top, first[:-1], dtype=int)[text], 1)) * (1 - active**2) * (active > 0)
                # A chunk's response came from one of its two halves.
                last = np.zeros(len(halves), bool)
                last[first[1:] - 1] = True
                source = np.arange(len(halves))[:, None] + (~last[:, None] & (np.roll(halves, -1, 0) > halves))
                column = np.broadcast_to(np.arange(FILTERS), source.shape)
                at = source * HALF + where[source, column]
                tables = decay * net.tables
                for k in range(WIDTH):
                    np.add.at(tables[k], (places[k][at], column), flow)
                for p, (value, grad) in enumerate(((net.tables, tables), (net.out, features.T @ error + decay * net.out), (net.bias, error.sum()))):
                    state[p][0] = 0.9 * state[p][0] + 0.1 * grad
                    state[p][1] = 0.99 * state[p][1] + 0.01 * np.square(grad)
                    change = rate * (state[p][0] / (1 - 0.9**step)) / (np.sqrt(state[p][1] / (1 - 0.99**step)) + 1e-8)
                    if p < 2:
                        value -= change
                    else:
                        net.bias = np.float32(value - change)
        return net

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each text; 0 if there was nothing to learn from."""
        out = np.zeros(len(offsets) - 1)
        for begin, end in chunks(offsets, 1 << 18):
            own = offsets[begin:end + 1]
            _, response, first = self._halves(data[own[0]:own[-1]], own - own[0])
            features = self._pooled(response.max(1), first)[1]
            out[begin:end] = np.exp(-np.logaddexp(0, -(features @ self.out + self.bias).astype(float)))
        return out


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``id, held_out, score, predicted`` for every row of ``docs``; a score is the probability of good text.

    Learns from at most ``sample`` rows of ``labels (doc_id, quality)`` outside the held-out fifth of
    ids. Null texts are empty and scored as such. Without labels every score is 0. Rows are scored one
    by one, so repeated rows and null ids change nothing; other columns are not read.
    """
    usable = fold("doc_id", 5) != 0
    model = ByteNetwork.fit(*labelled_sample(docs.withColumnRenamed(id_col, "doc_id"), labels, "quality", usable, sample, text_col=text_col))
    scored = score_texts(docs, model.score, id_col, text_col)
    return scored.select("id", (fold("id", 5) == 0).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of ``documents``, learnt from ``labels``."""
    scored = quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.withColumnRenamed("id", "doc_id")
