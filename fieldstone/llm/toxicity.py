"""Toxicity by logistic regression on hashed words, learnt with FTRL-proximal.

Features of a text are the words it holds, its pairs of neighbouring words and its pairs with one
word between, each hashed to one of 2**20 weights and counted once. FTRL-proximal gives every weight
a learning rate of its own and keeps at zero those that the evidence doesn't carry, so the model is a
short list of weights that travels with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.llm.labelled import fold, labelled_sample, score_texts
from fieldstone.llm.shared import release_memory
from fieldstone.llm.texthash import chunks, mix, word_hashes
from fieldstone.sources.tables import read_table

WEIGHT_BITS = 20
SAMPLE = 12_000
REJECT = 0.3
#: Words are letters and digits, and all characters beyond ASCII; punctuation separates them.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def text_features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per range of rows: its first row, and the row and weight number of every feature, repeats included."""
    for begin, end in chunks(offsets):
        own = offsets[begin:end + 1] - offsets[begin]
        words, at = word_hashes(data[offsets[begin]:offsets[end]], own, NOT_LETTERS)
        row = np.repeat(np.arange(end - begin), np.diff(at))
        rows, features = [row], [words]
        for gap in (1, 2):
            together = row[gap:] == row[:-gap]
            rows.append(row[gap:][together])
            features.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[together])
        yield begin, np.concatenate(rows), (np.concatenate(features) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)


class FtrlModel:
    """Weights other than zero by their numbers, and the bias."""

    def __init__(self, numbers: np.ndarray, weights: np.ndarray, bias: float):
        self.numbers, self.weights, self.bias = numbers, weights, bias

    @classmethod
    def fit(cls, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, passes: int = 3, alpha: float = 1.0,
            beta: float = 1.0, l1: float = 6.0, l2: float = 0.1) -> FtrlModel:
        rows = [np.zeros(0, np.int64)] * len(labels)
        for begin, row, feature in text_features(data, offsets):
            pairs = np.unique(row << WEIGHT_BITS | feature)
            cuts = np.searchsorted(pairs >> WEIGHT_BITS, np.arange(row.max(initial=-1) + 2))
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                rows[begin + k] = pairs[a:b] & ((1 << WEIGHT_BITS) - 1)
        z, n = np.zeros(1 << WEIGHT_BITS), np.zeros(1 << WEIGHT_BITS)
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        bias, bias_n = float(np.log(share / (1 - share))), 1.0

        def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
            return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

        order = np.random.default_rng(1)
        for _ in range(passes):
            for k in order.permutation(len(labels)):
                at = rows[k]
                own = weights(z[at], n[at])
                error = 1 / (1 + np.exp(-np.clip(bias + own.sum(), -35, 35))) - labels[k]
                squared = error * error
                z[at] += error - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * own
                n[at] += squared
                bias_n += squared
                bias -= alpha * error / np.sqrt(bias_n)
        final = weights(z, n)
        numbers = np.flatnonzero(final)
        return cls(numbers, final[numbers], bias if len(labels) else -np.inf)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each text; 0 if there was nothing to learn from."""
        total = np.full(len(offsets) - 1, self.bias)
        known = np.zeros(1 << WEIGHT_BITS, bool)
        known[self.numbers] = True
        for begin, row, feature in text_features(data, offsets):
            hit = known[feature]
            pairs = np.unique(row[hit] << WEIGHT_BITS | feature[hit])
            own = self.weights[np.searchsorted(self.numbers, pairs & ((1 << WEIGHT_BITS) - 1))]
            np.add.at(total, begin + (pairs >> WEIGHT_BITS), own)
        return np.exp(-np.logaddexp(0, -total))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE,
                    carry: Sequence[str] = ()) -> DataFrame:
    """``id, held_out, score, predicted`` for every row of ``docs``; a score is the probability of toxic text.

    Learns from at most ``sample`` rows of ``labels (doc_id, toxic)`` outside the held-out quarter of
    ids. Null and empty texts get the score of no evidence. Without labels every score is 0. Rows are
    scored one by one, so repeated rows and null ids change nothing; other columns are not read, but those named in ``carry`` come along in ``row``.
    """
    usable = fold("doc_id", 4) != 2
    model = FtrlModel.fit(*labelled_sample(docs.withColumnRenamed(id_col, "doc_id"), labels, "toxic", usable, sample, text_col=text_col))
    release_memory()
    scored = score_texts(docs, model.score, id_col, text_col, carry)
    return scored.select("id", (fold("id", 4) == 2).alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"),
                         *scored.columns[2:])


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that are not predicted to be toxic."""
    return toxicity_scores(docs, labels, id_col, text_col, carry=docs.columns).where("predicted = 0").select("row.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of ``documents``, learnt from ``labels``."""
    scored = toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.withColumnRenamed("id", "doc_id")
