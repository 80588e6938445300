"""Convolutional text classifier for toxicity, trained in numpy on labelled documents.

Every word is two hashed embeddings, of the word and of its first letters, side by side. Filters over
one, two and three neighbouring words give each document their largest values, and a linear layer turns
these into a score. The threshold is set for each language apart, and built into the score: 0.5 is the
threshold everywhere. The language is guessed from the text by its commonest words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.tables import read_table
from slotcast.llm.words import ALPHANUMERIC, column_words, mix, polynomial

WORD_CELLS, STEM_CELLS = 1 << 16, 1 << 15
STEM_BYTES = 5
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Frequent words that tell the languages apart.
LANGUAGES = {
    "en": "the of and to in is that it was for on are with as at be this have from by",
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "le la les et des est une du que dans qui sur pas au avec pour ce sont ou elle",
    "es": "el los las que se del por con una su para es al lo como más pero sus y mi",
}


def _inputs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First text, bounds of the texts' words, (word cell, stem cell) per word, and the texts' languages."""
    common = [next(column_words(pa.array([words]), ALPHANUMERIC, lower=True)).hashes for words in LANGUAGES.values()]
    for words in column_words(column, ALPHANUMERIC, lower=True):
        sums, inverse = polynomial(words.data, lower=True)
        ends = np.minimum(words.starts + STEM_BYTES, words.ends)
        stems = mix((sums[ends] - sums[words.starts]) * inverse[words.starts])
        cells = np.stack([words.hashes % np.uint64(WORD_CELLS), stems % np.uint64(STEM_CELLS)], 1).astype(np.int64)
        hits = [np.concatenate([[0], np.cumsum(np.isin(words.hashes, c))])[words.bounds] for c in common]
        yield words.first, words.bounds, cells, np.argmax([np.diff(h) for h in hits], axis=0)


class TextFilters:
    """The network's weights, its forward pass over many texts, and one step of training."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.words = rng.normal(0, 0.1, (WORD_CELLS, SIZE)).astype(np.float32)
        self.stems = rng.normal(0, 0.1, (STEM_CELLS, SIZE)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w, 2 * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = 0.0
        self.thresholds = np.zeros(len(LANGUAGES))

    def _activations(self, cells: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.concatenate([self.words[cells[:, 0]], self.stems[cells[:, 1]]], axis=1)
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(cells))
        out = []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            total = inputs @ weights[0]
            for i in range(1, width):
                total[:-i] += (inputs[i:] @ weights[i]) * (left[:-i] > i)[:, None]
            out.append(total)
        return inputs, np.concatenate(out, axis=1)

    def logits(self, cells: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One value per text; a text without words has only the bias."""
        sizes = np.diff(bounds)
        pooled = np.zeros((len(sizes), len(self.output)), np.float32)
        if len(cells):
            pooled[sizes > 0] = np.maximum.reduceat(self._activations(cells, bounds)[1], bounds[:-1][sizes > 0])
        return np.maximum(pooled, 0) @ self.output + self.bias

    def learn(self, cells: np.ndarray, label: int, rate: float) -> None:
        inputs, active = self._activations(cells, np.array([0, len(cells)]))
        places = active.argmax(axis=0)
        pooled = np.maximum(active[places, np.arange(active.shape[1])], 0)
        error = 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -30, 30))) - label
        back = error * self.output * (pooled > 0)
        self.output -= rate * error * pooled
        self.bias -= rate * error
        for k in np.flatnonzero(back):
            group, column = divmod(int(k), FILTERS)
            for i in range(min(WIDTHS[group], len(cells) - int(places[k]))):
                at = places[k] + i
                weights = self.filters[group][i, :, column]
                step = rate * back[k] * weights
                weights -= rate * back[k] * inputs[at]
                self.words[cells[at, 0]] -= step[:SIZE]
                self.stems[cells[at, 1]] -= step[SIZE:]


def train_filters(texts: pa.Array, labels: np.ndarray, epochs: int = 8, rate: float = 0.1, seed: int = 0) -> TextFilters:
    """Trains on four fifths of the texts; the rest sets the threshold of each language."""
    model, samples = TextFilters(seed), []
    for first, bounds, cells, languages in _inputs(texts):
        samples += [(cells[bounds[i]:bounds[i + 1]], int(labels[first + i]), languages[i])
                    for i in range(len(bounds) - 1) if bounds[i + 1] > bounds[i]]
    rng = np.random.default_rng(seed)
    rng.shuffle(samples)
    held, learned = samples[:len(samples) // 5], samples[len(samples) // 5:]
    for epoch in range(epochs):
        for k in rng.permutation(len(learned)):
            model.learn(learned[k][0], learned[k][1], rate / (1 + epoch / 2))
    logits = np.array([model.logits(cells, np.array([0, len(cells)]))[0] for cells, _, _ in held])
    truth, spoken = np.array([s[1] for s in held]), np.array([s[2] for s in held])
    for language in range(len(LANGUAGES)):
        own = spoken == language
        bad, fine = np.sort(logits[own & (truth == 1)]), np.sort(logits[own & (truth == 0)])
        if len(bad) < 5 or len(fine) < 5:
            continue
        cuts = np.unique(np.concatenate([bad, fine]))
        cuts = (cuts[1:] + cuts[:-1]) / 2
        errors = np.searchsorted(bad, cuts) / len(bad) + 1 - np.searchsorted(fine, cuts) / len(fine)
        best = cuts[errors <= errors.min() + 1e-9]
        model.thresholds[language] = best[np.argmin(np.abs(best - best.mean()))]
    return model


def _scores(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch))
            for first, bounds, cells, languages in _inputs(batch.column(1)):
                logits = model.value.logits(cells, bounds) - model.value.thresholds[languages]
                scores[first:first + len(logits)] = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["row", "score"])
    return run


def score_toxicity(docs: DataFrame, labelled: DataFrame, max_rows: int = 4000, seed: int = 0,
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns `keep` of every document with a `score` from 0 to 1 and `predicted` (1 from 0.5 on).

    `labelled` has doc_id and `toxic` (0 or 1); at most about `max_rows` of its documents, half of them
    toxic where there are enough, train the classifier. Only the text is scored. Null and empty texts
    get the score of a text without any sign. Without labels of both kinds every score is 0. Repeated
    rows get equal scores. Input columns named like a result column are replaced.
    """
    spark = docs.sparkSession
    known = labelled.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    chosen = known.filter("toxic = 1").orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(max_rows // 2).unionByName(
        known.filter("toxic = 0").orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(max_rows // 2))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toArrow()
    labels = sample.column("toxic").to_numpy()
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    if len(np.unique(labels)) < 2:
        scored = rows.select("row", F.lit(0.0).alias("score"))
    else:
        model = spark.sparkContext.broadcast(train_filters(sample.column("text").combine_chunks(), labels, seed=seed))
        scored = rows.mapInArrow(_scores(model), f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return scored.select(*[F.col("row")[c].alias(c) for c in keep if c not in ("score", "predicted")], "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(doc_id: Column) -> Column:
    """One document in five, whose label no model learns."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def run_toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    labels = read_table(spark, source, "labels").filter(~held_out(F.col("doc_id")))
    return score_toxicity(read_table(spark, source, "documents"), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
