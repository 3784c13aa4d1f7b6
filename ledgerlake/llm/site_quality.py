"""Document labels from the text and from where it stands, by empirical Bayes.

A classifier on the text gives each document's own evidence.  Sites differ
as well: the mean of the classifier over a host, and over a path of that
host, says how good documents from there are.  Such means are shrunk, a
path's toward its host's and a host's toward the global one, by as much as
the spread between groups is explained by chance, so sparse sites hardly
count.  The odds of the path join the document's own odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import split_words, text_slices
from ledgerlake.session import checkpoint_dir

#: Bounds of what a classifier is fitted on: labelled documents, and words that tell labels apart.
SAMPLE_DOCUMENTS = 10_000
MOST_WORDS = 2000
#: Documents that a word needs, and standard errors between its share in either label.
LEAST_DOCUMENTS, LEAST_ERRORS = 5, 5.0
SHAPES = 5


class TextClassifier(NamedTuple):
    """Logistic model over the presence of some words and the shape of the text."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    centre: np.ndarray
    scale: np.ndarray


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each text, as (text, word) pairs in order of text."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(owner), dtype=bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[fresh], hashes[fresh]


def _shapes(data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray,
            distinct: np.ndarray) -> np.ndarray:
    """Per text: log words, share of distinct words, bytes a word, marks and digits a byte."""
    def a_byte(flags):
        sums = np.concatenate(([0], np.cumsum(flags)))
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)

    words = np.diff(bounds)
    marks = (data > 32) & (data < 128) & ~((data >= 97) & (data <= 122)) & ~(
        (data >= 48) & (data <= 57))
    return np.column_stack([
        np.log1p(words), distinct / np.maximum(words, 1),
        np.log1p(np.diff(offsets) / np.maximum(words, 1)), a_byte(marks),
        a_byte((data >= 48) & (data <= 57))])


def _features(text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a text column with (text, word) pairs and shapes."""
    for first, end, data, offsets in text_slices(text):
        found = split_words(data, offsets)
        owner, hashes = _distinct(found.hashes, found.bounds)
        count = np.bincount(owner, minlength=end - first)
        yield first, end, owner, hashes, _shapes(data, offsets, found.bounds, count)


def labelled_sample(documents: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Texts of about ``SAMPLE_DOCUMENTS`` labelled documents, or of all if there are fewer.

    The rows are drawn from ``labels``, which has a doc_id, before any text is
    read, so the documents are scanned once and never shuffled.
    """
    checkpoint_dir(documents.sparkSession)
    drawn = labels.sample(min(1.0, SAMPLE_DOCUMENTS / max(labels.count(), 1)), seed)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").checkpoint()


def learn(labelled: DataFrame, label: str, seed: int = 0) -> TextClassifier | None:
    """Fit a classifier on rows of text and a 0/1 label.

    At most about ``SAMPLE_DOCUMENTS`` rows are drawn and written once; rows
    without a label are left out.  None if either label is missing.
    """
    checkpoint_dir(labelled.sparkSession)
    rows = labelled.select("text", F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1))
    total = rows.count()
    if not total:
        return None
    rows = rows.sample(min(1.0, SAMPLE_DOCUMENTS / total), seed).checkpoint()
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for first, end, owner, hashes, _ in _features(batch["text"]):
                words, place = np.unique(hashes, return_inverse=True)
                one = np.bincount(place, labels[first:end][owner], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)),
                     pa.array(np.bincount(place, minlength=len(words)).astype(np.int64)),
                     pa.array(one)], names=["word", "documents", "ones"])

    share = F.col("ones") / sizes[1]
    other = (F.col("documents") - F.col("ones")) / sizes[0]
    pooled = F.col("documents") / (sizes[0] + sizes[1])
    errors = F.abs(share - other) / F.sqrt(
        pooled * (1 - pooled) * (1 / sizes[0] + 1 / sizes[1]) + F.lit(1e-12))
    telling = (rows.mapInArrow(tally, "word long, documents long, ones long").groupBy("word")
               .agg(F.sum("documents").alias("documents"), F.sum("ones").alias("ones"))
               .where(F.col("documents") >= LEAST_DOCUMENTS).select("word", errors.alias("errors"))
               .where(F.col("errors") >= LEAST_ERRORS)
               .orderBy(F.desc("errors"), "word").limit(MOST_WORDS).toPandas())
    words = np.sort(telling["word"].to_numpy(np.int64).view(np.uint64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, owner, hashes, shapes in _features(batch["text"]):
                owner, place = _known(words, owner, hashes)
                cut = np.searchsorted(owner, np.arange(1, end - first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.split(place, cut), pa.list_(pa.int32())),
                     pa.array(list(shapes), pa.list_(pa.float64())),
                     batch["label"].slice(first, end - first)],
                    names=["words", "shapes", "label"])

    sample = rows.mapInArrow(encode, "words array<int>, shapes array<double>, label int").toPandas()
    return _fit(words, sample["words"], np.array(sample["shapes"].tolist()),
                sample["label"].to_numpy(float))


def _known(words: np.ndarray, owner: np.ndarray,
           hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of (text, word) pairs, those whose word is listed, with its place."""
    if not len(words):
        return owner[:0], np.zeros(0, dtype=np.int32)
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    good = words[place] == hashes
    return owner[good], place[good].astype(np.int32)


def _fit(words, lists, shapes, labels, steps: int = 400, ridge: float = 1e-3) -> TextClassifier:
    """Logistic regression by gradient steps with Adam's scaling."""
    centre, scale = shapes.mean(axis=0), shapes.std(axis=0) + 1e-6
    shapes = (shapes - centre) / scale
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    place = np.concatenate([*lists, np.zeros(0, np.int32)]).astype(np.int64)
    n = len(words)
    weights = np.zeros(n + SHAPES + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logit = (np.bincount(owner, weights[place], len(labels))
                 + shapes @ weights[n:-1] + weights[-1])
        wrong = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / len(labels)
        slope = np.concatenate([np.bincount(place, wrong[owner], n)[:n], shapes.T @ wrong,
                                [wrong.sum()]])
        slope[:-1] += ridge / len(labels) * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return TextClassifier(words, weights[:-1], float(weights[-1]), centre, scale)


def text_odds(documents: DataFrame, models: dict[str, TextClassifier], *keep: str) -> DataFrame:
    """Log odds of each label by the text alone, as ``<label>_odds`` beside the columns ``keep``."""
    shared = documents.sparkSession.sparkContext.broadcast(models)
    names = [*keep, *[f"{label}_odds" for label in models]]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.zeros((len(shared.value), len(batch)))
            for first, end, owner, hashes, shapes in _features(batch["text"]):
                for row, model in zip(logits, shared.value.values()):
                    texts, place = _known(model.words, owner, hashes)
                    shape = np.clip((shapes - model.centre) / model.scale, -8, 8)
                    row[first:end] = (np.bincount(texts, model.weights[place], end - first)
                                      + shape @ model.weights[len(model.words):] + model.bias)
            yield pa.RecordBatch.from_arrays(
                [*[batch[name] for name in keep],
                 *[pa.array(np.clip(row, -12, 12)) for row in logits]], names=names)

    kinds = [documents.schema[n].dataType.simpleString() for n in keep] + ["double"] * len(models)
    return documents.select(*keep, "text").mapInArrow(
        score, ", ".join(f"`{n}` {kind}" for n, kind in zip(names, kinds)))


def _logit(share: Column) -> Column:
    share = F.greatest(F.least(share, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(share / (1 - share))


def _strength(groups: DataFrame, rate: float) -> float:
    """Documents that the prior is worth, from the spread of group means beyond chance."""
    row = groups.agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"),
        F.sum(F.col("n") * (F.col("p") / F.col("n") - rate) ** 2).alias("spread")).first()
    if not row["k"] or row["k"] < 2:
        return 1e9
    chance = rate * (1 - rate)
    room = row["n"] - row["nn"] / row["n"]
    between = (row["spread"] - (row["k"] - 1) * chance) / room if room > 0 else 0.0
    return max(1.0, chance / between - 1) if between > chance * 1e-9 else 1e9


def site_posteriors(odds: DataFrame) -> DataFrame:
    """Shrunken rate of each path, from rows of host, path and text_odds: host, path, site_odds.

    ``site_odds`` is how far the path's log odds lie above the global ones.
    """
    chance = 1 / (1 + F.exp(-F.col("text_odds")))
    paths = odds.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(chance).alias("p"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("p").alias("p")).first()
    rate = min(max((total["p"] or 0.0) / (total["n"] or 1), 1e-6), 1 - 1e-6)
    of_hosts, of_paths = _strength(hosts, rate), _strength(paths, rate)
    hosts = hosts.select(F.col("host").alias("of"), (
        (F.col("p") + of_hosts * rate) / (F.col("n") + of_hosts)).alias("host_rate"))
    path_rate = (F.col("p") + of_paths * F.col("host_rate")) / (F.col("n") + of_paths)
    return paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).select(
        "host", "path", (_logit(path_rate) - _logit(F.lit(rate))).alias("site_odds"))


def label_documents(documents: DataFrame, models: dict[str, TextClassifier | None]) -> DataFrame:
    """Chance that each document has each label: doc_id and a column for each of ``models``.

    ``documents`` has doc_id, text, host and path.  Null hosts or paths form
    a group of their own; null texts count as empty.  The chances of a label
    without a model are null.
    """
    checkpoint_dir(documents.sparkSession)
    fitted = {label: model for label, model in models.items() if model is not None}
    rows = text_odds(documents, fitted, "doc_id", "host", "path").checkpoint()
    for label in fitted:
        sites = site_posteriors(rows.select("host", "path", F.col(f"{label}_odds")
                                            .alias("text_odds")))
        sites = sites.withColumnsRenamed({"host": "of_host", "path": "of_path"})
        same = (F.col("host").eqNullSafe(F.col("of_host"))
                & F.col("path").eqNullSafe(F.col("of_path")))
        odds = F.col(f"{label}_odds") + F.col("site_odds")
        rows = rows.join(sites, same).withColumn(label, 1 / (1 + F.exp(-odds))).drop(
            "of_host", "of_path", "site_odds")
    chances = [F.col(label) if label in fitted else F.lit(None).cast("double").alias(label)
               for label in models]
    return rows.select("doc_id", *chances)
