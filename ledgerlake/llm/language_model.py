"""Log probabilities of texts under a log-bilinear model of word classes.

The most frequent words are classes of their own; all others fall into
classes by their last byte, and inside a class a word's probability comes
from its count over all training texts.  A class is predicted from the two
before it by a log-bilinear neural model: the context's vectors, each
through its own matrix, add up to a vector that is multiplied with every
class's output vector.  Noise-contrastive estimation fits it in numpy to
the counts of all class triples, whose number is bounded by the classes and
not by the corpus.  Batched matrix products then normalise all contexts at
once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import split_words, text_slices
from ledgerlake.session import checkpoint_dir

#: Classes: the start of a text, its end, frequent words, and endings of all other words.
START, END = 0, 1
FREQUENT, ENDINGS = 62, 32
CLASSES = 2 + FREQUENT + ENDINGS
#: Words whose counts every task holds; counts of the rest are joined.
SHARED_WORDS = 500_000


class WordCounts(NamedTuple):
    """Counts over the training texts; ``table`` has word, ending and times, without ends."""

    table: DataFrame
    texts: int
    tokens: int
    distinct: int


class LanguageModel(NamedTuple):
    """What every task needs; ``triples[a, b, c]`` is log10 p(c | a, b) of classes."""

    words: np.ndarray
    logs: np.ndarray
    classes: np.ndarray
    within: np.ndarray
    triples: np.ndarray


def count_words(texts: DataFrame) -> WordCounts:
    """Count every word of every training text; each text has one end besides."""
    checkpoint_dir(texts.sparkSession)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                found = split_words(data, offsets)
                words, first, times = np.unique(found.hashes, return_index=True,
                                                return_counts=True)
                endings = data[found.ends[first] - 1] % ENDINGS
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(endings.astype(np.int32)),
                     pa.array(times.astype(np.int64))], names=["word", "ending", "times"])

    table = (texts.select("text").mapInArrow(tally, "word long, ending int, times long")
             .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("times").alias("times"))
             .checkpoint())
    number = texts.count()
    row = table.agg(F.sum("times").alias("tokens"), F.count("*").alias("words")).first()
    return WordCounts(table, number, (row["tokens"] or 0) + number,
                      row["words"] + (number > 0))


def _least_count(counts: WordCounts, most: int) -> int:
    """Smallest count at which at most ``most`` words are that frequent.

    Counts are grouped by size, eight groups to a doubling, so few rows
    arrive here whatever the counts are; small counts have a group each.
    """
    groups = counts.table.groupBy(F.floor(F.log2("times") * 8).alias("size")).agg(
        F.min("times").alias("least"), F.count("*").alias("words")).toPandas()
    groups = groups.sort_values("size", ascending=False)
    fits = groups["least"][groups["words"].cumsum() <= most]
    return int(fits.min()) if len(fits) else 1 << 62


def learn(texts: DataFrame, counts: WordCounts, seed: int = 0) -> LanguageModel:
    """Fit the model on all training texts, given their counts."""
    shared = counts.table.where(F.col("times") >= _least_count(counts, SHARED_WORDS)).toPandas()
    shared["key"] = shared["word"].to_numpy(np.int64).view(np.uint64)
    shared = shared.sort_values("key")
    words, times = shared["key"].to_numpy(np.uint64), shared["times"].to_numpy(np.int64)
    classes = 2 + FREQUENT + shared["ending"].to_numpy(np.int64)
    top = np.lexsort((words, -times))[:FREQUENT]
    classes[top] = 2 + np.arange(len(top))

    sizes = counts.table.groupBy("ending").agg(
        F.sum("times").alias("times"), F.count("*").alias("words")).toPandas()
    within = np.ones(CLASSES)
    within[2 + FREQUENT + sizes["ending"].to_numpy(int)] += (sizes["times"] + sizes["words"])
    np.subtract.at(within, 2 + FREQUENT + shared["ending"].to_numpy(int)[top], times[top] + 1)
    draft = LanguageModel(words, np.log10(times + 1.0), classes.astype(np.int32),
                          np.log10(within), np.zeros((1, 1, 1), np.float32))
    return draft._replace(triples=_fit(_class_triples(texts, draft), seed))


def _classes(model: LanguageModel, data: np.ndarray,
             offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per token (words and ends): text, class, place among the shared words or -1, word hash."""
    found = split_words(data, offsets)
    place = np.full(len(found.hashes), -1)
    kind = 2 + FREQUENT + (data[found.ends - 1] % ENDINGS).astype(np.int64)
    if len(model.words):
        near = np.minimum(np.searchsorted(model.words, found.hashes), len(model.words) - 1)
        same = model.words[near] == found.hashes
        place[same] = near[same]
        kind[same] = model.classes[near[same]]
    stops = found.bounds[1:]
    owner = np.repeat(np.arange(len(stops)), np.diff(found.bounds))
    return (np.insert(owner, stops, np.arange(len(stops))), np.insert(kind, stops, END),
            np.insert(place, stops, -1), np.insert(found.hashes, stops, 0))


def _contexts(owner: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes one and two tokens before each token, START before a text's first."""
    one, two = np.full(len(kind), START), np.full(len(kind), START)
    one[1:] = np.where(owner[1:] == owner[:-1], kind[:-1], START)
    two[2:] = np.where(owner[2:] == owner[:-2], kind[:-2], START)
    return one, two


def _class_triples(texts: DataFrame, model: LanguageModel) -> np.ndarray:
    """How often each class follows each two classes, over all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                owner, kind, _, _ = _classes(shared.value, data, offsets)
                one, two = _contexts(owner, kind)
                total += np.bincount((two * CLASSES + one) * CLASSES + kind, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                                         names=["triple", "times"])

    rows = texts.select("text").mapInArrow(tally, "triple int, times long").groupBy("triple").agg(
        F.sum("times").alias("times")).toPandas()
    total = np.zeros(CLASSES ** 3)
    total[rows["triple"].to_numpy(int)] = rows["times"]
    return total


def _fit(times: np.ndarray, seed: int, width: int = 24, steps: int = 1500, batch: int = 2048,
         noise: int = 8, rate: float = 0.02) -> np.ndarray:
    """Noise-contrastive estimation; returns normalised log10 probabilities by context."""
    random = np.random.default_rng(seed)
    classes = CLASSES
    unigram = times.reshape(-1, classes).sum(axis=0) + 1.0
    unigram /= unigram.sum()
    weights = {"in": random.normal(0, 0.1, (classes, width)),
               "out": random.normal(0, 0.1, (classes, width)),
               "one": np.eye(width), "two": np.eye(width) * 0.5, "bias": np.log(unigram)}
    squares = {name: np.full_like(w, 1e-6) for name, w in weights.items()}
    sums, noise_sums = np.cumsum(times), np.cumsum(unigram)
    offset, each = np.log(noise * unigram), np.eye(classes)
    for step in range(steps if sums[-1] else 0):
        triple = np.searchsorted(sums, random.random(batch) * sums[-1], "right")
        two, one, target = triple // classes ** 2, triple // classes % classes, triple % classes
        drawn = np.searchsorted(noise_sums, random.random((batch, noise)) * noise_sums[-1], "right")
        picked = np.column_stack([target, np.minimum(drawn, classes - 1)])
        v_one, v_two = weights["in"][one], weights["in"][two]
        context = v_one @ weights["one"] + v_two @ weights["two"]
        logit = np.take_along_axis(context @ weights["out"].T + weights["bias"] - offset, picked, 1)
        wrong = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        wrong[:, 0] -= 1
        by_class = np.bincount((np.arange(batch)[:, None] * classes + picked).ravel(),
                               wrong.ravel() / batch, batch * classes).reshape(batch, classes)
        to_context = by_class @ weights["out"]
        slopes = {"out": by_class.T @ context, "bias": by_class.sum(axis=0),
                  "in": (each[one].T @ (to_context @ weights["one"].T)
                         + each[two].T @ (to_context @ weights["two"].T)),
                  "one": v_one.T @ to_context, "two": v_two.T @ to_context}
        pace = rate * (1 - step / steps)
        for name, slope in slopes.items():
            squares[name] = 0.99 * squares[name] + 0.01 * slope ** 2
            weights[name] -= pace * slope / (np.sqrt(squares[name]) + 1e-6)
    context = ((weights["in"] @ weights["two"])[:, None, :]
               + (weights["in"] @ weights["one"])[None, :, :]).reshape(-1, width)
    logits = context @ weights["out"].T + weights["bias"]
    logits[:, START] = -np.inf
    logits -= logits.max(axis=1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
    return (logits / np.log(10)).reshape(classes, classes, classes)


def score(documents: DataFrame, counts: WordCounts, model: LanguageModel) -> DataFrame:
    """Log10 probability of each whole text, its end included.

    doc_id, n_tokens, n_known (tokens seen in training), base_score (by
    smoothed counts alone) and score (by the model); null texts count as
    empty and repeated rows are scored one by one.
    """
    checkpoint_dir(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    ends = np.log10(counts.texts + 1.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                owner, kind, place, hashes = _classes(model, data, offsets)
                one, two = _contexts(owner, kind)
                rows = end - first
                seen, frequent = place >= 0, (kind < 2 + FREQUENT)
                logs = np.zeros(len(kind))
                logs[seen] = model.logs[place[seen]]
                by_model = model.triples[two, one, kind] + np.where(
                    frequent, 0.0, logs - model.within[kind])
                rest = ~seen & (kind != END)
                cut = np.searchsorted(owner[rest], np.arange(1, rows))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, rows),
                     pa.array(np.bincount(owner, minlength=rows).astype(np.int64)),
                     pa.array(np.bincount(owner, seen, rows).astype(np.int64)),
                     pa.array(np.bincount(owner, logs, rows)),
                     pa.array(np.bincount(owner, by_model, rows)),
                     pa.array(np.split(hashes[rest].view(np.int64), cut), pa.list_(pa.int64()))],
                    names=["doc_id", "n_tokens", "n_seen", "logs", "by_model", "rest"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, n_tokens long, n_seen long, logs double, by_model double, "
        "rest array<long>").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = rows.select("row", F.explode("rest").alias("word")).join(counts.table, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more_seen"),
                                   F.sum(F.log10(F.col("times") + 1)).alias("more_logs"))
    space = float(np.log10(counts.tokens + counts.distinct + 1))
    more = F.coalesce("more_logs", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_seen") + F.coalesce("more_seen", F.lit(0)) + int(counts.texts > 0))
        .alias("n_known"),
        (F.col("logs") + more + float(ends) - F.col("n_tokens") * space).alias("base_score"),
        (F.col("by_model") + more).alias("score"))
