"""Whitening, fill-in-middle and packing against brute-force versions on small rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import fill_in_middle as fim
from ledgerlake.llm import sequence_packing, whitening

SCHEMA = "doc_id long, text string, n long, output string"
TEXTS = [(1, None), (2, ""), (3, " \t\n"), (4, "añ€😀" * 50), (4, "añ€😀" * 50), (None, "no id"),
         (5, "é"), (6, "word " * 30_000), (7, "holds <S> itself"), (8, "<P><M>"), (9, "a|b | |c"),
         (10, "x" * 5000), (11, "ends with <"), (12, ">begins"), (13, " odd spaces\x1f")]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(3)
    more = [(100 + i, "".join(rng.choices("aé€😀 \n<>PSM", k=rng.randint(1, 40))))
            for i in range(300)]
    return spark.createDataFrame([(i, t, 0, "kept") for i, t in TEXTS + more], SCHEMA)


def rearranged(doc_id, text):
    """The same by slicing Python strings."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    p, m, s = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{s}<P>{p}<M>{m}"
    return len(text), "psm", low, high - low, f"<P>{p}<S>{s}<M>{m}"


def test_middles_move_as_slices_of_strings_do(texts):
    got = fim.fill_in_middle(texts).withColumn("back", fim.restored(F.col("output"), F.col("form")))
    rows = sorted(map(repr, [tuple(r) for r in got.collect()]))
    wanted = [(r.doc_id, *rearranged(r.doc_id, r.text), r.text or "") for r in texts.collect()]
    assert rows == sorted(map(repr, wanted))
    assert {r[2] for r in wanted} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(texts.limit(0)).count() == 0


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    plain = (rng.normal(size=(200, 6)) * [9, 5, 5, 3, 2, 1]) @ rng.normal(size=(6, 6))
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(plain)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]  # copies count once in the fit
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] * 6),
           (2003, [float("inf")] * 6), (2004, []), (2005, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, "kept") for i, v in rows + odd],
                                  "vec_id long, embedding array<double>, component string")
    steps = table.where(whitening.is_whole(F.col("embedding"))).select(
        "vec_id", whitening.to_steps(F.col("embedding")).alias("vector"))
    got = whitening.whiten(steps, 4).toPandas()
    assert len(got) == 250 * 4 and got["identity_error"].max() < 1e-9

    x = {i: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, v in rows}
    distinct = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for k in range(4):
        part = got[got["component"] == k + 1].set_index("vec_id")
        wanted = {i: (v - sums / n) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
                  for i, v in x.items()}
        sign = np.sign(wanted[0] * part["whitened"][0])
        assert all(abs(part["whitened"][i] - sign * w) < 1e-7 for i, w in wanted.items())
        assert abs(part["explained"].iloc[0] - values[-1 - k] / values.sum()) < 1e-12
    assert dict(zip(part.index, part["deviation"])) == {
        i: int(((n * v - sums) ** 2).sum()) for i, v in x.items()}


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    schema = "vec_id long, vector array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], schema)
    assert whitening.whiten(same).count() == 0  # no variance, so no component
    line = spark.createDataFrame([(1, [0, 0]), (2, [2, 2])], schema)
    found = [abs(r.whitened) for r in whitening.whiten(line).collect()]
    assert found == pytest.approx([1.0, 1.0])


def test_cholesky_and_rotations_keep_small_eigenvalues():
    rng = np.random.default_rng(6)
    turn, _ = np.linalg.qr(rng.normal(size=(7, 7)))
    values = np.array([1e6, 1e3, 10, 1, 1, 1e-3, 0])
    columns = whitening.rotate_columns(whitening.cholesky(turn * values @ turn.T))
    found = (columns * columns).sum(axis=0)
    assert np.allclose(found[:6], values[:6], rtol=1e-6) and found[6:].max(initial=0) < 1e-8
    gram = columns.T @ columns
    assert np.abs(gram - np.diag(np.diag(gram))).max() < 1e-6


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_every_token_is_packed_once(texts, vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = sequence_packing.pack_documents(texts, vocabulary, window=256).toPandas()
    wanted = sorted(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
                    for r in texts.where("doc_id != 4 or doc_id is null").collect())
    pieces["ids"] = [np.frombuffer(b, "<u4").tolist() for b in pieces["ids"]]
    assert (pieces["ids"].str.len() == pieces["length"]).all()
    single = pieces[pieces["doc_id"] != 4].sort_values("start")
    found = single.groupby("doc_id", dropna=False)["ids"].sum()
    assert sorted(found) == wanted
    copies = pieces[pieces["doc_id"] == 4]
    assert copies["length"].sum() == 2 * copies["doc_tokens"].iloc[0]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert sequence["offset"].tolist() == [0, *ends[:-1]]
        size = int(ends.iloc[-1])
        assert size <= 256 and size & (size - 1) == 0
    assert sequence_packing.pack_documents(texts.limit(0), vocabulary).count() == 0


def test_windows_hold_documents_of_one_topic():
    rng = np.random.default_rng(7)
    topics = [rng.integers(1000 * t, 1000 * t + 60, 40).astype(np.int32)
              for t in (1, 2, 3, 4) for _ in range(30)]
    order = rng.permutation(len(topics))
    shuffled = [topics[i] for i in order]
    pure = sequences = 0
    for sequence in sequence_packing.pack(shuffled, 256):
        if sum(length for _, _, length in sequence) == 256:
            sequences += 1
            pure += len({order[d] // 30 for d, _, _ in sequence}) == 1
    assert sequences >= 18 and pure >= 0.7 * sequences


def test_seed_takes_the_best_scored_neighbour():
    texts = [np.array(x, np.int32) for x in ([1, 2, 3, 4], [9, 8, 7, 6], [5, 5, 8, 9],
                                             [1, 2, 3, 5], [6, 7, 1, 9], [11, 12, 13, 14])]
    first = next(iter(sequence_packing.pack(texts, 8)))
    assert first == [(0, 0, 4), (3, 0, 4)]
