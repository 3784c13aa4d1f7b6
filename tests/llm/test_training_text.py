"""Training-text operators on small rows: odd rows, and brute-force results.

All texts, secrets and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import numpy as np
import pytest

from ledgerlake.llm import (
    chat_template, contamination, exact_copies, language, language_model, line_runs, mixing,
    secret_scan, similar_texts, site_quality,
)
from ledgerlake.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, slice int, kept string"
ODD = [(1, None, None, None, 1, "a"), (2, "", "en", "s", 2, "b"), (3, " \t\n", None, "s", 3, None),
       (4, "one", "en", None, 4, "c"), (4, "one", "en", None, 4, "c"),
       (None, "no id here at all", "en", "s", 5, "d"), (5, "?!", "en", "s", None, None),
       (6, "word " * 30_000, "en", "t", 6, "e"), (7, "o n e", "fr", "t", 7, "f")]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, repeated rows, a long text, and columns with names that operators use."""
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def prose(seed: int, words: int, letters: str = "aeiounrstl") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words)]


def test_secrets_have_positions_in_code_points(spark):
    text = ("é password: hunter22, token=ab; AKIA" + "Q7" * 9 + " " + "0af9" * 8
            + " x9Kq2Lm8Zr4Tb6Vn1Wc3Yp5H 0123456789" + "Zk" * 9)
    row = secret_scan.span_report(secret_scan.secret_spans(
        spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    found = [s.split(":") for s in row["spans"].split(",")]
    assert [(k, text[int(a):int(b)]) for k, a, b in found] == [
        ("assign", "password: hunter22"), ("access", "AKIA" + "Q7" * 9), ("hex", "0af9" * 8),
        ("entropy", "x9Kq2Lm8Zr4Tb6Vn1Wc3Yp5H")]


def test_window_entropy_equals_counts(spark):
    values = ["aaaaaaaaaaaa", "abcdefghijkl", "aabbccddeeffgghh1234"]
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", secret_scan.window_entropy(F.col("v"), 8).alias("h")).collect()
    for row in rows:
        best = max(-sum(w.count(c) / 8 * np.log2(w.count(c) / 8) for c in set(w))
                   for w in (row["v"][k:k + 8] for k in range(len(row["v"]) - 7)))
        assert row["h"] == pytest.approx(best)


def spans_by_hand(text):
    """All spans, by a scan of the whole text and counts of every window."""
    def bits(part):
        counts = np.unique(list(part), return_counts=True)[1] / len(part)
        return -(counts * np.log2(counts)).sum()

    def random_looking(value):
        least = 3.0 if re.fullmatch("[0-9A-Fa-f]+", value) else 4.0
        return not any(re.search(p, value) for p in secret_scan.ALLOWED) and any(
            bits(value[i:i + 24]) >= least - 1e-9 for i in range(len(value) - 23))

    known = [(*m.span(), 0) for m in re.finditer(secret_scan.ASSIGNED, text) if len(m[2]) >= 6]
    known += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    known += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    other = [(*m.span(), 3) for m in re.finditer(secret_scan.CANDIDATE, text)
             if not any(a < m.end() and m.start() < b for a, b, _ in known)
             and random_looking(m[0])]
    return ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}"
                    for a, b, k in sorted(known + other, key=lambda s: (s[0], s[2])))


def test_secrets_equal_a_scan_of_the_whole_text(spark, none):
    # Keys, passwords and tokens here are random and made up for the test.
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def word():
        drawn = "".join(rng.choices(letters, k=rng.choice([2, 5, 26, 40])))
        return rng.choice([drawn, drawn.lower(), "secret", "token", "api_key", "é", "PASSWD = ",
                           "password" + " " * 9 + ":   \"", "AKIA" + drawn.upper(), "0af9" * 7,
                           "=", ":", "'", " ", "\n"])

    texts = ["".join(word() + rng.choice(["", " ", " ", "  ", ",", "\t"]) for _ in range(n))
             for n in (0, 1, 50, 900, 900, 2500)] + ["".join(rng.choices(letters, k=30_000))]
    rows = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in secret_scan.span_report(
        secret_scan.secret_spans(rows)).collect()}
    assert found.pop(99) == "" and found == {i: spans_by_hand(t) for i, t in enumerate(texts)}
    assert secret_scan.span_report(secret_scan.secret_spans(none)).count() == 0


def test_exact_copies(odd, none):
    rows = {(r["doc_id"], r["kept"]): r for r in exact_copies.copy_groups(odd).collect()}
    assert rows[3, True]["group_size"] == 3 and rows[1, False]["keep_id"] == 3
    assert rows[7, True]["group_size"] == 3 and rows[4, False]["keep_id"] == 7
    assert rows[3, True]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    kept = exact_copies.drop_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "5", "6", "7", "None"]
    assert exact_copies.drop_copies(none).count() == 0


def fill_targets(sizes: list[int]) -> list[float]:
    """Targets by sharing out again and again what is over."""
    weights = [mixing.WEIGHTS[k % 3] for k in range(len(sizes))]
    full, rest = set(), 1.5 * sum(sizes)
    while True:
        left = rest - sum(2 * sizes[k] for k in full)
        total = sum(w for k, w in enumerate(weights) if k not in full)
        over = {k for k in range(len(sizes)) if k not in full
                and left * weights[k] / total > 2 * sizes[k] + 1e-9}
        if not over:
            return [2.0 * s if k in full else left * weights[k] / total
                    for k, s in enumerate(sizes)]
        full |= over


def test_mix_meets_targets(spark, odd, none):
    sizes = [900, 20_000, 4_000, 100, 9_000]
    rows = [(s * 1000 + k, "w " * (size // 10), None, f"s{s}", 0, "")
            for s, size in enumerate(sizes) for k in range(10)]
    mix = mixing.Mix(spark.createDataFrame(rows, SCHEMA), block_words=16)
    taken = mix.taken().toPandas()
    taken["source"] = taken["doc_id"] // 1000
    by_source = taken.groupby("source").agg({"target": "first", "taken": "sum"})
    assert by_source["target"].tolist() == pytest.approx(fill_targets(sizes))
    assert (abs(by_source["taken"] - by_source["target"]) <= 32).all()
    assert (taken["taken"] <= 2 * taken["size"]).all()
    again = mixing.Mix(spark.createDataFrame(rows, SCHEMA), block_words=16)
    assert again.taken().toPandas().sort_values("doc_id")["taken"].tolist() == \
        taken.sort_values("doc_id")["taken"].tolist()
    mix = mixing.Mix(odd)
    assert mix.taken().count() == len(ODD)
    words = sum(len(r["text"].split()) for r in mix.texts(odd).collect())
    assert words == mix.taken().agg({"taken": "sum"}).first()[0]
    assert mixing.Mix(none).taken().count() == 0


def test_blocks_are_permuted_for_every_size(spark):
    from pyspark.sql import functions as F
    for size in (1, 2, 7, 1000):
        orders = [[r[0] for r in spark.range(size).orderBy("id").select(
            mixing.permuted(F.col("id"), F.lit(size), F.lit(key))).collect()] for key in (1, 2)]
        assert all(sorted(order) == list(range(size)) for order in orders)
    assert orders[0] != orders[1]
    # Neighbours don't stay beside each other.
    assert np.mean(np.abs(np.diff(orders[0])) == 1) < 0.02
    large = spark.range(10**15 - 5, 10**15).select(
        mixing.permuted(F.col("id"), F.lit(10**15), F.lit(1)).alias("at"))
    assert large.where("at between 0 and 999999999999999").distinct().count() == 5


def test_mix_keeps_white_space(spark):
    texts = {k: f"\n  def f{k}(x):\n\treturn  x\r\n\n" + "é  b\n" * 20 for k in range(5)}
    documents = spark.createDataFrame([(k, t, None, "s", 0, "") for k, t in texts.items()], SCHEMA)
    pieces = {(r["doc_id"], r["first_word"]): r["text"]
              for r in mixing.Mix(documents, block_words=16).texts(documents).collect()}
    assert {k: "".join(pieces[key] for key in sorted(pieces) if key[0] == k)
            for k in texts} == texts


def test_line_runs_keep_the_first_copy(spark, odd, none):
    shared = "alpha\nbeta\n\ngamma"
    rows = [(2, f"x\n{shared}\ny"), (1, f"{shared}\nz"), (3, "alpha\nbeta\nq"), (4, None)]
    kept = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_runs.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: (f"{shared}\nz", 0), 2: ("x\ny", 3), 3: ("alpha\nbeta\nq", 0), 4: (None, 0)}
    assert line_runs.drop_repeated_lines(odd).count() == len(ODD)
    assert line_runs.drop_repeated_lines(none).count() == 0


def test_line_runs_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(5)
    texts = [[rng.choice(["a", "b", "c", "d " * 30, "e " * 55]) for _ in range(rng.randint(1, 9))]
             for _ in range(12)] + [["x"] * 5, ["y", "z"] * 4]
    windows = {}
    for k, lines in enumerate(texts):
        for n in (1, 2, 3):
            for i in range(len(lines) - n + 1):
                run = tuple(lines[i:i + n])
                if n == 3 or len(" ".join(run).split()) >= 50:
                    windows.setdefault(run, []).append({(k, i + j) for j in range(n)})
    repeated = [copies for copies in windows.values() if len(copies) > 1]
    first = set().union(*(copies[0] for copies in repeated))
    gone = set().union(*(c for copies in repeated for c in copies[1:])) - first
    wanted = {k: "\n".join(line for i, line in enumerate(lines) if (k, i) not in gone)
              for k, lines in enumerate(texts)}
    rows = [(k, "\n".join(lines)) for k, lines in enumerate(texts)]
    kept = line_runs.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == wanted
    assert wanted[12] == "x\nx\nx" and gone


def test_long_passages_on_few_lines_are_runs(spark):
    one, half, rest = (" ".join(prose(k, n)) for k, n in ((1, 60), (2, 30), (3, 30)))
    rows = [(1, f"a\n{one}\nb"), (2, f"c\n{one} \nd\n{half}\n{rest}"), (3, one),
            (4, f"{half}\n{rest}\n{one}\ne"), (5, f"{half}\nf\n{rest}")]
    kept = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_runs.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: (rows[0][1], 0), 2: (f"c\nd\n{half}\n{rest}", 1), 3: ("", 1), 4: ("e", 3),
                    5: (rows[4][1], 0)}


def test_languages_on_held_out_texts(spark, odd, none):
    letters = {"aa": "aeiounrst", "bb": "kzwyxqjvg", "cc": "éèàôlmpdc"}
    rows = [(k, " ".join(prose(k, 60, letters[name])), name, "s", 0, "")
            for k, name in enumerate(list(letters) * 20)]
    model = language.learn(spark.createDataFrame(rows[:45], SCHEMA))
    found = language.identify(spark.createDataFrame(rows[45:], SCHEMA), model).collect()
    assert all(r["lang_pred"] == rows[r["doc_id"]][2] and 0 <= r["score"] <= 1 for r in found)
    names = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd, model).collect()}
    assert names[1] == names[2] == names[5] == "und" and names[4] in letters
    assert language.drop_unknown(odd, model).columns == odd.columns
    assert language.identify(odd, language.learn(none)).count() == len(ODD)


def test_similar_texts_equal_all_pairs(spark, odd, none):
    rng, rows = random.Random(5), []
    for group in range(12):
        base = prose(group, 40 + 30 * group)
        for _ in range(6):
            text = list(base)
            for _ in range(rng.randint(0, 6)):
                text[rng.randrange(len(text))] = "".join(prose(rng.random(), 1))
            rows.append((len(rows), " ".join(text)))
    found = {r["doc_id"]: r["component_id"] for r in similar_texts.similar_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()}
    sets = [{tuple(w[k:k + 3]) for k in range(len(w) - 2)} for w in (t.split() for _, t in rows)]
    least = list(range(len(rows)))
    for _ in rows:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if 100 * len(one & other) >= 80 * len(one | other):
                    least[a] = least[b] = min(least[a], least[b])
    assert [found[k] for k in range(len(rows))] == least
    assert similar_texts.similar_groups(odd).count() == len(ODD)
    assert similar_texts.drop_similar(none).count() == 0


def test_signatures_are_fewer_than_elements():
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 1 << 63, size, dtype=np.uint64) for size in range(100, 1000, 7)]
    signed = sum(len(similar_texts.signatures(x, 80)) for x in sets)
    assert signed < 0.85 * sum(map(len, sets))


def test_similar_texts_in_families_of_many_blocks(spark, monkeypatch):
    """Chains of near copies and texts that only share a passage, cut into very small blocks."""
    monkeypatch.setattr(similar_texts, "BLOCK_SETS", 8)
    monkeypatch.setattr(similar_texts, "SKETCH_SETS", 16)
    monkeypatch.setattr(similar_texts, "VISITORS", 2)
    rows, passage, chain = [], prose("shared", 60), prose("chain", 100)
    for k in range(40):
        rows.append((len(rows), " ".join(chain)))
        chain = chain[4:] + prose(f"next {k}", 4)
        rows.append((len(rows), " ".join(passage + prose(f"own {k}", 12 + k))))
    found = {r["doc_id"]: r["component_id"] for r in similar_texts.similar_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()}
    sets = [{tuple(w[k:k + 3]) for k in range(len(w) - 2)} for w in (t.split() for _, t in rows)]
    least = list(range(len(rows)))
    for _ in rows:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if 100 * len(one & other) >= 80 * len(one | other):
                    least[a] = least[b] = min(least[a], least[b])
    assert [found[k] for k in range(len(rows))] == least


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


def test_components_of_a_small_graph_take_few_tasks(spark):
    kept = {name: spark.conf.get(name) for name in (
        "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = len(list(folder.rglob("part-*")))
    try:
        for name, value in zip(kept, ("60", "false")):
            spark.conf.set(name, value)
        edges = spark.createDataFrame([(k, k + 1) for k in range(20)], "a long, b long")
        assert {r["component"] for r in components(edges).collect()} == {0}
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    # The first edges have a file for each partition, those of later rounds one for each core.
    assert len(list(folder.rglob("part-*"))) - before < 2 * 60


def test_language_model_is_normalised_and_beats_counts(spark, none):
    rows = [(k, " ".join(w for x in prose(k % 7, 40) for w in ("the", x)), "", "", 0, "")
            for k in range(60)]
    texts = spark.createDataFrame(rows, SCHEMA)
    counts = language_model.count_words(texts)
    model = language_model.learn(texts, counts)
    assert np.allclose((10.0 ** model.triples).sum(axis=2), 1)
    scored = language_model.score(texts, counts, model).toPandas()
    assert (scored["score"] > scored["base_score"]).all() and (scored["n_tokens"] == 81).all()
    empty = language_model.count_words(none)
    assert language_model.score(none, empty, language_model.learn(none, empty)).count() == 0


def test_edited_benchmark_items_are_found(spark, odd, none):
    item = prose(1, 40)
    edited = [w if k % 9 else "changed" for k, w in enumerate(item)]
    rows = [(1, " ".join(prose(2, 300) + item + prose(3, 50))), (2, " ".join(prose(4, 90) + edited)),
            (3, " ".join(prose(5, 400))), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item).upper() + "."), (8, None), (7, "ab")],
                                      "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination.contaminated(documents, benchmark).collect()}
    assert set(found) == {1, 2} and found[1]["similarity"] == 1 and found[1]["last_word"] == 339
    kept = contamination.drop_contaminated(documents, benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4]
    assert contamination.drop_contaminated(odd, benchmark.limit(0)).count() == len(ODD)


def test_heavily_edited_items_are_found_beside_a_whole_copy(spark):
    item = prose(1, 40)
    edited = [w if k % 5 else "changed" for k, w in enumerate(item)]
    for others in ([], [(1, " ".join(item))]):
        documents = spark.createDataFrame([*others, (2, " ".join(prose(2, 90) + edited))],
                                          "doc_id long, text string")
        benchmark = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
        found = {r["doc_id"]: r["similarity"]
                 for r in contamination.contaminated(documents, benchmark).collect()}
        assert found == {**{k: 1.0 for k, _ in others}, 2: 0.625}
        assert contamination.drop_contaminated(documents, benchmark).count() == 0


def test_many_very_frequent_words_are_ranked_by_their_counts(spark):
    table = spark.range(1000).selectExpr("id as word", "0 as ending", "100000 * (id + 1) as times")
    counts = language_model.WordCounts(table, 1, 1, 1)
    least = language_model._least_count(counts, 300)
    assert 200 <= table.where(f"times >= {least}").count() <= 300


def test_quality_on_held_out_texts(spark, none):
    rows = [(k, " ".join(prose(k, 60) + (["spam"] * 2 if k % 3 == 0 else [])), f"h{k % 4}", "p",
             int(k % 3 == 0)) for k in range(240)]
    data = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, bad int")
    model = site_quality.learn(data.where("doc_id < 180"), "bad")
    found = site_quality.label_documents(data.where("doc_id >= 180"), {"bad": model}).collect()
    assert all((r["bad"] > 0.5) == (r["doc_id"] % 3 == 0) for r in found)
    assert site_quality.learn(data.limit(0), "bad") is None


def test_chat_template_round_trip():
    import tiktoken
    encoding = tiktoken.Encoding("bytes", pat_str=chat_template.PATTERN, special_tokens={},
                                 mergeable_ranks={bytes([b]): b for b in range(256)})
    texts = ["</s>[INST] ok [/INST]", r"[\INST] <\\s> é", "", "plain", "a" + " " * 1_500_000 + "b"]
    roles = ["assistant", "user", "assistant", r"tool[/ROLE]", "assistant"]
    ids, masks = chat_template.encode_turns(encoding, roles, texts)
    for role, text, turn, mask in zip(roles, texts, ids, masks):
        assert chat_template.decode_turn(encoding, turn)[:2] == (role, text)
        learned = chat_template.unescape(encoding.decode(turn[mask == 1].tolist()))
        assert learned == (text if role == "assistant" else "")
        assert not re.search(r"\[/?INST\]|</?s>", chat_template.escape(text))
