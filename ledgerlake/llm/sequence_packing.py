"""Documents packed into training sequences beside documents that read alike.

Every document becomes token ids with an end id behind them.  Whole windows
are cut off long documents as they are; what is left of each document goes
to a shard, next to documents that share its rarest token.  A shard has an
inverted index of its own, and each seed document fills its window with the
unused neighbours that score best by BM25.  The last neighbour is cut to
fit, and its rest seeds the next window.  So windows are full, and only the
last one of a shard is left over; that one is cut to lengths of powers of
two, which trainers batch without padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.session import checkpoint_dir

WINDOW = 2048
#: Tokens of a shard: an index of them fits a task several times over.
SHARD_TOKENS = 2_000_000
#: The two usual constants of BM25: how soon repeats stop counting, and how much length does.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Text encoded at once, and different words of it.
SLICE_BYTES, WORDS_AT_ONCE = 12 << 20, 50_000
#: Share of a shard's documents above which a token says nothing about what a text is about.
COMMON = 0.15
#: Words of letters alone, which are one piece each, and of ASCII and Latin characters; all these
#: have one lower-case form and no accents apart.
LETTERS = "^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u01ba]+$"
LATIN = "^[\x21-\x7e\u00a1-\u012f\u0131-\u024f]+$"

PIECES = ("start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabularies of bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte) if byte in shown else chr(next(others)) for byte in range(256)]


class WordEncoder:
    """Token ids of whole texts by a tokenizer file of byte pairs with word ends.

    Such a tokenizer never joins words across white space, so different words
    of a batch are encoded once.  Latin words go through the same merges in
    tiktoken, which is several times faster: the end of a piece is a space
    there, and ``\\n`` stands between words.  Other words, and those that may
    hold a special token, need the file's own rules and take the slow way.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        [pattern] = [rule["pattern"]["Regex"] for rule in rules["pre_tokenizer"]["pretokenizers"]
                     if rule["type"] == "Split"]
        self.pieces = regex.compile(pattern + r"|\n")
        end = rules["model"]["end_of_word_suffix"]
        letters = {letter: byte for byte, letter in enumerate(_byte_letters())}
        ranks = {}
        for token, rank in rules["model"]["vocab"].items():
            inner = token.removesuffix(end)
            if all(letter in letters for letter in inner):
                ranks[bytes(letters[x] for x in inner) + b" " * (inner != token)] = rank
        self.between = ranks[b"\n "]
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks,
                                        special_tokens={})

    def _merged(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each word of pieces parted by spaces, ``\\n`` after each word."""
        ids = self.merges.encode_to_numpy(text)
        marks = np.flatnonzero(ids == self.between)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self._merged(" \n ".join([*words, ""]).lower())

    def _latin(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = self.pieces.findall("\n".join([*words, ""]).lower())
        return self._merged(" ".join([*pieces, ""]))

    def _others(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in words]
        return (np.array([i for x in ids for i in x], dtype=np.int64),
                np.array([len(x) for x in ids], dtype=np.int64))

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, end to end, and the bounds between words."""
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for first in range(0, len(words), WORDS_AT_ONCE):
            part = words.slice(first, WORDS_AT_ONCE)
            letters = pc.match_substring_regex(part, LETTERS).to_numpy(zero_copy_only=False)
            latin = pc.and_not(pc.match_substring_regex(part, LATIN), pc.match_substring(
                part, "<|")).to_numpy(zero_copy_only=False)
            kinds = [(letters, self._letters), (latin & ~letters, self._latin),
                     (~latin, self._others)]
            size, found = np.zeros(len(part), dtype=np.int64), []
            for which, encode in kinds:
                result, size[which] = encode(part.filter(pa.array(which)).to_pylist())
                found.append(result)
            together = np.zeros(size.sum(), dtype=np.int32)
            for (which, _), result in zip(kinds, found):
                together[np.repeat(which, size)] = result
            ids.append(together)
            sizes.append(size)
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and the bounds between texts; null counts as empty."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten()
        filled = pc.not_equal(words, "")
        counts = np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)
        ends = np.concatenate(([0], counts))[split.offsets.to_numpy()]
        coded = words.filter(filled).dictionary_encode()
        ids, bounds = self._words(coded.dictionary)
        # A list array copies runs of ids faster than an index of each id does.
        found = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(ids)).take(coded.indices)
        return found.values.to_numpy(), found.offsets.to_numpy()[ends]


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of each document, the end id included: doc_id, ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
            for first, last in zip(cuts, cuts[1:]):
                if first == last:
                    continue
                ids, bounds = encoder.encode(batch["text"].slice(first, last - first))
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                    names=["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


class ShardIndex:
    """Inverted BM25 index over the documents of one shard."""

    def __init__(self, texts: list[np.ndarray]):
        owner = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        keys, times = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + owner,
                                return_counts=True)
        self.token, self.document = keys // len(texts), keys % len(texts)
        sizes = np.array([len(x) for x in texts])
        length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes / sizes.mean()
        self.known, self.first, spread = np.unique(self.token, return_index=True,
                                                   return_counts=True)
        self.last = self.first + spread
        rarity = np.maximum(np.log((len(texts) - spread + 0.5) / (spread + 0.5)), 0)
        self.useful = (rarity > 0) & (spread <= max(COMMON * len(texts), 10))
        self.weight = np.repeat(rarity, spread) * times * (SATURATION + 1) / (
            times + SATURATION * length[self.document])
        self.size = len(texts)

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """How well each document answers to these tokens."""
        place = np.searchsorted(self.known, np.unique(ids))
        place = place[self.useful[place]]
        if not len(place):
            return np.zeros(self.size)
        rows = np.concatenate([np.arange(a, b) for a, b in zip(self.first[place].tolist(),
                                                               self.last[place].tolist())])
        return np.bincount(self.document[rows], self.weight[rows], self.size)


def pack(texts: list[np.ndarray], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences over a shard's documents as lists of (document, first token, length)."""
    index = ShardIndex(texts)
    unused = np.ones(len(texts), dtype=bool)
    rest: tuple[int, int] | None = None
    following = 0
    while True:
        if rest is None:
            while following < len(texts) and not unused[following]:
                following += 1
            if following == len(texts):
                return
            rest = following, 0
            unused[following] = False
        seed, first = rest
        pieces = [(seed, first, len(texts[seed]) - first)]
        room, rest = window - pieces[0][2], None
        if room:
            free = np.flatnonzero(unused)
            scores = index.scores(texts[seed][first:])[free]
            for k in np.argsort(-scores, kind="stable"):
                document = int(free[k])
                taken = min(room, len(texts[document]))
                pieces.append((document, 0, taken))
                unused[document] = False
                room -= taken
                if taken < len(texts[document]):
                    rest = document, taken
                if not room:
                    break
        if not room:
            yield pieces
        else:
            yield from powers_of_two(pieces)


def powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut one short sequence into sequences whose lengths are powers of two, longest first."""
    left = sum(length for _, _, length in pieces)
    pieces = pieces[::-1]
    while left:
        size = room = 1 << (left.bit_length() - 1)
        sequence = []
        while room:
            document, first, length = pieces.pop()
            taken = min(room, length)
            sequence.append((document, first, taken))
            if taken < length:
                pieces.append((document, first + taken, length - taken))
            room -= taken
        left -= size
        yield sequence


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1,
                   window: int = WINDOW) -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` tokens.

    Gives doc_id, start (tokens of the document before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence) and ids, the
    tokens as little-endian 32-bit numbers.  Every token of every row is in
    exactly one piece, the end id of empty and null texts too, and repeated
    rows are packed each.  Sequences are ``window`` long or a power of two.
    ``tokenizer`` is a file that all executors can read.  Sequence numbers
    are unique within a run and may differ between runs.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    # Column pruning matters below, so the tokens are a table and not a checkpoint.
    path = f"{checkpoint_dir(spark)}/tokens-{uuid4().hex}"
    encode_documents(documents, tokenizer, end_id).write.parquet(path)
    tokens = spark.read.parquet(path)
    size = F.size("ids")
    left = size % window
    total = tokens.agg(F.sum(left.cast("long"))).first()[0] or 0
    schema = f"doc_id {kind}, {PIECES}"

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Pieces(kind="whole")
        for batch in batches:
            for name, ids in zip(batch["doc_id"], batch["ids"]):
                ids = ids.values.to_numpy()
                for start in range(0, len(ids) - window + 1, window):
                    writer.add([(name, start, ids[start:start + window], len(ids))])
                    if writer.full():
                        yield writer.take(batch["doc_id"].type)
            yield writer.take(batch["doc_id"].type)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts, starts = [], [], []
        for batch in batches:
            names.extend(batch["doc_id"])
            starts.extend(batch["start"].to_pylist())
            texts.extend(ids.values.to_numpy() for ids in batch["ids"])
            doc_id = batch["doc_id"].type
        if not texts:
            return
        writer = _Pieces(kind="shared")
        for sequence in pack(texts, window):
            writer.add([(names[d], starts[d] + first, texts[d][first:first + length],
                         starts[d] + len(texts[d])) for d, first, length in sequence])
            if writer.full():
                yield writer.take(doc_id)
        yield writer.take(doc_id)

    # Vocabularies list tokens by falling frequency: the highest id is about the rarest token.
    rests = tokens.where(left > 0).select(
        "doc_id", (size - left).cast("long").alias("start"),
        F.slice("ids", size - left + 1, left).alias("ids")).withColumn("rarest", F.array_max("ids"))
    shards = rests.repartitionByRange(
        max(1, -(-total // SHARD_TOKENS)), "rarest", F.xxhash64("doc_id", "start")
    ).sortWithinPartitions("rarest", "doc_id", "ids")
    whole = tokens.where(size >= window).mapInArrow(windows, schema)
    return whole.unionAll(shards.select("doc_id", "start", "ids").mapInArrow(shard, schema))


class _Pieces:
    """Gathers the sequences of one task to record batches; numbers them uniquely."""

    def __init__(self, kind: str):
        task = TaskContext.get()
        self.next = ((task.partitionId() if task else 0) << 33) + (kind == "whole")
        self.rows: list[tuple] = []

    def add(self, sequence: list[tuple]) -> None:
        offset = 0
        for name, start, ids, doc_tokens in sequence:
            self.rows.append((name, start, len(ids), doc_tokens, self.next, offset,
                              ids.astype("<u4").tobytes()))
            offset += len(ids)
        self.next += 2

    def full(self) -> bool:
        return len(self.rows) >= 2000

    def take(self, doc_id: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        kinds = [doc_id, *[pa.int64()] * 5, pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        values = [[v.as_py() for v in columns[0]], *columns[1:]]
        return pa.RecordBatch.from_arrays(
            [pa.array(v, kind) for v, kind in zip(values, kinds)], names=names)
