"""Conversations as token sequences with a loss mask.

Each text is encoded on its own as ordinary text, and reserved ids are put
between them, so no text can produce a control token.  Control strings that
occur inside a text are escaped first, so the written form of a sequence
can be read back as well.  The loss mask is a prefix sum over +1 where an
assistant's text begins and -1 where it ends.

Sequences are kept by turn: a conversation of any length is never gathered
in memory, and ``start`` gives each turn's place in its conversation.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Split pattern that belongs to the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Control strings, in the order of their reserved ids after the vocabulary's own.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[/ROLE]")
#: What opens and closes a turn; any other role is written out between its own marks.
TURNS = {"assistant": (0, 1), "user": (2, 3), "system": (4, 5)}
ROLE_OPEN, ROLE_CLOSE = 6, 7

_LONG_SPACE = re.compile(r"(\s{10000})")
_NAMES = r"/?(?:s>|INST\]|SYS\]|ROLE\])"
_CONTROL = re.compile(rf"([<\[])(\\*)({_NAMES})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_NAMES})")


def escape(text: str) -> str:
    """Put a backslash into each control string, and one more into each escaped one."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """Byte-level encoding from a file of ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text; very long white space is encoded in stretches.

    The split pattern goes back over white space character by character, and
    fails where it is too long.
    """
    return [i for part in _LONG_SPACE.split(text) if part for i in encoding.encode_ordinary(part)]


def encode_turns(encoding: tiktoken.Encoding, roles: list[str],
                 texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Token ids and loss mask of each turn."""
    first = encoding.n_vocab
    parts: list[list[int]] = []
    changes: dict[int, int] = {}
    ends, at = [], 0
    for role, text in zip(roles, texts):
        body = encode_text(encoding, escape(text))
        if role in TURNS:
            opening, closing = TURNS[role]
            turn = [[first + opening], body, [first + closing]]
        else:
            name = encode_text(encoding, escape(role))
            turn = [[first + ROLE_OPEN], name, [first + ROLE_CLOSE], body, [first + ROLE_CLOSE]]
        if role == "assistant" and body:
            changes[at + 1] = changes.get(at + 1, 0) + 1
            changes[at + 1 + len(body)] = changes.get(at + 1 + len(body), 0) - 1
        parts += turn
        at += sum(map(len, turn))
        ends.append(at)
    ids = np.fromiter((i for part in parts for i in part), np.int32, at)
    steps = np.zeros(at + 1, dtype=np.int8)
    steps[list(changes)] = list(changes.values())
    mask = np.cumsum(steps[:-1], dtype=np.int8)
    return np.split(ids, ends[:-1]), np.split(mask, ends[:-1])


def decode_turn(encoding: tiktoken.Encoding, ids: np.ndarray) -> tuple[str, str, str]:
    """Role, text and written form of a turn, from its ids alone."""
    first = encoding.n_vocab
    marks = np.flatnonzero(ids >= first)
    pieces = [encoding.decode(ids[a + 1:b].tolist()) for a, b in zip(marks, marks[1:])]
    written = CONTROLS[ids[0] - first] + "".join(
        piece + CONTROLS[ids[mark] - first] for piece, mark in zip(pieces, marks[1:]))
    role = next((name for name, (opening, _) in TURNS.items() if opening == ids[0] - first), None)
    return unescape(pieces[0]) if role is None else role, unescape(pieces[-1]), written


def format_conversations(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of every turn: conv_id, place, start, ids, loss_mask.

    Turns stand in order of turn, then role and tokens; ``place`` counts them
    from 1 and ``start`` is the place of a turn's first token in its
    conversation.  Null roles and texts count as empty.  ``vocabulary`` is a
    file of ranks on the machine that starts the job; tasks get a copy.
    """
    conversations.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids, mask = encode_turns(encoding, part["role"].to_pylist(),
                                         part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["conv_id"], part["turn"], part["role"],
                     pa.array(ids, pa.list_(pa.int32())), pa.array(mask, pa.list_(pa.int8()))],
                    names=["conv_id", "turn", "role", "ids", "loss_mask"])

    kinds = {n: conversations.schema[n].dataType.simpleString() for n in ("conv_id", "turn")}
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.mapInArrow(
        encode, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, "
        "ids array<int>, loss_mask array<tinyint>")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "ids")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return turns.select(
        "conv_id", F.row_number().over(in_order).alias("place"),
        F.coalesce(F.sum(F.size("ids").cast("long")).over(earlier), F.lit(0)).alias("start"),
        "ids", "loss_mask")


def read_back(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of each conversation, from its tokens and loss mask alone.

    turns_sha256 covers role, line feed, text, line feed of each turn;
    loss_sha256 covers the text under the mask; formatted_chars counts the
    written form.  A conversation's turns pass by in order, one at a time.
    """
    formatted.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
               "formatted_chars", "n_tokens"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(SparkFiles.get(name))
        current, done = None, []

        def close():
            conv_id, turns, loss, counts = current
            return (conv_id, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2],
                    counts[3])

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                for conv_id, place, ids, mask in zip(
                        part["conv_id"].to_pylist(), part["place"].to_pylist(),
                        part["ids"], part["loss_mask"]):
                    if place == 1:
                        if current:
                            done.append(close())
                        current = (conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0, 0])
                    ids = ids.values.to_numpy()
                    role, text, written = decode_turn(encoding, ids)
                    learned = ids[mask.values.to_numpy() == 1]
                    learned = unescape(encoding.decode(learned.tolist()))
                    current[1].update(f"{role}\n{text}\n".encode())
                    current[2].update(learned.encode())
                    for k, n in enumerate((1, len(learned), len(written), len(ids))):
                        current[3][k] += n
                if done:
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(columns, row)) for row in done], schema)
                    done = []
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(columns, close()))], schema)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.int64() if kind == "bigint" else pa.string())] + [
        (c, pa.string() if c.endswith("sha256") else pa.int64()) for c in columns[1:]])
    fields = [f"{c} {'string' if c.endswith('sha256') else 'long'}" for c in columns[1:]]
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        digest, ", ".join([f"conv_id {kind}", *fields]))
