"""Pack tokenized documents into sequences of fixed length by minimum bin slack.

Each sequence gets the fullest combination of the piece lengths still left, found by
subset-sum dynamic programming on bitsets. Pieces of one length are alike, so a combination is
applied as often as its lengths last: the plan depends on the number of pieces per length only,
a table of one row per possible length, and takes no more steps than there are lengths.
Spark counts the lengths, and places every piece by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import json
import os
from collections import Counter
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from fieldfill.llm.text_features import python_rows
from fieldfill.sources.workspace import materialize

SEQUENCE_TOKENS = 1024
END_ID = 2
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_LONG_SPACE = regex.compile(r"\p{White_Space}{50000,}")


def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a byte-level vocabulary of ranked tokens, and its added tokens from the ``.json`` file of the same name."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


class Encoder:
    """Turns texts into the ids of a vocabulary, with its added tokens.

    The fast encoder gives up on very long white space; such stretches go to the vocabulary's own tokenizer.
    """

    def __init__(self, vocabulary: str):
        self._fast = load_encoding(vocabulary)
        self._vocabulary = vocabulary

    @cached_property
    def _own(self) -> Tokenizer:
        return Tokenizer.from_file(os.path.splitext(self._vocabulary)[0] + ".json")

    def ids(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            # The last space belongs to the word behind it, if there is one.
            end = space.end()
            if end < len(text) and not text.startswith(tuple(self._fast.special_tokens_set), end):
                end -= 1
            parts += [self._plain(text[at:space.start()]), self._own.encode(text[space.start():end], add_special_tokens=False).ids]
            at = end
        return np.concatenate([*parts, self._plain(text[at:])]).astype(np.uint32)

    def _plain(self, text: str) -> list[int]:
        return self._fast.encode(text, allowed_special="all")


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """The lengths, largest first, whose sum is the largest not above ``capacity``.

    The longest length left is always part of it, so that long pieces don't pile up. Bit s of a
    reach is set if some choice sums to s; each length adds shifted copies of the reach before it.
    """
    first = max(counts)
    room, reaches = capacity - first, [1]
    steps = []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == first), room // length)
        copies = 1
        while left > 0:  # 1, 2, 4, ... copies together make up any number up to all of them
            copies = min(copies, left)
            steps.append((length, copies))
            reaches.append((reaches[-1] | reaches[-1] << length * copies) & ((1 << room + 1) - 1))
            left -= copies
            copies *= 2
        if reaches[-1] >> room:
            break
    total, chosen = reaches[-1].bit_length() - 1, []
    for (length, copies), before in zip(reversed(steps), reversed(reaches[:-1])):
        if not before >> total & 1:
            total -= length * copies
            chosen += [length] * copies
    return [first, *sorted(chosen, reverse=True)]


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first_rank, pieces, first_sequence, offset) that place all pieces of all lengths.

    The pieces of ``length`` with ranks from ``first_rank`` on go to consecutive sequences from
    ``first_sequence`` on, at ``offset``.
    """
    left, used, rows, sequence = dict(counts), Counter(), [], 0
    while left:
        lengths = fullest(left, capacity)
        needed = Counter(lengths)
        times = min(left[length] // n for length, n in needed.items())
        offset = 0
        for length in lengths:
            rows.append((length, used[length], times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
        for length, n in needed.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return rows


def tokenize(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document: its token ids and ``end_id``, cut where too long.

    Names of added tokens in a text become those tokens. All pieces but the first hold ``capacity`` tokens.
    A null text counts as empty. ``lane`` and ``rank`` number the pieces of each length within a task.
    """
    def cut(batches):
        encoder, lane, ranks = Encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                rows = []
                for doc_id, text in python_rows(*batch.slice(start, 128).columns):
                    ids = np.append(encoder.ids(text or ""), np.uint32(end_id))
                    at = 0
                    for piece in range(-(-len(ids) // capacity)):
                        length = capacity if piece else (len(ids) - 1) % capacity + 1
                        rows.append((doc_id, piece, at, length, ids[at:at + length].astype("<u4").tobytes(),
                                     lane, ranks[length]))
                        ranks[length] += 1
                        at += length
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["doc_id", "piece", "start", "length", "ids", "lane", "rank"])

    id_type = docs.schema["doc_id"].dataType
    types = [to_arrow_type(id_type), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type.simpleString()}, piece int, start long, length long, ids binary, lane long, rank long")


def pack(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Place every document's pieces: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``ids`` are little-endian unsigned 32-bit token ids. Each sequence is filled
    without gaps from 0 and holds at most ``capacity`` tokens. Repeated rows are packed as often as they occur;
    an empty table gives no rows.
    """
    pieces = materialize(tokenize(docs, vocabulary, capacity, end_id), "pieces")
    lanes = pieces.groupBy("length", "lane").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("lane")) - F.col("pieces")
    lanes = materialize(lanes.withColumn("before", before), "lanes")
    counts = {r.length: r.pieces for r in lanes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    placed = docs.sparkSession.createDataFrame(
        plan(counts, capacity), "length long, first_rank long, pieces long, first_sequence long, offset long")
    ranked = pieces.join(lanes.select("length", "lane", "before"), ["length", "lane"]).withColumn(
        "rank", F.col("rank") + F.col("before"))
    after = F.col("rank") - F.col("first_rank")
    # The plan's size is bounded by the capacity, whatever the number of documents.
    return (ranked.join(F.broadcast(placed), "length").where((after >= 0) & (after < F.col("pieces")))
            .select("doc_id", "piece", "start", "length", "ids", (F.col("first_sequence") + after).alias("sequence_id"),
                    "offset"))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (pack(docs, vocabulary or default_vocabulary())
            .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"))


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
