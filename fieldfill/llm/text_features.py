"""Small helpers shared by the text operators: words, hashed features, bounded samples.

The functions on texts run inside Arrow batches on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Code points handled at a time, so that a very long text needs no array of its own length.
BLOCK = 1 << 20
# Bytes beyond which a run of letters may be more than one word.
LONG_WORD = 24
# Bytes of the overlapping parts of such runs: two and four Chinese, Japanese or Thai characters.
PARTS = (6, 12)

# Lower-cases A-Z and turns every other ASCII character but 0-9 and a-z into a space.
_WORD_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Lower-cases A-Z and turns control characters into spaces.
_TOKEN_TABLE = bytes(b + 32 if 65 <= b <= 90 else max(b, 32) for b in range(256))

# Bytes that begin a character of three bytes or more, without the punctuation and symbols from U+2000 to U+2FFF.
_UNSPACED = np.array([b >= 0xE0 and b != 0xE2 for b in range(256)])


def python_rows(*columns: pa.Array, rows: int = 128) -> Iterator:
    """Values of an Arrow column, or tuples of several, turned into Python objects a few rows at a time.

    A batch of long texts thus never lies in memory twice.
    """
    for start in range(0, len(columns[0]), rows):
        parts = [c.slice(start, rows).to_pylist() for c in columns]
        yield from parts[0] if len(parts) == 1 else zip(*parts)


def plain_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_WORD_TABLE).split() if text else []


def word_hashes(text: str | None, prefixes: range = range(0), marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of a text's plain words in order, and of parts of the words.

    Parts are the beginnings of words at the lengths ``prefixes``, in bytes, and all ``PARTS`` of runs that may hold
    many words: those over ``LONG_WORD`` bytes, and those in scripts that don't put spaces between words. With
    ``marks``, punctuation belongs to the words.
    """
    letters = np.frombuffer((text or "").encode("utf-8", "replace").translate(_TOKEN_TABLE if marks else _WORD_TABLE) + b" ",
                            np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], letters == 32])))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    running, left, parts = np.full(len(starts), 0x811C9DC5, np.uint32), np.arange(len(starts)), []
    for size in range(1, LONG_WORD + 1):
        left = left[lengths[left] >= size]
        if not len(left):
            break
        running[left] = (running[left] ^ letters[starts[left] + size - 1]) * np.uint32(0x01000193)
        if size in prefixes:
            longer = left[lengths[left] > size]
            parts.append(_mixed(running[longer] + np.uint32(size)))
    long = np.flatnonzero(lengths > LONG_WORD)
    if len(long):
        running[long] ^= _whole(letters, starts[long], lengths[long])
    unspaced = np.add.reduceat(_UNSPACED[letters], starts, dtype=np.int64) > 0 if len(starts) else np.zeros(0, bool)
    crowded = np.flatnonzero(unspaced | (lengths > LONG_WORD))
    if len(crowded):
        parts += _windows(letters, starts[crowded], lengths[crowded])
    hashes = _mixed(running ^ (lengths.astype(np.uint32) << np.uint32(24)))
    return hashes, np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def _inside(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each of the lengths, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _whole(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of all bytes of some runs."""
    inside = _inside(lengths)
    powers = np.cumprod(np.full(lengths.max(), 0x01000193, np.uint32), dtype=np.uint32)
    terms = powers[inside] * letters[np.repeat(starts, lengths) + inside]
    return _mixed(np.add.reduceat(terms, np.cumsum(lengths) - lengths, dtype=np.uint32))


def _windows(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Hashes of the parts of ``PARTS`` bytes that start at each character of some runs and lie within them."""
    inside = _inside(lengths)
    at, room = np.repeat(starts, lengths) + inside, np.repeat(lengths, lengths) - inside
    first = letters[at] & 0xC0 != 0x80
    at, room, found = at[first], room[first], []
    running = np.full(len(at), 0x811C9DC5, np.uint32)
    for size in range(1, max(PARTS) + 1):
        fits = room >= size
        at, room, running = at[fits], room[fits], running[fits]
        running = (running ^ letters[at + size - 1]) * np.uint32(0x01000193)
        if size in PARTS:
            found.append(_mixed(running ^ np.uint32(size << 16)))
    return found


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return hashes ^ (hashes >> np.uint32(13))


def character_buckets(text: str, sizes: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Bucket numbers below ``2 ** bits`` of all character n-grams, in blocks of bounded length."""
    longest = max(sizes)
    for start in range(0, len(text), BLOCK):
        block = text[start:start + BLOCK + longest - 1]
        points = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        hashed = np.zeros(len(points), np.uint32)
        for size in range(1, longest + 1):
            windows = min(BLOCK, len(points) - size + 1)
            if windows <= 0:
                break
            hashed = hashed[:len(points) - size + 1] * np.uint32(0x01000193) + points[size - 1:] + np.uint32(size)
            if size in sizes:
                yield (hashed[:windows] * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def free_name(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have, for a column that is soon dropped again."""
    return "_" + max(docs.columns, key=len, default="")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, chosen by a checksum of its id; rows without an id are held out too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def bounded_sample(rows: DataFrame, id_column: str, label: str, limit: int) -> DataFrame:
    """At most ``limit`` (id, label) rows, spread evenly over the labels and chosen by a hash of the id.

    Only ids and labels are read. Hashes are spread evenly, so those of a frequent label are first cut at the value
    below which about twice the limit lie; no task then ranks more than that, however many rows a label has.
    """
    order = F.xxhash64(id_column)
    labelled = rows.select(id_column, label).where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
    frequencies = labelled.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_rows"))
    lowest = order / float(1 << 64) + 0.5 <= (2 * limit + 100) / F.col("_rows")
    by_label = Window.partitionBy(label).orderBy(order, id_column)
    return (labelled.join(frequencies, F.col(label) == F.col("_label")).where(lowest)
            .withColumn("_rank", F.row_number().over(by_label))
            .orderBy("_rank", order, id_column).limit(limit)
            .select(id_column, label))
