"""Mine phrases whose words occur together more often than chance, from stripes of next words.

A stripe belongs to a prefix of zero to four words and counts the words that follow it; under the
empty word it counts all occurrences of the prefix. Tasks build stripes from whole texts, Spark brings those of one
prefix together and adds them up word by word. The sums give all that the scores need: extensions of a phrase and
their counts, the prefix totals, and the greatest count among the longer phrases around a phrase.

Stripes grow with the prefix in four passes over the texts. Each pass leaves out extensions that
cannot be frequent, since they hold a shorter phrase that isn't. A bitmap of fixed size tells that; where
hashes meet in it, rare phrases are counted in vain, but no frequent one is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldfill.llm.text_features import python_rows
from fieldfill.sources.workspace import materialize

LONGEST = 5
# Bytes of text whose stripes a task adds up before it hands them on.
BLOCK = 8 << 20
# Bits of a filter of frequent phrases, as a power of two: 8 MB.
FILTER_BITS = 26
# The stripe of a very frequent prefix is dealt out in this many parts, by next word.
PARTS = 256
# A prefix is very frequent if it begins at more than this share of a language's words; 200 of each length do at most.
HOT_SHARE = 1 / 200

# Bytes of a text: 0 belongs to a word, 1 ends a word, 2 ends a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_END = re.compile(rb"[ \t.,;:!?\n-\r]")
_NEXT_WORDS = re.compile(rb"(?:[ \t]*[^ \t.,;:!?\n-\r]+){0,%d}" % (LONGEST - 1))
# Next words are joined by spaces, which takes half the room of an array.
_STRIPES = "lang string, prefix string, part int, nexts string, counts array<int>"


@dataclass(frozen=True)
class FrequentPhrases:
    """Bits of the hashes of all phrases of one length that are frequent in some language."""

    bits: np.ndarray

    def holds(self, lang: str, phrases: Iterable[bytes]) -> np.ndarray:
        """False only for phrases that are rare."""
        start = lang.encode() + b" "
        at = np.fromiter((xxhash.xxh64_intdigest(start + p, 42) for p in phrases), np.uint64)
        at &= np.uint64((1 << FILTER_BITS) - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_phrases(extensions: DataFrame) -> FrequentPhrases:
    """The filter of the phrases in ``lang, phrase``; its size doesn't depend on their number."""
    bit = F.xxhash64(F.concat_ws(" ", "lang", "phrase")).bitwiseAND((1 << FILTER_BITS) - 1) + 1
    found = (extensions.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("at"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")))
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in found.toLocalIterator():
        start = (row.bucket - 1) * len(row.bits)
        bits[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return FrequentPhrases(bits)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes, int]]:
    """(language, text, bytes) of ``lang, text`` rows: texts of one language, a piece each at least.

    Phrases that start within the first ``bytes`` are to be counted; what follows
    them are the words that such phrases may still need, where a long text is cut.
    """
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def cut(lang: str) -> Iterator[tuple[str, bytes, int]]:
        data, start = b"\n".join(waiting.pop(lang)), 0
        while start < len(data):
            end = _END.search(data, start + BLOCK)
            end = end.start() if end else len(data)
            yield lang, data[start:_NEXT_WORDS.match(data, end).end()], end - start
            start = end

    for batch in batches:
        for lang, text in python_rows(*batch.columns):
            if text:
                text = text.encode("utf-8", "replace")
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sum(sizes.values()) > 2 * BLOCK:
                    largest = max(sizes, key=sizes.get)
                    del sizes[largest]
                    yield from cut(largest)
    for lang in list(waiting):
        yield from cut(lang)


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Starts, piece numbers and word numbers of all words, and the distinct words, A-Z lower-cased."""
    letters = np.frombuffer(data, np.uint8)
    kinds = _KIND[letters]
    inside = kinds == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[letters[inside]])]).dictionary_encode()
    return (starts, np.searchsorted(np.flatnonzero(kinds == 2), starts), words.indices.to_numpy().astype(np.int64),
            words.dictionary.to_pylist())


def _stripes(lang: str, data: bytes, counted: int, lengths: range, known: list[FrequentPhrases],
             hot: Set[tuple[str, bytes]]) -> Iterator[pa.RecordBatch]:
    """Stripes of all prefixes of the given lengths in a block of text, one length at a time.

    ``known`` filters phrases of one word, two words and so on, as far as earlier passes have counted them.
    """
    starts, pieces, words, names = _words(data)
    counted = np.searchsorted(starts, counted)
    pieces = np.append(pieces, [-1] * LONGEST)
    texts = pa.concat_arrays([pa.array([b""]), pa.array(names, pa.binary())])
    parts = np.fromiter((xxhash.xxh32_intdigest(w) % PARTS for w in (b"", *names)), np.int64)
    parts[0] = 0  # the count of the prefix itself stays together

    first, node, phrases = np.arange(len(words)), np.zeros(len(words), np.int64), [b""]
    for length in range(lengths[-1] + 1):
        # One word more can only be frequent where the phrases from here and from the next word may be.
        alive = np.zeros(len(words) + 1, bool)
        alive[first] = alive[-1] = True
        grows = (pieces[first + length] == pieces[first]) & alive[first + 1]
        if length in lengths:
            here = first < counted
            total = np.bincount(node[here], minlength=len(phrases))
            here &= grows
            pairs, counts = np.unique(node[here] << 32 | words[first[here] + length] + 1, return_counts=True)
            # Number 0 is the empty word, which counts every occurrence of the prefix.
            occurring = np.flatnonzero(total)
            pairs, counts = np.append(occurring << 32, pairs), np.append(total[occurring], counts)
            whose, following = pairs >> 32, pairs & 0xFFFFFFFF
            split = np.fromiter((not p or (lang, p) in hot for p in phrases), bool, len(phrases))
            key = whose * PARTS + np.where(split[whose], parts[following], 0)
            order = np.argsort(key, kind="stable")
            key = key[order]
            edges = np.flatnonzero(np.diff(key, prepend=-1))
            offsets = pa.array(np.append(edges, len(key)).astype(np.int32))
            nexts = pc.binary_join(pa.ListArray.from_arrays(offsets, texts.take(pa.array(following[order]))), b" ")
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(edges), pa.string()),
                 pa.array(phrases, pa.binary()).take(pa.array(key[edges] // PARTS)).cast(pa.string()),
                 pa.array((key[edges] % PARTS).astype(np.int32)), nexts.cast(pa.string()),
                 pa.ListArray.from_arrays(offsets, pa.array(counts[order].astype(np.int32)))],
                ["lang", "prefix", "part", "nexts", "counts"])
        if length == lengths[-1] or not grows.any():
            return
        first, node = first[grows], node[grows]
        grown, node = np.unique(node << 32 | words[first + length], return_inverse=True)
        phrases = ([phrases[g >> 32] + b" " + names[g & 0xFFFFFFFF] for g in grown.tolist()] if length else
                   [names[g] for g in grown.tolist()])
        if length < len(known):
            kept = known[length].holds(lang, phrases)[node]
            first, node = first[kept], node[kept]


def merged_stripes(docs: DataFrame, lengths: range, least: int, known: list[FrequentPhrases],
                   hot: Set[tuple[str, bytes]] = frozenset()) -> DataFrame:
    """``lang, prefix, next, f`` from the stripes of all texts, for prefixes of so many words: counts from ``least`` on.

    Spark deals stripes out by prefix and adds them up word by word where they arrive.
    """
    def build(batches):
        for lang, data, counted in _blocks(batches):
            yield from _stripes(lang, data, counted, lengths, known, hot)

    stripes = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(build, _STRIPES)
    entries = stripes.repartition("lang", "prefix", "part").select(
        "lang", "prefix", "part", F.explode(F.arrays_zip(F.split("nexts", " ").alias("next"), "counts")).alias("entry"))
    return (entries.groupBy("lang", "prefix", "part", F.col("entry.next").alias("next"))
            .agg(F.sum("entry.counts").alias("f")).where(F.col("f") >= least).drop("part"))


def phrase_counts(docs: DataFrame, least: int = 100) -> DataFrame:
    """Stripe entries of all phrases of up to five words that occur at least ``least`` times in their language.

    ``lang, prefix, next, f``: how often ``next`` follows ``prefix``; with an empty ``next``, how
    often ``prefix`` occurs, and with both empty, the number of words. Reads ``lang`` and ``text`` of whole texts:
    null texts are empty, a null language is ``und``.
    """
    known, hot, tables = [], set(), []
    for lengths in (range(0, 1), range(1, 2), range(2, 3), range(3, LONGEST)):
        tables.append(materialize(merged_stripes(docs, lengths, least, known, hot), "stripes"))
        if lengths[-1] < LONGEST - 1:
            phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
            phrases = tables[-1].where("next != ''").select("lang", phrase.alias("phrase"), "f")
            known.append(frequent_phrases(phrases))
            totals = tables[0].where("prefix = '' and next = ''").select("lang", F.col("f").alias("n"))
            hot |= {(r.lang, r.phrase.encode()) for r in phrases.join(totals, "lang").where(F.col("f") > F.col("n") * HOT_SHARE)
                    .select("lang", "phrase").toLocalIterator()}
    return reduce(DataFrame.unionByName, tables)


def mine_collocations(docs: DataFrame, least: int = 100, subsumed_percent: int = 100) -> DataFrame:
    """Phrases of two to five words with the score of their weakest cut: ``lang, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at that cut and ``n`` all words of the language. The score is
    ``1000 * a * n / (l * r)``, rounded down. A phrase is left out if a longer frequent one around it occurs
    at least ``subsumed_percent`` percent as often. An empty table gives no rows.
    """
    entries = phrase_counts(docs, least)
    totals = entries.where("next = ''").select("lang", F.col("prefix").alias("part"), F.col("f").alias("of_part"))
    n = totals.where("part = ''").select("lang", F.col("of_part").alias("n"))
    phrases = entries.where("prefix != '' and next != ''").select(
        "lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "prefix", F.col("f").alias("a"))

    # The phrases one word shorter at either end, with the greatest count of a longer one around them.
    around = (phrases.select("lang", "a", F.explode(F.array("prefix", F.expr("substr(phrase, instr(phrase, ' ') + 1)")))
                             .alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = (phrases.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * subsumed_percent))
            .select("lang", "phrase", "a"))

    words = F.split("phrase", " ", -1)
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("left_part"),
        F.array_join(F.slice(words, F.col("k") + 1, LONGEST), " ").alias("right_part"))
    scored = (cuts.join(totals.select("lang", F.col("part").alias("left_part"), F.col("of_part").alias("l")), ["lang", "left_part"])
              .join(totals.select("lang", F.col("part").alias("right_part"), F.col("of_part").alias("r")), ["lang", "right_part"])
              .join(n, "lang")
              .withColumn("score", F.expr("(1000 * cast(a as decimal(17,0)) * cast(n as decimal(17,0)))"
                                          " div (cast(l as decimal(17,0)) * cast(r as decimal(17,0)))")))
    return (scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
            .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score"))


def best_collocations(phrases: DataFrame, limit: int = 2000) -> DataFrame:
    """The first ``limit`` phrases of each language with their ``rank``: by score, then count, then phrase.

    Phrases are first ranked in 64 groups per language, so no task sorts those of a whole language.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = (phrases.withColumn("group", group)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order)))
             .where(F.col("rank") <= limit))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language among those that the documents hold at least 100 times."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text")
    return best_collocations(mine_collocations(docs))
