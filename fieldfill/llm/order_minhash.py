"""Document fingerprints that follow edit distance: Order MinHash over words.

MinHash compares sets, so it cannot see reordered or repeated text. Here every word k-mer carries
its occurrence number, and a signature entry hashes two minimal k-mers in the order in which
they stand in the text. Everything is built from column functions, so it runs inside the JVM.

Arrays of packed numbers replace structs, because Spark sorts them as primitives: the upper bits
hold a hash, the lower ``POSITION_BITS`` the k-mer's position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POSITION_BITS = 28
_POSITION = (1 << POSITION_BITS) - 1
KMER_WORDS = 3
# Group 1 is a run of up to 16 characters without white space, or 16 characters from any place of a longer one.
WORDS = r"(?=((?<!\S)\S{1,16}+(?!\S)|\S{16}))(?:\1(?!\S)|\S)"
# Entries of a signature, a power of two: each takes the k-mers whose hash starts with its number.
ENTRY_BITS = 6
# Documents that share one sorted group when each row is given its successor.
GROUP_ROWS = 512
MOST_GROUPS = 8192


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _leap(start: Column, bits: int, holds: Callable[[Column], Column]) -> Column:
    """The lowest index reachable down from ``start`` where ``holds`` is still true, in ``bits`` steps."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(bits))])
    return F.aggregate(steps, start, lambda at, step: F.when((at >= step) & holds(at - step), at - step).otherwise(at))


def signature(text: Column, kmer_words: int = KMER_WORDS) -> Column:
    """Order MinHash signature of a text: an array of at most 64 longs, one per entry that has k-mers.

    Words are runs without white space. A run longer than 16 characters may hold many words: every 16 characters in a row
    count as one there, so that an edit changes only the k-mers around it. A text of fewer words is one k-mer. A null text, like one without
    words, gives an empty array.
    """
    hash_of = lambda x: F.shiftright(x, POSITION_BITS)

    def kmers(words: Column) -> Column:
        size = F.size(words)
        hashed = F.transform(
            F.sequence(F.lit(0), size - kmer_words),
            lambda i: F.xxhash64(*[words[i + j] for j in range(kmer_words)]).bitwiseAND(~_POSITION)
            .bitwiseOR(i.cast("long")))
        return (F.when(size >= kmer_words, hashed)
                .when(size > 0, F.array(F.xxhash64(F.array_join(words, " ")).bitwiseAND(~_POSITION)))
                .otherwise(F.array().cast("array<bigint>")))

    def numbered(ordered: Column) -> Column:
        # Equal k-mers stand together by position, so the distance to the first of them is the occurrence number.
        def occurrence(x: Column, i: Column) -> Column:
            repeated = (i > 0) & (hash_of(ordered[i - 1]) == hash_of(x))
            return F.when(repeated, i - _leap(i, POSITION_BITS, lambda at: hash_of(ordered[at]) == hash_of(x))).otherwise(0)

        return F.transform(ordered, lambda x, i: F.shiftleft(
            F.shiftrightunsigned(F.xxhash64(hash_of(x), occurrence(x, i)), POSITION_BITS + 1), POSITION_BITS)
            .bitwiseOR(x.bitwiseAND(_POSITION)))

    entry_of = lambda x: F.shiftright(x, 63 - ENTRY_BITS)

    def entries(ordered: Column) -> Column:
        # The two least k-mers of each entry.
        least = F.filter(ordered, lambda x, i: (i < 2) | (entry_of(ordered[F.greatest(i - 2, F.lit(0))]) != entry_of(x)))
        return _let(least, pairs)

    def pairs(least: Column) -> Column:
        def pair(x: Column, i: Column) -> Column:
            follower = F.when(i + 1 < F.size(least), least[F.least(i + 1, F.size(least) - 1)])
            both = F.when(entry_of(follower) == entry_of(x),
                          F.when(x.bitwiseAND(_POSITION) < follower.bitwiseAND(_POSITION),
                                 F.xxhash64(hash_of(x), hash_of(follower)))
                          .otherwise(F.xxhash64(hash_of(follower), hash_of(x)))).otherwise(F.xxhash64(hash_of(x)))
            starts = (i == 0) | (entry_of(least[F.greatest(i - 1, F.lit(0))]) != entry_of(x))
            return F.when(starts, F.shiftleft(entry_of(x), 16).bitwiseOR(F.shiftrightunsigned(both, 48)))

        return F.filter(F.transform(least, pair), lambda x: x.isNotNull())

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS), F.lit(1))
    return _let(F.sort_array(_let(F.sort_array(_let(words, kmers)), numbered)), entries)


def as_text(entries: Column) -> Column:
    """A signature as text, six hexadecimal digits for each entry."""
    return F.lower(F.array_join(F.transform(entries, lambda x: F.lpad(F.hex(x), 6, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries of two signatures, from 0 to 1; 1 if both are empty."""
    used = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 16)), F.transform(b, lambda x: F.shiftright(x, 16))))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def with_successor(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next smaller ``key``; the last row is followed by the first.

    Rows are grouped by ranges of the key, bounded by keys that occur. The row at the upper end of each
    range is copied to the range above, so every group can be sorted by itself. Equal keys follow each other in a
    fixed order; rows without a key come last. If no row has a key, the last row has no successor.
    """
    n, top = rows.agg(F.count("*"), F.max(key)).first()
    groups = min(n // GROUP_ROWS + 1, MOST_GROUPS)
    shares = [i / groups for i in range(1, groups)]
    found = rows.agg(F.percentile_approx(key, shares, 20 * groups)).first()[0] if shares else None
    bounds = sorted(set(found or []) - {top})
    limits = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    # Bounds below the key; every group ends with its upper bound.
    below = _leap(F.lit(len(bounds)), len(bounds).bit_length(), lambda at: F.get(limits, at) >= F.col(key))
    group = F.when(F.col(key).isNull(), 0).otherwise(below)

    def place(number: Column, copy: bool) -> Column:
        return F.struct(number.cast("int").alias("number"), F.lit(copy).alias("copy"))

    places = F.array(place(F.col("_group"), False),
                     F.when(F.get(limits, F.col("_group")) == F.col(key), place(F.col("_group") + 1, True)),
                     F.when(F.col(key) == F.lit(top), place(F.lit(0), True)))
    order = Window.partitionBy("_place.number").orderBy(
        "_place.copy", F.col(key).desc_nulls_last(), F.xxhash64(*columns))
    return (rows.withColumn("_group", group)
            .withColumn("_place", F.explode(F.filter(places, lambda p: p.isNotNull())))
            .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("_place.copy")).drop("_group", "_place"))


def edited_texts(docs: DataFrame) -> DataFrame:
    """Signatures of documents, of their successors, and of texts whose second half the successor's start replaces.

    Takes ``doc_id, text``; null texts count as empty. The last ``floor(n_chars / 2)`` code points give way to
    as many, or all, of the next document's first ones, in descending order of ``doc_id``.
    """
    signed = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .withColumn("signature", signature(F.col("text"))))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    return (with_successor(signed, "doc_id", ["text", "signature"])
            .withColumn("n_chars", F.char_length("text").cast("long"))
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                                           F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half)))
            .drop("text", "next_text")
            .withColumn("edited_signature", signature(F.col("edited"))))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of its half-replaced text, and how alike these and the next document are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return edited_texts(docs).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.coalesce("next_signature", F.array().cast("array<bigint>"))).alias("near_next"))
