"""Find and remove passages of benchmark items in documents.

All word windows of the benchmark are put in a hash set that every task holds. Tasks
slide over the words of whole documents, look the window hashes up, verify each hit
word by word, and report the words covered. A benchmark too large for one set is searched in
several blocks of bounded size, whose findings are merged per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.llm.text_features import free_name, plain_words, python_rows
from fieldfill.sources.workspace import materialize

WINDOW = 10
# Characters of benchmark text that one hash set covers; it takes about 120 bytes for each in every worker.
BLOCK_CHARS = 2_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WindowSet:
    """The word windows of some benchmark items, to be searched in documents.

    An item with fewer words than a window, but at least one, is one window itself;
    items without words have none.
    """

    def __init__(self, items: Iterable[tuple[int, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        by_size = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                by_size[size][tuple(words[start:start + size])].add(item_id)
        self.windows = {}
        for size, found in by_size.items():
            hashes = _window_hashes(np.array(list(found), np.uint64).ravel(), size)[::size]
            self.windows[size] = (np.unique(hashes), {w: frozenset(ids) for w, ids in found.items()})

    def search(self, text: str | None) -> tuple[int, np.ndarray, set]:
        """Number of words, which words lie in an occurring window, and the items with such windows."""
        words = plain_words(text)
        # Words that no item has get 0, and no window holds a 0.
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        hit, items = np.zeros(len(words), bool), set()
        gaps = np.concatenate([[0], np.cumsum(numbers == 0)])
        for size, (hashes, windows) in self.windows.items():
            whole = np.flatnonzero(gaps[size:] == gaps[:-size]) if len(words) >= size else []
            if not len(whole):
                continue
            keys = _window_hashes(numbers, size)[whole]
            at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
            for start in whole[hashes[at] == keys].tolist():
                ids = windows.get(tuple(numbers[start:start + size].tolist()))
                if ids:
                    hit[start:start + size] = True
                    items |= ids
        return len(words), hit, items


def _window_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(numbers) - size + 1), np.uint64)
    for i in range(size):
        hashes = (hashes ^ numbers[i:i + len(hashes)]) * _FACTOR
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded text, streamed one partition at a time; one block at least."""
    block, size, full = [], 0, False
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= block_chars:
            yield block
            block, size = [], 0
            full = True
    if block or not full:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a struct column ``passages``: ``n_words``, ``runs`` and ``items``.

    ``runs`` are the hit stretches as (first word, words); ``items`` are the ids of the
    benchmark items with an occurring window, each once, sorted as text. A null or
    empty text, like an empty benchmark, gives no runs. Items without an id count under the id null,
    which is left out of ``items``. Other columns pass unchanged.
    """
    kind = "n_words long, runs array<struct<start:long,length:long>>, items array<string>"
    found = None
    for block in _blocks(benchmark, block_chars):
        if found is not None:  # one hash set at a time: what earlier blocks found is written first
            docs = materialize(found, "passages").withColumnRenamed("passages", "_passages")
        search = F.arrow_udf(_searcher(block, window), kind).asNondeterministic()
        found = docs.withColumn("passages", search("text"))
        if "_passages" in docs.columns:
            found = found.withColumn("passages", F.arrow_udf(_merge, kind)("_passages", "passages")).drop("_passages")
    return found


def _struct(rows: list[dict]) -> pa.Array:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64())])
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)),
                                     ("items", pa.list_(pa.string()))]))


def _runs(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()]


def _searcher(block: list[tuple[int, str]], window: int):
    made = []

    def search(texts: pa.Array) -> pa.Array:
        if not made:  # each worker builds the set once
            made.append(WindowSet(block, window))
        rows = []
        for text in python_rows(texts):
            n, hit, items = made[0].search(text)
            rows.append({"n_words": n, "runs": _runs(hit) if items else [],
                         "items": sorted(str(i) for i in items if i is not None)})
        return _struct(rows)
    return search


def _merge(*blocks: pa.Array) -> pa.Array:
    rows = []
    for found in python_rows(*blocks):
        hit = np.zeros(found[0]["n_words"], bool)
        for run in (r for f in found for r in f["runs"]):
            hit[run["start"]:run["start"] + run["length"]] = True
        rows.append({"n_words": len(hit), "runs": _runs(hit), "items": sorted({i for f in found for i in f["items"]})})
    return _struct(rows)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark passage, with their columns as they were."""
    def hits(search):
        return F.arrow_udf(lambda texts: pc.list_value_length(search(texts).field("runs")), "int").asNondeterministic()("text")

    name = free_name(docs)
    for number, block in enumerate(_blocks(benchmark, BLOCK_CHARS)):
        if number:  # one hash set at a time
            docs = materialize(docs, "documents")
        docs = docs.withColumn(name, hits(_searcher(block, window))).where(F.col(name) == 0).drop(name)
    return docs


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside ten-word windows of benchmark items, and which items these are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate("passages.runs", F.lit(0).cast("long"), lambda n, run: n + run["length"])
    return found.select("doc_id", "passages.n_words", n_hit.alias("n_hit"),
                        F.size("passages.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "passages.items"), 256).alias("items_sha256"),
                        (F.size("passages.runs") > 0).alias("contaminated"))
