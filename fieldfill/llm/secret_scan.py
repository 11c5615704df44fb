"""Find secrets in text: fixed patterns, and strings that a primed compressor cannot shrink.

Keys and passwords are random, while code and prose repeat themselves. Every long token
close to a word like ``key`` or ``secret`` is compressed behind its surrounding text by zstandard, primed
with common code and identifiers. Its marginal bytes, those it adds to the compressed
context, tell how new it is: a name or path shrinks, a secret does not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfill.llm.text_features import free_name, python_rows

KINDS = ("assign", "access", "hex", "novel")
# Letters in the keyword match in either case, ASCII only.
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Words that make a nearby string sensitive.
_SENSITIVE = re.compile(
    r"(?ai)passw|passphrase|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|authorization")
LEAST = 16
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST)
# How far before a token its sensitive word may stand, and how much text around it counts as context.
REACH = 48
CONTEXT = 200
# Marginal compressed bytes per character from which a token counts as incompressible. Random letters and
# digits take 0.83 or more behind a short context, names and paths made of words 0.77 at most.
NOVELTY = 0.8
# Tokens of hexadecimal digits, UUIDs included. Such a digit carries 4 bits and one of all letters and digits almost 6,
# so the same share of the threshold is enough for them: random ones take 0.6 or more.
_HEX_DIGITS = re.compile(r"=?(?:0[xX])?[0-9a-fA-F-]+")
HEX_SHARE = 4 / math.log2(62)
# Common code, configuration names and English fragments that prime the compressor.
DICTIONARY = """
import from return class function const static public private protected void string integer boolean null true false
def self init name value values index length count size type object array list map dict set get put post delete update
config settings environment variable default options params arguments request response headers content-type
application/json charset=utf-8 Authorization: Bearer Basic username password passwd secret token api_key apikey access_key
private_key public_key client_id client_secret session_id user_id account_id aws_access_key_id aws_secret_access_key
http:// https:// www. .com/ .org/ .net/ index.html localhost 127.0.0.1 /usr/local/bin /home/user/ /var/log/ example
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ your_token_here changeme placeholder xxxxxxxxxxxxxxxx
connection database server client manager service controller handler factory builder repository implementation
the and that with this from have will would there their about which when were been more some them then than
"""


class NoveltyMeter:
    """Marginal compressed size of strings behind a context, with a primed zstandard compressor."""

    def __init__(self, dictionary: str = DICTIONARY):
        primed = zstandard.ZstdCompressionDict(dictionary.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False)

    def novelty(self, token: str, before: str, after: str = "") -> float:
        """Bytes that ``token`` adds to its compressed surroundings, per character of it."""
        around = (after + "\n" + before).encode("utf-8", "replace")
        with_token = len(self._compressor.compress(around + token.encode()))
        return (with_token - len(self._compressor.compress(around))) / len(token)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every string that a fixed pattern takes for a secret, in code points.

    ``assign``: a keyword given a value of six or more characters; ``access``: an access key id of
    twenty or more; ``hex``: 24 or more lower-case hexadecimal digits.
    """
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return spans + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def novel_spans(text: str, meter: NoveltyMeter, threshold: float = NOVELTY) -> list[tuple[int, int, str]]:
    """(start, end, "novel") of incompressible tokens shortly after a sensitive word."""
    spans, done = [], 0
    for word in _SENSITIVE.finditer(text):
        done, limit = max(done, word.end()), word.end() + REACH + LEAST
        while start := _TOKEN.search(text, done, limit):  # not to the end of the text for every word
            m = _TOKEN.match(text, start.start())
            done = m.end()
            before, after = text[max(0, m.start() - CONTEXT):m.start()], text[m.end():m.end() + CONTEXT]
            least = threshold * HEX_SHARE if _HEX_DIGITS.fullmatch(m.group()) else threshold
            if meter.novelty(m.group(), before, after) >= least:
                spans.append((m.start(), m.end(), "novel"))
    return spans


def _scanner(threshold: float, dictionary: str) -> Callable[[str | None], list[tuple[int, int, str]]]:
    """Finds all spans of a text, by start and then kind. Each worker makes its compressor once."""
    made = []

    def scan(text: str | None) -> list[tuple[int, int, str]]:
        if not made:
            made.append(NoveltyMeter(dictionary))
        spans = pattern_spans(text) + novel_spans(text, made[0], threshold) if text else []
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))

    return scan


def find_secrets(docs: DataFrame, threshold: float = NOVELTY, dictionary: str = DICTIONARY) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of (start, end, kind), by start and then kind.

    Positions are code points, the end exclusive; spans of different kinds may overlap. Null and
    empty texts give an empty array. Other columns pass unchanged; an earlier ``secrets`` column is replaced.
    """
    scan = _scanner(threshold, dictionary)

    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in scan(text)] for text in python_rows(texts)],
                        pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))

    udf = F.arrow_udf(spans, "array<struct<start:long,end:long,kind:string>>").asNondeterministic()
    return docs.withColumn("secrets", udf("text"))


def masked(text: str, spans: list[tuple[int, int, str]], mask: str) -> str:
    """The text with its spans replaced; those that overlap become one mask."""
    parts, end = [], 0
    for start, stop, _ in spans:
        if start >= end:
            parts += [text[end:start], mask]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``, and ``n_chars`` brought up to date.

    Overlapping secrets become one mask. All documents stay; those without secrets are unchanged.
    """
    scan = _scanner(NOVELTY, DICTIONARY)

    def changed(texts: pa.Array) -> pa.Array:
        # Only changed texts come back from Python.
        return pa.array([masked(text, spans, mask) if (spans := scan(text)) else None for text in python_rows(texts)], pa.string())

    name = free_name(docs)
    found = docs.withColumn(name, F.arrow_udf(changed, "string").asNondeterministic()("text"))
    now = {"text": F.coalesce(name, "text")}
    if "n_chars" in docs.columns:
        now["n_chars"] = F.coalesce(F.char_length(name), "n_chars").cast(docs.schema["n_chars"].dataType)
    return found.withColumns(now).drop(name)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of the pattern spans, and all spans as ``kind:start:end``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return find_secrets(docs).select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
