"""The corpus pipeline as a whole, on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from fieldfill.llm import packing
from tokenizers import Tokenizer


def test_keeps_clean_documents_once_and_packs_them(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    wordless = spark.createDataFrame([(-1, None), (-2, ""), (-3, " " * 600_000 + "1")], "doc_id long, text string")
    copies = docs.where("text is not null").orderBy("doc_id").limit(20).withColumn("doc_id", docs.doc_id + 10_000_000)
    docs = docs.unionByName(wordless, allowMissingColumns=True).unionByName(copies)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    stored = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, before = stored.columns, stored.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, stored, str(tmp_path))
        assert kept.columns == columns and 0 < kept.count() <= before, name
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {p.doc_id for p in pieces}
    assert not ids & {-1, -2, -3} and not any(i >= 10_000_000 for i in ids) and len(ids) > before / 2

    used: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= packing.SEQUENCE_TOKENS
    tokenizer = Tokenizer.from_file(packing.default_vocabulary().replace(".tiktoken", ".json"))
    whole = b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == min(ids)), key=lambda p: p.piece))
    text, = (r.text for r in stored.where(stored.doc_id == min(ids)).select("text").distinct().collect())
    found = tokenizer.decode([int.from_bytes(whole[i:i + 4], "little") for i in range(0, len(whole) - 4, 4)])
    assert found == text or "[SECRET]" in found
