"""The stages of the corpus pipeline, one after another."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F
from rows import documents, frame, prose


def test_stages(spark, tmp_path):
    rows = [(1000 + i, "The river and the stone of the house.\n" + prose(i, 60), "en", "a", 5, "clash", None) for i in range(30)]
    rows += [(2000, rows[4][1] + " too", "en", "a", 5, None, None)]
    frame(spark, documents() + rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs, seen = frame(spark, documents() + rows), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame((out := stage(spark, docs, str(tmp_path))).collect(), out.schema)
        seen.append((name, docs.count()))
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == seen[-1][1] > 0
    assert seen[0][1] < len(documents()) + len(rows)
    assert all(len(r["token_ids"]) == 4 * r["n_tokens"] for r in result.collect())


def test_stages_leave_other_columns_alone(spark):
    """Also those named like columns that the operators add or use."""
    names = ["a.b", "a`b", "_stays", "_row", "own", "copies", "Target", "n_dropped_lines", "fingerprint", "kept"]
    rows = documents() + [(1000 + i, prose(i, 60), "en", "a", 5, "size", "host") for i in range(20)]
    docs = frame(spark, rows).select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        found = [r.asDict() for r in out.collect()]
        assert found and all(r[n] == f"{n}{r['doc_id']}" for r in found for n in names)
