"""The stages that hand whole tables on: clashing column names, null texts and empty tables, and the jobs over them."""

import hashlib
import re
from zlib import crc32

import pytest

import corpus_pipeline
from gridstar.llm import queries

CLASHING = ["_row_key", "_rules", "_likely", "_size", "_taken", "_copy", "row_key", "key", "class", "column_1"]
SECRET = "token = abcdef123456"  # made up for the test


@pytest.fixture(scope="module")
def docs(spark):
    text = "the thing that went on and on while the others were on their way to the river " * 3
    rows = [(1, text), (2, text + "again"), (3, text.replace("river", "sea") + SECRET), (4, None), (5, ""), (None, "the other thing " + text[:60])]
    rows = [(i, t, "en", "web", len(t or ""), *[f"{c} of {i}" for c in CLASHING]) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_every_column(spark, docs, name, stage):
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows and all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), "").collect() == []


def test_secrets_are_masked_and_nulls_stay(spark, docs):
    texts = {r.doc_id: r.text for r in corpus_pipeline.hide_secrets(spark, docs, "").collect()}
    assert texts[4] is None and texts[5] == "" and texts[3].endswith("<secret>")


def test_pipeline_over_a_folder(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert found and all(r.restored and len(r.pieces) for r in found)
    assert not any("abcdef123456" in r.text for r in found)


def test_registered_columns_against_plain_python(spark, odd):
    texts = {}
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    for r in queries.document_languages(spark, odd).collect():
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0)
        assert (r.lang_pred == "und") <= (not any(any(map(str.isalpha, t or "")) for t in texts[r.doc_id])) or len(texts[r.doc_id]) > 1
    for job, limit in ((queries.quality_scores, 0.3), (queries.toxicity_scores, 0.5)):
        assert all(r.predicted == (r.score >= limit) and r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in job(spark, odd).collect())
    access = re.compile("AKIA[A-Z0-9]+")
    for r in queries.secret_spans(spark, odd).collect():
        assert r.n_access in [sum(len(m) >= 20 for m in access.findall(t or "")) for t in texts[r.doc_id]]
        main = [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(main).encode()).hexdigest()
