"""The corpus queries and the pipeline over the smallest tables: held-out rows, thresholds, types and what stays."""

import hashlib
from collections import defaultdict
from zlib import crc32

import pytest

import corpus_pipeline
from basketeer.llm import queries
from basketeer.sources.tables import read_table


@pytest.fixture(scope="module")
def documents(spark, small_tables):
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, small_tables, "documents").collect()}


def lies_gapless(rows):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert 0 < end <= 2048


@pytest.mark.parametrize("query,modulus,remainder,threshold", [
    (queries.document_quality, 5, 0, 0.3), (queries.document_toxicity, 3, 1, 0.7)])
def test_classified_documents(spark, small_tables, documents, query, modulus, remainder, threshold):
    found = query(spark, small_tables)
    assert dict(found.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(documents)
    for r in rows:
        assert r["held_out"] == (crc32(str(r["doc_id"]).encode()) % modulus == remainder)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= threshold)
    assert {r["predicted"] for r in rows} == {0, 1}


def test_likelihood_learns_from_rows_that_are_not_held_out(spark, small_tables, documents):
    found = queries.document_likelihood(spark, small_tables)
    assert dict(found.dtypes)["train_tokens"] == "bigint"
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(documents)
    assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 7 == 2) for r in rows)
    assert {r["train_tokens"] for r in rows} == {sum(r["n_tokens"] for r in rows if not r["held_out"])}


def test_all_documents_are_packed(spark, small_tables, documents):
    rows = queries.pack_documents(spark, small_tables).collect()
    assert {r["doc_id"] for r in rows} == set(documents)
    lies_gapless(rows)


def test_archived_pages(spark, small_tables):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in read_table(spark, small_tables, "pages").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    rows = queries.page_archive(spark, small_tables).collect()
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows} == {
        page: (len(html), hashlib.sha256(html).hexdigest(),
               *(("revisit", first[html]) if len(html) >= 100 and first[html] != page else ("response", None)))
        for page, html in pages.items()}
    assert len(rows) == len(pages)


def test_pipeline_packs_what_its_stages_keep(spark, small_tables, documents):
    rows = corpus_pipeline.run(spark, small_tables).collect()
    lies_gapless(rows)
    kept = {r["doc_id"] for r in rows}
    good = {r["doc_id"] for r in corpus_pipeline.keep_good(
        spark, read_table(spark, small_tables, "documents"), small_tables).collect()}
    assert kept and kept <= good < set(documents)


def test_stages_return_the_columns_of_documents(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_tables)
        assert left.dtypes == docs.dtypes and 0 < left.count() <= docs.count()
