"""Every corpus query, and each stage of the pipeline, on one small invented corpus with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from panelforge.llm import line_runs, mixing, passages, piece_encoding, pseudonyms, quality_model, quality_rules, simhash
from panelforge.llm.warc import read_warc, sha1_base32
from panelforge.llm.warc_writer import write_warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _corpus() -> list[tuple]:
    """Invented prose with copies, junk, personal values, repeated lines, blanks, nulls and one long text."""
    rng = random.Random(6)
    prose = lambda n: ".\n".join(" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(12)) for _ in range(n // 12))
    texts = [prose(rng.randint(60, 200)) for _ in range(120)]
    texts += [texts[3], texts[3], None, "", " \n", "### $$ " * 90, f"{prose(90)}\ncall +1 743 555 3824", prose(20_000)]  # a made-up number
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["web", "books", None]), len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder, rows = tmp_path_factory.mktemp("corpus"), _corpus()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(0, len(rows), 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), {r[0]: r for r in rows}


@pytest.mark.parametrize("query, columns", [
    (quality_rules.document_quality, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]),
    (simhash.near_duplicates, ["doc_id", "fingerprint", "component_id"]), (passages.distinct_passages, ["doc_id", "text", "removed"]),
    (piece_encoding.encoded_documents, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]), (pseudonyms.pseudonymised_documents, ["doc_id", "text", "replaced"]),
    (quality_model.scored_documents, ["doc_id", "held_out", "score", "predicted"]), (mixing.document_mix, ["doc_id", "size", "source_size", "target", "taken"]),
    (line_runs.distinct_lines, ["doc_id", "n_lines", "n_dropped", "kept_sha256"])], ids=lambda x: getattr(x, "__name__", ""))
def test_queries_return_a_row_per_document(spark, corpus, query, columns):
    folder, docs = corpus
    out = query(spark, folder)
    rows = out.collect()
    assert out.columns == columns and sorted(r["doc_id"] for r in rows) == sorted(docs)


def test_distinct_lines_match_brute_force(spark, corpus):
    folder, docs = corpus
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i in sorted(docs):
        for k in map(key, (docs[i][1] or "").split("\n")):
            holders.setdefault(k, i)
    for r in line_runs.distinct_lines(spark, folder).collect():
        lines = (docs[r["doc_id"]][1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or holders[key(x)] == r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"], r["kept_sha256"]) == (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_pipeline_stages_take_effect(spark, corpus):
    folder, docs = corpus
    table = spark.read.parquet(f"{folder}/documents.parquet")
    out = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, folder)
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        table = corpus_pipeline.stored(table)
        out.append([tuple(r) for r in table.select("doc_id", "text").collect()])
    good, distinct, hidden, mixed = out
    assert {i for i, _ in good} == set(range(122)) | {126, 127}
    assert Counter(i for i, _ in distinct) == Counter([*range(120), 126, 127])
    assert all(text == docs[i][1] for i, text in hidden if i != 126) and "743 555 3824" not in dict(hidden)[126]
    assert {i for i, _ in mixed} <= {i for i, _ in hidden}
    ids = corpus_pipeline.run(spark, folder)
    assert ids.columns == ["doc_id", "lang", "source", "n_tokens", "ids"] and {r["doc_id"] for r in ids.collect()} == {i for i, _ in mixed}
    empty = table.limit(0)
    assert all(stage(spark, empty, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_archives_keep_equal_payloads_once(spark):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é", "<p>a</p>", "b" * 100_000]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://x.org/{i}", t) for i, t in enumerate(html)], "page_id long, url string, html string").repartition(3)
    got = {int(r["record_id"][10:-1]): r for r in read_warc(write_warc(pages)).collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        payload = (text or "").encode()
        last = max(j for j, t in enumerate(html) if (t or "") == (text or ""))
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), sha1_base32(payload))
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if i == last else ("revisit", f"<urn:page:{last}>"))
