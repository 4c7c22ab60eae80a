"""The corpus operators against brute-force versions and round trips, on small invented texts with odd rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm import mixing, passages, piece_encoding, pseudonyms, quality_model, quality_rules, simhash, sketches
from panelforge.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, row string, score int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))


def _texts() -> list[str | None]:
    """Invented texts: prose, copies, near copies, repeated lines, junk, empty, blank, null and one very long text."""
    rng = random.Random(5)
    texts: list[str | None] = [_prose(rng, rng.randint(60, 300)) for _ in range(60)]
    base = _prose(rng, 400)
    texts += [base, base, base + " end", base.replace("a", "a", 1) + "\n"]
    texts += ["same line here\n" * 40, "$$$ ### " * 80, "", " \t\n", None, None, "one", "one two", _prose(rng, 30_000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with null keys and groups, and columns whose names clash with the operators' own."""
    rows = [(i, t, [None, "en", "de"][i % 3], None if i % 7 == 0 else f"s{i % 4}", len(t or ""), "q", "r", 1)
            for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _measures(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_brute_force(docs):
    judged, name = quality_rules.judge(docs)
    assert name not in SCHEMA.split() and judged.count() == docs.count()
    for row in judged.collect():
        m = row[name]
        assert tuple(m[c] for c in quality_rules.MEASURES) == _measures(row["text"])
        assert m["base_failed"] == (m["n_words"] < 50 or 100 * m["n_repeat_words"] > 50 * m["n_words"])
        assert not (m["base_failed"] and m["kept"])


def test_rate_fences_reject_symbols_and_keep_prose(docs, empty):
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(docs).collect()}
    assert set(range(60)) <= kept and 65 not in kept
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.keep_good_documents(empty).count() == 0


def test_junk_does_not_set_its_own_fences(spark):
    """Invented prose and junk: single junk documents, a source that is mostly junk, and a language that is all junk."""
    rng = random.Random(11)
    junk = [" ".join(f"{w} #$%" for w in _prose(rng, 80).split()) for _ in range(62)]
    rows = [(i, _prose(rng, 80), "en", f"s{i % 4}") for i in range(200)]
    rows += [(1000, junk[0], "en", "tiny"), (1001, junk[1], "xx", "tiny"), (1002, _prose(rng, 80), "en", "small"), (1003, _prose(rng, 80), "yy", "small")]
    rows += [(2000 + i, t, "en", "spam") for i, t in enumerate(junk[2:])] + [(3000 + i, _prose(rng, 80), "en", "spam") for i in range(40)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(texts).collect()}
    assert kept == {r[0] for r in rows if "#$%" not in r[1]}


def test_quantile_sketches_merge(docs):
    measured = docs.withColumn("m", quality_rules.measures(F.col("text")))
    halves = [quality_rules.rate_sketches(measured.filter(F.col("doc_id") % 2 == i), "m") for i in (0, 1)]
    merged = quality_rules.fences(quality_rules.merge_sketches(halves[0].union(halves[1]))).orderBy("lang", "source").collect()
    assert merged == quality_rules.fences(quality_rules.rate_sketches(measured, "m")).orderBy("lang", "source").collect()


def test_quartiles_repeat_and_are_near_the_exact_ones(spark):
    rates = spark.range(400_000).select(F.lit("en").alias("lang"), F.lit("s").alias("source"), F.struct(
        F.lit(100).cast("long").alias("n_words"), (F.pmod(F.xxhash64("id"), F.lit(900)) + 100).alias("word_chars"), F.lit(0).cast("long").alias("n_symbols"),
        F.lit(10).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dup_lines"), F.lit(0).cast("long").alias("n_repeat_words")).alias("m"))
    first, second = (quality_rules.fences(quality_rules.rate_sketches(rates.repartition(n), "m")).collect() for n in (3, 8))
    assert first == second
    # Mean word lengths are even between 1 and 10, so the quartiles are 3.25 and 7.75.
    assert first[0]["mean_word_chars"]["most"] == pytest.approx(7.75 + 3 * 4.5, rel=0.01)
    assert first[0]["symbols_per_word"]["most"] == pytest.approx(0.15)


def test_fingerprint_groups_match_all_pairs(spark, docs, empty):
    got = {r["doc_id"]: (r["fp"], r["component_id"]) for r in simhash.duplicate_groups(docs).collect()}
    prints = {i: simhash.fingerprint(None if t is None else t.encode()) for i, t in enumerate(_texts())}
    assert prints[66] == prints[67] == prints[68] == 0
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: c for i, (_, c) in got.items()} == group
    assert all(f % 2**64 == prints[i] for i, (f, _) in got.items())
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())
    assert simhash.keep_one_per_group(empty).count() == 0


def test_near_copy_removal_works_by_row(spark):
    text, other = _prose(random.Random(1), 80), _prose(random.Random(2), 80)
    rows = [(5, text), (5, text), (3, text), (3, text), (5, other), (7, other), (5, "quite another text"), (None, text), (None, text), (8, None), (9, None)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(3, text), (5, other), (5, "quite another text"), (None, text), (None, text), (8, None)]
    assert Counter(map(tuple, kept)) == Counter(want)


@pytest.mark.parametrize("crowded", [2, 64, 1000])
def test_crowded_buckets_lose_no_link(spark, crowded, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(1)
    centre = int(rng.integers(0, 2**63))
    near = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (400, 2))}
    far = {int(x) for x in rng.integers(0, 2**63, 50)}
    links = simhash.near_links(spark.createDataFrame([(x,) for x in near | far], "fp long"))
    groups = connected_components(links).collect()
    assert {r["node"] for r in groups} >= near and len({r["component"] for r in groups if r["node"] in near}) == 1


def test_pivot_table_discards_no_near_pair():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 2**63, 200).astype(np.uint64)
    prints = np.concatenate([a, a ^ np.uint64(3), a ^ np.uint64(1 << 40)])
    left, right = simhash.near_pairs(np.zeros(len(prints), np.int64), prints)
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (int(prints[i]) ^ int(prints[j])).bit_count() <= 2}
    assert set(zip(left.tolist(), right.tolist())) == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select((F.col("id") - 1).alias("a"), F.col("id").alias("b"))
    assert {r["component"] for r in connected_components(chain).collect()} == {0}


def test_repeated_passages_go_and_first_ones_stay(spark, docs, empty):
    passage = " ".join(f"Sentence number {i} of a passage that is shared." for i in range(8))
    rows = [(3, f"Own start here {passage} Own end."), (1, passage), (2, f"short. {passage}"), (4, "Yes. No. Yes."), (5, "Yes."), (6, None), (None, passage)]
    out, name = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: r for r in out.collect()}
    assert got[1]["text"] == passage and passage not in got[2]["text"] and passage not in got[3]["text"]
    assert got[4]["text"] == "Yes. No. Yes." and got[6]["text"] is None and got[None]["text"] == passage
    span = got[3][name][0]
    assert rows[0][1][span["start"]:span["end"]] == passage
    assert got[3]["text"].startswith("Own start here") and got[3]["text"].endswith("Own end.")
    assert passages.remove_repeated_passages(docs)[0].count() == docs.count()
    assert passages.remove_repeated_passages(empty)[0].count() == 0


def test_passage_removal_works_by_row(spark):
    passage = " ".join(f"Sentence number {i} of a passage that is shared." for i in range(8))
    rows = [(1, passage), (1, passage), (2, f"Start. {passage}"), (2, "An entirely different text that never repeats anything at all"), (3, f"Own words. {passage}"), (3, f"Own words. {passage}")]
    out, _ = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r["doc_id"], r["text"].strip()) for r in out.collect()) == Counter([*rows[:4], (3, "Own words."), (3, "Own words.")])


def test_later_copies_of_short_lines_and_paragraphs_go(spark):
    line, chinese, list_of_two = "Shared under the Example licence. See the file.", "本文件可以自由复制和分发。不提供任何担保。", "Red ones\nBlue ones"
    rows = [(1, f"First own text\n{line}\n{chinese}\n\n{list_of_two}\n\nRead more"), (2, f"Second own text\n{line}\nRead more"),
            (3, f"Third own text\n{chinese}\n\n{list_of_two}"), (4, f"{line} Fourth own text goes on in the same line"), (5, "Blue ones\nRed ones"),
            (6, f"Sixth own text\n{line}\nlast\n{line}")]
    out, _ = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert got[1] == rows[0][1] and got[4] == rows[3][1] and got[5] == rows[4][1]
    assert got[2].split("\n") == ["Second own text", "", "Read more"]
    assert got[3].strip() == "Third own text" and got[6].split() == ["Sixth", "own", "text", "last"]


def test_repeated_chinese_sentences_inside_a_line_go(spark):
    passage = "".join(f"第{n}句话是在多篇文章里重复出现的内容。" for n in "一二三四")
    rows = [(1, passage), (2, f"这是自己的开头。{passage}这是自己的结尾。")]
    out, _ = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: passage, 2: "这是自己的开头。这是自己的结尾。"}


def test_encoding_equals_the_library_and_decodes_back(docs, empty):
    library = piece_encoding.PieceEncoder(open(piece_encoding.default_model(), "rb").read()).library
    out, name = piece_encoding.encode_documents(docs, piece_encoding.default_model())
    for row in out.collect():
        ids = library.encode(row["text"] or "", add_eos=True)
        assert row[name]["ids"] == ids and row[name]["decoded"] == library.decode(ids)
    assert piece_encoding.encode_documents(empty, piece_encoding.default_model())[0].count() == 0


def test_agenda_equals_the_library_on_random_characters():
    encoder = piece_encoding.PieceEncoder(open(piece_encoding.default_model(), "rb").read())
    rng = random.Random(7)
    signs = [*" \n\t.,▁éß漢字ab<>/0x#𝔘́\x00", "the", "ing", "  "]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)]
    ids, bounds = encoder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == encoder.library.encode(texts, add_eos=True)


def test_a_wrong_merge_of_any_cut_is_noticed():
    encoder = piece_encoding.PieceEncoder(open(piece_encoding.default_model(), "rb").read())
    encoder.encode(["The quick brown fox\n\n\tjumps  over", "", "the lazy 漢字"])
    assert encoder.confirmed
    encoder.pair_ranks[:] = piece_encoding.NO_PAIR  # no pair merges any more
    encoder.encode(["The quick brown fox"])
    assert encoder.confirmed  # nothing new was learnt
    encoder.encode(["a fence"])
    assert not encoder.confirmed


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 1000):
        assert sorted(pseudonyms.permuted(i, size, b"k", "x") for i in range(size)) == list(range(size))


def test_pseudonyms_keep_format_validity_and_links(docs, empty):
    # All values are made up for the test.
    text = "card 4111-1111-1111-1111, born 2024-02-29, call +1 (743) 555-3824 or 743-555-3824, from 10.1.2.3, a.b1@mail.com, GB82 WEST 1234 5698 7654 32"
    new, spans = pseudonyms.pseudonymise(text, b"k")
    assert [s["kind"] for s in spans] == ["card", "date", "phone", "phone", "ip", "email", "iban"]
    assert not any(text[s["start"]:s["end"]] in new for s in spans)
    card = re.sub(r"\D", "", re.search(r"card ([\d-]+)", new)[1])
    assert int(card[-1]) == pseudonyms.luhn_digit(card[:-1])
    first, second = re.search(r"\+1 (.*?) or (.*?),", new).groups()
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", second)
    assert pseudonyms._iban_rest(new.rsplit(", ", 1)[1].replace(" ", "")) == 1
    assert pseudonyms.pseudonymise(text, b"k")[0] == new != pseudonyms.pseudonymise(text, b"other")[0]
    assert pseudonyms.hide_personal_data(docs).exceptAll(docs).count() == 0
    assert pseudonyms.hide_personal_data(empty).count() == 0


# All values are made up for the test, or are the published examples of their format.
@pytest.mark.parametrize("kind, value", [
    ("iban", "BE68 5390 0754 7034"), ("iban", "AT61 1904 3002 3457 3201"), ("iban", "ES91 2100 0418 4502 0005 1332"), ("iban", "DE89370400440532013000"),
    ("date", "31-12-1999"), ("date", "1999/12/31"), ("date", "1999.12.31"), ("date", "31. 12. 1999"), ("date", "31/12/1999"),
    ("phone", "06 12 34 56 78"), ("phone", "06.12.34.56.78"), ("phone", "+33 6 12 34 56 78"), ("phone", "0033 6 12 34 56 78"), ("phone", "+49 30 123456"),
    ("phone", "+49 (0)30 123456"), ("phone", "030 123456"), ("phone", "030/123456"), ("phone", "(030) 123456"), ("phone", "0171 123 45 67"),
    ("phone", "612 34 56 78"), ("phone", "+1 (743) 555-3824")])
def test_common_ways_to_write_personal_values(kind, value):
    text = f"Here {value} BIC and 1999-12-31"
    new, spans = pseudonyms.pseudonymise(text, b"k")
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in spans] == [(kind, value), ("date", "1999-12-31")]
    assert value not in new and " BIC and " in new
    again = pseudonyms.pseudonymise(f"{value} 1999-12-31", b"k")[1]
    assert kind == "iban" or f"{value} 1999-12-31"[again[0]["start"]:again[0]["end"]] == value


@pytest.mark.parametrize("value", ["a1" * 128, "0f" * 150, "9e" * 50_000, f"{'name' * 50}@mail.com", f"{'0a' * 20}@mail.com"])
def test_values_of_any_length(value):
    # All values are made up for the test.
    new, spans = pseudonyms.pseudonymise(f"see {value} here", b"k")
    assert len(new) == len(value) + 9 and len(spans) == 1 and value not in new
    assert new.endswith("@mail.com here" if "@" in value else " here")


def test_long_values_are_permuted_one_to_one():
    values = {pseudonyms._letters(f"{'0' * 64}{i:02x}", b"k", "0123456789abcdef", "secret") for i in range(256)}
    assert len(values) == 256 and len({v[:64] for v in values}) == 1


def test_many_values_in_one_text_take_seconds():
    # All values are made up for the test.
    text = " ".join(f"user{i}@mail.com +1 743 555 {i % 10_000:04d}" for i in range(50_000))
    start = time.monotonic()
    assert len(pseudonyms.pseudonymise(text, b"k")[1]) == 100_000
    assert time.monotonic() - start < 60


def test_the_key_comes_from_the_job(spark):
    docs = spark.createDataFrame([(1, "call +1 743 555 3824")], "doc_id long, text string")  # a made-up number
    hidden = lambda: pseudonyms.hide_personal_data(docs).first()["text"]
    assert len({hidden() for _ in range(3)}) > 1
    spark.conf.set(pseudonyms.KEY_SETTING, "k")
    try:
        assert hidden() == hidden() == pseudonyms.pseudonymise("call +1 743 555 3824", b"k")[0]
    finally:
        spark.conf.unset(pseudonyms.KEY_SETTING)


def test_ways_to_write_a_phone_number_stay_linked():
    # The numbers are made up for the test.
    for ways in (["06 12 34 56 78", "+33 6 12 34 56 78", "0033 612345678"], ["030 123456", "+49 30 123456", "+49 (0)30 123456"]):
        assert len({re.sub(r"\D", "", pseudonyms.pseudonymise(w, b"k")[0])[-8:] for w in ways}) == 1


def test_sketches_estimate_and_merge(spark):
    words = [f"w{i}" for i in range(1000)]
    rows = [(0, " ".join(words)), (1, " ".join(words[:500])), (2, " ".join(words[496:])), (3, None), (4, "few words"), (5, "")]
    s = {r["i"]: r["s"] for r in spark.createDataFrame(rows, "i int, t string").select("i", sketches.sketch(F.col("t")).alias("s")).collect()}
    pair = spark.createDataFrame([(s[0], s[1], s[2], s[3], s[5])], "a array<long>, b array<long>, c array<long>, e array<long>, f array<long>")
    a, b, c, e, f = (F.col(x) for x in "abcef")
    r = pair.select(sketches.resemblance(a, b).alias("half"), sketches.containment(b, a).alias("inside"), sketches.distinct_shingles(a).alias("n"),
                    sketches.resemblance(e, f).alias("none"), sketches.resemblance(a, e).alias("apart"), (sketches.merged(b, c) == a).alias("whole")).first()
    assert abs(r["half"] - 0.5) < 0.2 and r["inside"] > 0.7 and 600 < r["n"] < 1500
    assert r["none"] == 1 and r["apart"] == 0 and r["whole"] and len(s[4]) == 1 and s[3] == []
    parts = spark.createDataFrame([("x", s[1]), ("x", s[2]), ("x", s[2])], "k string, s array<long>")
    assert sketches.merge_sketches(parts, ["k"], "s").first()["s"] == s[0]


def test_mix_meets_targets_and_repeats_exactly(spark, docs, empty):
    rows = [(i, "w " * (1 + i % 50), None, ["a", "b", None][min(i % 10, 2)], 0, "", "", 0) for i in range(3000)]
    many = spark.createDataFrame(rows, SCHEMA)
    size = Counter()
    for r in rows:
        size[r[3]] += 1 + r[0] % 50
    targets = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(list(size.items()), "source string, source_size long"), mixing.rotating_weights(many)).collect()}
    assert targets["b"] == 3 * size["b"] and sum(targets.values()) == pytest.approx(sum(size.values()))
    assert targets["a"] == pytest.approx(min(3 * size["a"], (sum(size.values()) - targets["b"]) / 4))
    mixed = mixing.mix_documents(many)
    taken = Counter()
    for r in mixed.collect():
        taken[r["source"]] += len(r["text"].split())
    assert all(abs(taken[s] - t) <= 50 for s, t in targets.items())
    assert mixed.columns == many.columns and max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 3
    assert mixing.mix_documents(many).exceptAll(mixed).count() == 0
    assert mixing.mix_documents(docs).count() > 0 and mixing.mix_documents(empty).count() == 0


def test_mix_prefers_documents_of_given_quality(spark):
    good = F.col("id") % 2 == 0
    one = F.lit(10).cast("int")
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same words").alias("text"), F.when(F.col("id") < 1000, "a").otherwise("b").alias("source"),
                                    F.when(good, 0.9).when(F.col("id") % 4 == 1, 0.1).alias("score"), one.alias("n_chars"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    taken = mixing.mix_documents(docs, weights, F.col("score")).filter("source = 'b'").groupBy("score").count().collect()
    n = {r["score"]: r["count"] for r in taken}
    assert sum(n.values()) == 2000 and n[0.9] > 1350 and n[0.1] > 10 * n.get(None, 0)


def test_quality_model_on_held_out_rows(spark, docs, empty):
    rng = random.Random(3)
    rows = [(i, _prose(rng, 80) if i % 3 else "### $$$ " + _prose(rng, 20).upper()) for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (1000, 0), (5, None)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(texts, labels)
    scored, name = quality_model.score_quality(texts, model)
    wrong = [r["doc_id"] for r in scored.collect() if r["doc_id"] >= 400 and (r[name] >= 0.5) != (r["doc_id"] % 3 > 0)]
    assert len(wrong) <= 4
    scored, name = quality_model.score_quality(docs, model)
    assert name not in docs.columns and all(0 <= r[name] <= 1 for r in scored.collect())
    assert quality_model.score_quality(empty, quality_model.fit_quality_model(empty, labels))[0].count() == 0
