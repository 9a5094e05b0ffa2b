"""Corpus operators against brute-force versions, round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import os
import random
import re
import struct
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from pixledger.llm import bpe, decontamination, html_text, language, licenses, pii, quality, simhash, vector_search, warc
from pixledger.llm.components import connected_components

# Made up for these tests: odd texts with nulls, repeats, long runs, marks and invented personal data.
ODD = [None, "", "   ", "one", "Mit License mit license", "a@b.c_d@e.f x@y@z.com a@b.c..d", "1.2.3.4.5.6.7.8 300.1.1.1", "Σίσυφος ΟΔΟΣ <|endoftext|> it's",
       "4111 1111-1111 1111 and 4111  1111 1111 1111", "+1 (555) 010-9999. +12", "é 漢字 👍 a@b.co", "9" * 3000, "word " * 5000, "word " * 5000, "x" * 20_000]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumn("score", F.lit("clash"))


def brute_spans(text: str) -> list[tuple]:
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")), "card": 13 <= len(digits) <= 19 and luhn,
                    "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_personal_data_as_by_plain_patterns(odd):
    for row in pii.find_pii(odd).collect():
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in pii.BASE_KINDS] == brute_spans(ODD[row.doc_id] or "")


def test_checksums_context_and_redaction(spark):
    text = "IBAN DE89370400440532013000, bad DE88370400440532013000, cpf 529.982.247-25, 078-05-1120"
    docs = spark.createDataFrame([(1, text), (2, "my ssn: 078-05-1120"), (3, None)], "id int, text string")
    made = docs.select("id", pii.redact(F.col("text"), pii.pii_spans(F.col("text"))).alias("text"))
    assert {r.id: r.text for r in made.collect()} == {
        1: "IBAN [IBAN], bad DE88370400440532013000, cpf [CPF], 078-05-1120", 2: "my ssn: [SSN]", 3: None}


def test_ibans_end_at_their_countrys_length(spark):
    # Published sample numbers in made-up sentences.
    cases = {"DE89370400440532013000 BIC COBADEFFXXX": [(0, 22)], "to DE89 3704 0044 0532 0130 00 EUR 500": [(3, 30)],
             "GB29 NWBK 6016 1331 9268 19 NO93 8601 1117 947 7": [(0, 27), (28, 46)], "DE89370400440532013000X": [], "DE89 3704 0044 0532": []}
    docs = spark.createDataFrame(list(enumerate(cases)), "id long, text string")
    found = {r.id: [(s.start, s.end) for s in r.spans if s.kind == "iban"] for r in pii.find_pii(docs).collect()}
    assert found == dict(enumerate(cases.values()))


def test_many_spans_in_one_text_take_time_in_proportion(spark):
    rng = random.Random(4)
    invented = ["a{}@b{}.com", "10.0.{}.7", "+55 11 98{}00 1234", "4111 1111 1111 1111 ({})", "word {} \uffff"]
    text = " ".join(rng.choice(invented).format(*[rng.randrange(10, 99)] * 2) for _ in range(40_000)) + " 4\uffff111111111111111 end"
    docs = spark.createDataFrame([(1, text)], "id long, text string")
    started = time.monotonic()
    row = docs.select(pii.pii_spans(F.col("text")).alias("spans"), pii.redact(F.col("text"), pii.pii_spans(F.col("text"))).alias("text")).first()
    assert time.monotonic() - started < 60
    found = brute_spans(text)
    assert len(found) > 25_000 and [(s.kind, s.start, s.end) for s in row.spans if s.kind in pii.BASE_KINDS] == found
    at, out = 0, []
    for start, end, kind in sorted((s.start, s.end, s.kind) for s in row.spans):
        out += [text[at:start], f"[{kind.upper()}]"] if start >= at else []
        at = max(at, end)
    assert row.text == "".join(out) + text[at:]


def test_tokens_as_by_the_library_and_back(odd):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for row in bpe.encode_and_decode(odd).collect():
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == struct.pack(f"<{len(ids)}I", *ids)
        assert row.text == library.decode(ids, skip_special_tokens=False)


def brute_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(odd):
    rows = {r.doc_id: r for r in simhash.near_duplicates(odd).collect()}
    prints = {k: brute_fingerprint(t or "") for k, t in enumerate(ODD)}
    assert {k: r.fingerprint % 2**64 for k, r in rows.items()} == prints
    for k, row in rows.items():
        near = [j for j in prints if (prints[j] ^ prints[k]).bit_count() <= 3]
        assert rows[min(near)].component_id == row.component_id <= min(near)


@pytest.mark.parametrize("block", [4, 2048])
def test_links_join_all_close_fingerprints(spark, block):
    rng = random.Random(5)
    codes = {rng.getrandbits(64) for _ in range(100)}
    codes |= {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in list(codes) for _ in range(4)}
    signed = [int(np.uint64(c).astype(np.int64)) for c in codes]
    links = simhash.similar_fingerprints(spark.createDataFrame([(c,) for c in signed], "code long"), 3, block)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    for a in signed:
        for b in signed:
            if ((a ^ b) % 2**64).bit_count() <= 3:
                assert roots.get(a, a) == roots.get(b, b)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)}


def test_licences_need_their_phrase_in_order(spark):
    texts = ["Released under the MIT License.", "license mit", "GNU general public\nlicense, version 3; general public license", None,
             "Permission is hereby granted, free of charge, to any person obtaining a copy of the software"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).orderBy("id").collect()
    assert [r.n_words for r in rows] == [5, 2, 9, 0, 16]
    assert [sorted({(m.label, m.start) for m in r.matches}) for r in rows] == [
        [("mit", 3)], [], [("gpl", 1), ("gpl", 6), ("gpl-3.0", 0)], [], [("mit", 0)]]


def test_leaks_survive_edits_and_other_texts_stay_clean(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    item = [word() for _ in range(40)]
    edited = [word() if k % 9 == 4 else w for k, w in enumerate(item)]
    other = [word() for _ in range(200)]
    texts = [" ".join(other + item + other), " ".join(other + edited), " ".join(other), " ".join(item[:12] + other), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item).upper()), (8, "too short"), (9, None)], "item long, text string")
    found = {r.id: (r.item_id, round(r.score, 2)) for r in decontamination.find_leaks(docs, bench).collect()}
    assert set(found) == {0, 1} and found[0] == (7, 1.0) and 0.6 <= found[1][1] < 1
    assert decontamination.find_leaks(docs, bench.where("item > 7")).count() == 0


def test_leaks_are_found_wherever_the_edits_fall(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [[word() for _ in range(size)] for size in (16, 24, 40, 59)]
    cases = [(n, every, first) for n in range(len(items)) for every in (5, 6, 7, 8) for first in range(every)]
    texts = [" ".join(word() if k % every == first else w for k, w in enumerate(items[n])) for n, every, first in cases]
    whole = [" ".join(item) for item in items]  # exact copies elsewhere make no difference
    docs = spark.createDataFrame(list(enumerate(texts + whole)), "id long, text string")
    bench = spark.createDataFrame(list(enumerate(whole)), "item long, text string")
    found = {(r.id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(k, n) for k, (n, *_) in enumerate(cases)} | {(len(texts) + n, n) for n in range(len(items))}


def test_a_passage_of_a_long_item_scores_its_share(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    item, other = [word() for _ in range(200)], [word() for _ in range(300)]
    texts = [other[:70] + item[90:140] + other[70:], other + item[90:110], item[100:] + other + item]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item long, text string")
    assert sorted(map(tuple, decontamination.find_leaks(docs, bench).collect())) == [(0, 1, 0.25, 70, 119, 200), (2, 1, 1.0, 400, 599, 200)]


def test_short_items_and_scripts_without_spaces_are_searched(spark):
    items = ["Forty two", "床前明月光疑是地上霜举头望明月低头思故乡", "สวัสดีชาวโลก", "は", "..."]
    texts = ["it is forty-two, they say", "forty or two", "他说床前明月光，疑是地上霜。举头看明月，低头思故乡！", "และสวัสดีชาวโลกครับ", "明日は雨", "..."]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item long, text string")
    found = {(r.id, r.item_id): r.score for r in decontamination.find_leaks(docs, bench).collect()}
    assert set(found) == {(0, 0), (2, 1), (3, 2), (4, 3)} and found[0, 0] == found[3, 2] == found[4, 3] == 1


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    say = lambda parts: " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(60))
    kinds = {"aa": ["the", "ing", "ou", "er"], "bb": ["que", "ión", "ña", "os"]}
    rows = [(say(parts), lang) for lang, parts in kinds.items() for _ in range(20)]
    learned = language.learn_languages(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    tests = [(k, say(kinds["aa" if k % 2 else "bb"])) for k in range(20)] + [(20, None), (21, "12 !?")]
    found = {r.id: r.lang_pred for r in language.identify_language(spark.createDataFrame(tests, "id long, text string"), learned).collect()}
    assert found == {k: "aa" if k % 2 else "bb" for k in range(20)} | {20: "und", 21: "und"}
    assert {r.lang_pred for r in language.identify_language(spark.createDataFrame(tests, "id long, text string"), {}).collect()} == {"und"}


def test_texts_without_letters_take_nothing_from_the_next(spark):
    learned = language.learn_languages(spark.createDataFrame([("the other thing", "aa"), ("que la niña", "bb")], "text string, lang string"))
    texts = [None, "the thing", "", "que niña", "12 !?", "other", "a", None, "la"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    found = {r.id: (r.lang_pred, r.score > 0) for r in language.identify_language(docs, learned).collect()}
    assert {k for k, (lang, _) in found.items() if lang == "und"} == {0, 2, 4, 7} == {k for k, (_, scored) in found.items() if not scored}
    alone = language.trigram_profiles(["the thing"], np.zeros(1, np.int64), 1)
    assert (language.trigram_profiles(texts, np.arange(len(texts)), len(texts))[1] == alone[0]).all()


def test_page_labels_on_held_out_layouts():
    rng, model, right, total = random.Random(99), html_text.trained_model(), 0, 0
    for _ in range(100):
        page = list(html_text.blocks(html_text.compose_page(rng)))
        right += sum(a == b[3] for a, b in zip(model.decode(html_text.features(page)), page, strict=True))
        total += len(page)
    assert right / total > 0.97
    page = ("<nav><a href='>'>Home</a></nav><article><h1>A &amp; B</h1><p>First  line,\n<b>bold.<p>Second line of it.</article>"
            "<script>if (a<b) '</p>'</script><footer>&copy; 2024</footer>")
    assert html_text.main_text(page, model) == "A & B\nFirst line, bold.\nSecond line of it."
    assert html_text.main_text("", model) == ""


def test_no_page_text_is_lost_behind_odd_elements():
    model, said = html_text.trained_model(), "A made-up sentence, the only one on its page, says little."
    for page in (said, f"<p>{said}", f"<article><p>{said}</p></article>", f"<html><body><div>{said}</div></body></html>",
                 f"<article><svg class='i'/><p>{said}</p></article>", f"<article><p><svg><text>x</text></svg>{said}</p></article>",
                 f"<article><object-card>{said}</object-card></article>", f"<article><select><p>{said}</p></article>",
                 f"<article><script-note>{said}</script-note></article>"):
        assert html_text.main_text(page, model) == said, page
    started = time.monotonic()
    html_text.main_text("<div>" * 20_000 + "x</p>" * 20_000 + "<button>x" * 20_000, model)
    assert time.monotonic() - started < 20


def test_archives_round_trip_over_split_files(spark, tmp_path):
    rng = random.Random(2)
    body = lambda: rng.randbytes(3000)
    same = body()
    pages = [(k, f"http://a/{k}", body()) for k in range(60)] + [(k, None, same) for k in (60, 61, 62)] + [(63, "u", None), (64, "u", b"hi"), (65, "v", b"hi")]
    pages.append((66, "w", bytes(17 << 20)))
    warc.write_archives(spark.createDataFrame(pages, "id long, url string, html binary").repartition(3), str(tmp_path / "a"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = {int(r.record_id): r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {k: r.payload for k, r in rows.items() if r.type == "response"} == {k: h or b"" for k, _, h in pages if k not in (61, 62)}
    assert {k: (r.refers_to, r.payload_bytes) for k, r in rows.items() if r.type == "revisit"} == {61: ("60", 3000), 62: ("60", 3000)}


def test_pieces_of_one_record_are_joined():
    member = warc.pack_record({"id": 1, "uri": "u", "payload": b"x" * 50, "refers_to": None, "digest": "d", "size": 50})[3:]
    split = [(("f", 0, 0, 0), member[:40]), (("f", 0, 0, 1), member[43:])]
    assert [kind for kind, *_ in warc._records(iter(split))] == ["piece", "piece"]
    assert [kind for kind, *_ in warc._records(iter([(("f", 0, 0, 0), member), (("f", 0, 0, 1), b"junk")]))] == ["record", "piece"]


@pytest.mark.parametrize("part_rows", [100, 32_768])
def test_vector_search_is_exact(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_search, "PART_ROWS", part_rows)
    rng = np.random.default_rng(4)
    rows = [(k, rng.integers(-9, 9, 6).tolist()) for k in range(700)] + [(700, [1, 2]), (701, None)]
    vectors = spark.createDataFrame(rows, "id long, v array<long>")
    found = vector_search.top_k(vectors, vectors.where("id % 50 = 0"), 5).collect()
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1] or [], rows[b][1] or []))
    want = {(q, n + 1, -k, s) for q in range(0, 701, 50) for n, (s, k) in enumerate(
        sorted(((score(q, k), -k) for k in range(702) if k != q), reverse=True)[:5])}
    assert {tuple(r) for r in found} == want
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_quality_model_marks_junk_and_keeps_prose(spark):
    rng = random.Random(6)
    prose = lambda: " ".join(rng.choice("the quick brown fox jumps over lazy dogs while many birds sing".split()) for _ in range(80))
    junk = lambda: "".join(rng.choice("#$%&/()=?@<>{}") for _ in range(400))
    rows = [(k, prose(), "en" if k % 2 else None) for k in range(120)] + [(k, junk(), "en") for k in range(120, 130)] + [(130, None, "en"), (131, "", "xx")]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    kept = {r.id: r.keep for r in quality.score_quality(docs, docs.where("id < 90").select("id")).collect()}
    assert len(kept) == 132 and not any(kept[k] for k in range(120, 132))
    assert sum(kept[k] for k in range(120)) >= 117


def test_gram_probabilities_sum_to_one(spark):
    """Over all next bytes of a context, with those never seen after it, the smoothed probabilities make 1."""
    known = [int.from_bytes(b"abab" + bytes([c])) for c in range(256)]
    counts = spark.createDataFrame([(g, {97: 5, 98: 2, 99: 1}.get(g & 255, 0)) for g in known], "gram long, n long")
    costs = quality.gram_costs(counts).collect()
    assert sum(np.exp(-r.cost) for r in costs) == pytest.approx(1)


def test_corpus_takes_the_predicted_language(spark):
    rows = [(k, "the other thing there", "en") for k in range(9)] + [(k, "que la niña pequeña", "es") for k in range(9, 18)] + [(18, "que la niña pequeña", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.identified(spark, docs, "").collect()}
    assert found == {k: "en" if k < 9 else "es" for k in range(19)}


def test_corpus_keeps_one_of_each_text_with_missing_and_repeated_ids(spark, tmp_path):
    rng = random.Random(4)
    a, b, c, d, leak = (" ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(30)) for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (1, b), (None, b), (None, c), (None, c), (None, d), (None, leak), (1, leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.deduplicated(spark, docs, "")
    order = lambda found: sorted(found, key=str)
    assert order(map(tuple, kept.collect())) == order([(1, a), (1, b), (None, c), (None, d), (1, leak)])
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.decontaminated(spark, docs, str(tmp_path))
    assert order(map(tuple, clean.collect())) == order(rows[:-2])


def test_corpus_stages_keep_columns_of_any_name(spark, tmp_path):
    rows = [(k, text, "en", 0, k, "kept", f"d{k}", 1.5) for k, text in enumerate(["write to a@b.com now", "something else to read", None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, row long, spans string, doc string, hash double")
    spark.createDataFrame([(1, "a benchmark item that no document here holds")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = {r.doc_id: r for r in stage(spark, docs, str(tmp_path)).select("*").collect()}
        assert made and all(r.asDict().keys() == set(docs.columns) and tuple(r)[4:] == rows[k][4:] for k, r in made.items()), name
    assert made[0].text == "write to [EMAIL] now" and made[0].n_chars == 20 and made[2].text is None
    assert corpus_pipeline.tokenized(spark, docs, "").count() == 4
