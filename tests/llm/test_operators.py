"""The corpus operators against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartwheel.llm import (
    language, mixing, pieces, prefix_forest, rans, secrets, simhash, suffix_dedup, threshold_search, token_files, warc)
from cartwheel.llm.common import new_folder, stored

DOCS = "doc_id long, text string, lang string, source string, code long"  # code clashes with an operator's own column
EN, DE = "the house and the river of that town ", "das haus und der fluss einer stadt nicht "


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(1)
    words = lambda source, n: " ".join(r.choice(source.split()) for _ in range(n))
    rows = [(i, words(EN if i % 2 else DE, r.randint(3, 90)), "en" if i % 2 else "de", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100, None, None, None, 1), (101, "", "en", None, 1), (102, "12 34!", "en", "s1", 1), (None, EN * 3, "en", "s1", 1),
             (103, rows[5][1], "en", "s1", 1), (103, rows[5][1], "en", "s1", 1), (104, EN * 3000, "en", "s2", 1),
             (105, "日本 Ünï\x00 <|endoftext|> x", None, "s2", 1)]
    return spark.createDataFrame(rows, DOCS)


def test_language(spark, docs):
    dictionaries = language.fit_dictionaries(docs)
    assert sorted(dictionaries) == ["de", "en"]
    rows = docs.select("doc_id", "text", "lang", language.predict_language("text", dictionaries).alias("p")).collect()
    for r in rows:
        if not re.search(r"[^\W\d_]", r.text or ""):
            assert (r.p.lang, r.p.score, r.p.accepted) == ("und", 0.0, False)
        elif r.lang:
            assert r.p.lang == r.lang and 0 <= r.p.score <= 1
    assert language.fit_dictionaries(docs.limit(0)) == {}


def test_archives(spark):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    html = {1: "a", 2: "a", 3: None, 4: "", 5: f"x{fake}y", 6: fake * 3, 7: "ü" * 9, 8: fake[10:], 9: "WARC/1.1\r\n", 10: "a",
            # Made-up records whose lengths lead to themselves, backwards and nowhere.
            11: "WARC/1.1\r\nContent-Length: -37\r\n\r\n", 12: "x" * 500 + "WARC/1.1\r\nContent-Length: -400\r\n\r\n",
            13: "WARC/1.1\r\nContent-Length: 99999999999\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"}
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i}", h) for i, h in html.items()],
                                  "page_id long, url string, html string").coalesce(1)
    path = new_folder(spark)
    warc.write_archives(pages, path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert sorted(got) == sorted(html)
    for i, h in html.items():
        data = (h or "").encode()
        largest = max(j for j, other in html.items() if (other or "") == (h or ""))
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == largest else ("revisit", largest))


def test_archives_keep_split_payloads_when_files_are_packed_anew(spark, monkeypatch):
    pages = spark.createDataFrame([(i, None, f"{i} WARC/1.1\r\n {i}") for i in range(40)], "page_id long, url string, html string")
    path, packing = new_folder(spark), "spark.sql.files.minPartitionNum"
    warc.write_archives(pages.repartition(6), path)
    calls = iter(range(100))

    def stored_and_repacked(df):
        spark.conf.set(packing, "100" if next(calls) == 0 else "1")
        return stored(df)

    monkeypatch.setattr(warc, "stored", stored_and_repacked)
    try:
        assert sorted(r.page_id for r in warc.read_archives(spark, path).collect()) == list(range(40))
    finally:
        spark.conf.unset(packing)


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(2)
    rows = [(i, r.normal(size=6).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)] + [(400, None), (401, [1.0, None] * 3), (402, [float("nan")] * 6), (403, [0.0] * 6)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), [r for r in rows if r[0] < 400 or r[0] == 403]


def expected_hits(ids, scores, own):
    return sorted(((-s, i) for i, s in zip(ids, scores) if i != own))[:5]


def test_exact_search(vectors):
    table, rows = vectors
    ids, whole = [i for i, _ in rows], np.floor(np.array([v for _, v in rows]) * 256)
    got = threshold_search.exact_inner_product(table, F.col("vec_id") % 10 == 7).collect()
    for own in (i for i in ids if i % 10 == 7):
        hits = sorted((r.rank, -r.score, r.vec_id) for r in got if r.query_id == own)
        assert [h[1:] for h in hits] == expected_hits(ids, (whole @ whole[ids.index(own)]).tolist(), own)


def test_forest_finds_most(vectors):
    table, rows = vectors
    rows = [r for r in rows if r[0] != 403]
    ids, units = [i for i, _ in rows], np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    got = prefix_forest.nearest_by_cosine(table, F.col("vec_id") % 10 == 3, candidates=1500).collect()
    found = total = 0
    for own in (i for i in ids if i % 10 == 3):
        best = {i for _, i in expected_hits(ids, (units @ units[ids.index(own)]).round(12).tolist(), own)}
        found += len(best & {r.vec_id for r in got if r.query_id == own})
        total += 5
    assert found / total >= 0.9


@pytest.mark.parametrize("sort_bytes", [suffix_dedup.SORT_BYTES, 3000])
def test_repeats_are_removed(spark, monkeypatch, sort_bytes):
    monkeypatch.setattr(suffix_dedup, "SORT_BYTES", sort_bytes)
    r = random.Random(3)
    noise = lambda n: "".join(r.choice("abé \n") for _ in range(n))
    shared, texts = noise(600), [None, "", "a" * 399, "b" * 400, "c" * 1000, noise(900)]
    texts += [noise(r.randint(0, 300)) + shared[r.randint(0, 150):r.randint(450, 600)] + noise(200) for _ in range(30)]
    texts += [texts[5], texts[5][:700] + "!" + texts[5][100:]]
    got = {r.doc_id: r for r in suffix_dedup.without_repeats(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    for n, d in enumerate(data):
        gone = np.zeros(len(d) + 1, int)
        for i in range(len(d) - 399):
            if counts[d[i:i + 400]] > 1:
                gone[i:i + 400] = 1
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert (got[n].n_bytes, got[n].n_removed, got[n].n_spans) == (len(d), gone.sum(), (np.diff(gone, prepend=0) > 0).sum())
        assert got[n].kept == kept and got[n].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_texts_that_collide_in_the_anchor_hash_stay(spark):
    """Thue-Morse sequences and their complements agree in every polynomial hash modulo a power of two."""
    bits = [bin(i).count("1") % 2 for i in range(256)]
    a, b = ("".join(pair[x] for x in bits) for pair in ("dc", "cd"))
    power = suffix_dedup.Powers()
    r = random.Random(1)
    while True:  # the middle must hold the smallest hash, so that both texts have the same anchor
        middle = "".join(r.choice("efghijklmnop") for _ in range(128))
        texts = ["0123456789abcdef" + x + middle + y + "0123456789abcdef" for x, y in ((a, b), (b, a))]
        cuts = [suffix_dedup.stretches(np.frombuffer(t.encode(), np.uint8), power, 400, 128) for t in texts]
        if all((c[2] + c[4] == 272).all() for c in cuts):
            break
    assert (cuts[0][0] == cuts[1][0]).all() and (cuts[0][1] != cuts[1][1]).any()
    got = suffix_dedup.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.n_removed for r in got] == [0, 0]


def test_two_stage_order():
    text = np.frombuffer(b"mississippi_mmmiiissss_banana", np.uint8)
    data = text.tobytes()
    assert suffix_dedup.suffix_order(text, 40).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_simhash_groups(spark, docs):
    codes = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower() if (r.text or "").isascii() else r.text.replace("U", "u"))
        joined = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in joined]
        codes[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id != 105:
            assert r.fingerprint % 2 ** 64 == codes[r.doc_id]
    assert {r.component_id for r in got if r.doc_id in (5, 103)} == {5}
    assert {r.component_id for r in got if r.doc_id in (100, 101)} == {100}


def test_near_links_connect_all_close_codes(spark):
    r = random.Random(4)
    codes = {r.getrandbits(64) for _ in range(200)}
    codes |= {c ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for c in list(codes) for _ in range(3)}
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    links = simhash.near_links(spark.createDataFrame([(signed(c),) for c in codes], "code long")).collect()
    ids = {signed(c): i for i, c in enumerate(sorted(codes))}
    order = np.array(sorted(codes), np.uint64)
    a, b = np.nonzero(np.bitwise_count(order[:, None] ^ order[None, :]) <= 2)
    from cartwheel.llm.common import min_labels
    expected = min_labels(len(order), a, b)
    got = min_labels(len(order), np.array([ids[x.a] for x in links]), np.array([ids[x.b] for x in links]))
    assert (got == expected).all()


def test_one_row_of_each_group_stays(spark):
    en, de = EN * 3, DE * 3
    rows = [(1, en), (1, en.upper()), (1, en), (2, en.title()), (1, de), (None, de.upper()), (None, "x y"), (None, "X Y")]
    left = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((str(r.doc_id), r.text.lower()) for r in left) == [("1", de), ("1", en), ("None", "x y")]


def test_stages_keep_extra_columns_with_any_name(spark, docs):
    extra = ["gone", "gone_hash", "coded", "piece_ids", "row", "h", "block", "p"]
    table = stored(docs.select("*", *[F.lit(7).alias(name) for name in extra]))
    for name, stage in corpus_pipeline.STAGES:
        left = stored(stage(spark, table, ""))
        assert left.columns == table.columns, name
        wrong = [c for c in extra if c != "piece_ids" and left.filter(F.col(c) != 7).count()]
        assert not wrong and left.count() > 0, name
    assert left.filter("text is null").select(F.size("piece_ids")).first()[0] == 0
    assert corpus_pipeline.one_of_each_group(spark, table.limit(0), "").count() == 0


def test_only_letters_count_as_letters(spark):
    texts = ["½ ² ① 12", "ª", "日", "_-_"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = frame.select(language.predict_language("text", {"en": EN.encode(), "de": DE.encode()})["lang"]).collect()
    assert [row[0] == "und" for row in found] == [True, False, False, True]


def test_mix(spark, docs):
    plan = mixing.Plan(block_words=4, shard_blocks=8)
    rows = mixing.mix_report(docs, plan).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_report(docs, plan).collect()))
    assert len(rows) == docs.count()
    by_target = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    for (size, target), taken in by_target.items():
        assert target <= 2 * size and abs(sum(taken) - target) <= max(8, 0.02 * target)
    mixed = mixing.mixed_documents(docs, plan)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in rows)
    assert mixing.mix_report(docs.limit(0), plan).count() == 0


def test_permutation_is_one(spark):
    for n in (1, 2, 7, 100):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3))).collect()
        assert sorted(r[0] for r in got) == list(range(n))


def test_secrets(spark):
    # All credentials here are made up for the test.
    texts = [f'note password="q{i}x8Kz71aB{i}" and key AKIA{"A1B2" * 4} then {"0af3" * 7} done 1234567890' for i in range(30)]
    unseen = "a plain line with z9Yx8Wv7Ut6Sr5Qp4On3Ml2K in it"
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "", unseen, "Tel 555 1234"])], "doc_id long, text string")
    field = secrets.fit_field(docs.filter("doc_id <> 32"))
    rows = {r.doc_id: r.s for r in docs.select("doc_id", secrets.secret_spans("text", field).alias("s")).collect()}
    assert (rows[0].n_assign, rows[0].n_access, rows[0].n_hex) == (1, 1, 1)
    assert rows[30].spans == rows[31].spans == rows[33].spans == "" and rows[30].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[32].spans == f"crf:18:{unseen.index(' in it')}"
    clean = docs.select(secrets.without_secrets("text", field).alias("t")).collect()
    assert clean[32].t == "a plain line with [secret] in it" and clean[30].t is None


def test_secrets_without_digit_or_pattern(spark, docs):
    # All credentials here are made up for the test.
    field = secrets.fit_field(docs)
    for before, secret, after in [("the river ", "QmzKxWvTrPlNbHgFdSaJyCuEoXqZ", " and the town"),
                                  ("Authorization: Bearer ", "kqzvxwjhtrpmlxdfgbnqzkvw", " of the house"),
                                  ('passphrase: "', "river town house stadt", '" and the house')]:
        assert secrets.all_spans(before + secret + after, field) == [(len(before), 3, len(before + secret))]
    assert not any(secrets.all_spans(r.text or "", field) for r in docs.collect())


def test_skipped_tokens_are_outside_in_the_best_tags():
    r = np.random.default_rng(8)
    for _ in range(200):
        field = secrets.Field(np.zeros((secrets.FEATURES, 3)), r.normal(size=(3, 3)), np.zeros(0))
        here, fresh = r.normal(size=(30, 3)) + [2, 0, 0], r.random(30) < 0.2
        fresh[0], found = True, [0] * 30
        for first, tags in field.secret_runs(here, fresh):
            found[first:first + len(tags)] = tags
        cuts = [*np.flatnonzero(fresh), 30]
        assert found == [tag for a, b in zip(cuts, cuts[1:]) for tag in field.decode(here[a:b])]


def test_token_files(spark, docs):
    path, name = new_folder(spark), tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(docs, path, name, end_id=2, files=3)
    got = sorted(token_files.read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    tokenizer, start = Tokenizer.from_file(name), 0
    for r, doc in zip(got, order, strict=True):
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (doc.doc_id, start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packed_ids():
    r = np.random.default_rng(6)
    for ids in (np.zeros(0), np.zeros(5), r.integers(0, 2 ** 32, 300), r.zipf(1.5, 600_000) % 50_000):
        ids = ids.astype(np.uint32)
        packed = rans.pack(ids)
        assert (rans.unpack(packed) == ids).all()
    assert (rans.unpack(packed, range(1, 2)) == ids[rans.BLOCK_IDS:]).all()
    with pytest.raises(rans.CorruptBlock):
        rans.unpack(packed[:-4] + b"\x01\x02\x03\x04")


def test_pieces(spark, docs):
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    r = random.Random(7)
    odd = ["".join(r.choice("ab eéth'\n.,1 日▁") for _ in range(r.randint(0, 50))) for _ in range(300)]
    table = docs.select("text").unionByName(spark.createDataFrame([(t,) for t in odd], "text string"))
    for row in table.select("text", pieces.piece_ids("text", model).alias("p")).collect():
        assert row.p.ids == processor.encode(row.text or "")
        assert row.p.decoded_same == ("▁" not in (row.text or ""))
