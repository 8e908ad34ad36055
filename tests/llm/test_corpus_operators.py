"""Corpus operators against plain Python, on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import zstandard

from jobsift.llm import licence_templates, licences, near_duplicates, neighbours, packing, piece_dropout, quality_rules, repeated_passages, toxicity, url_filters
from jobsift.llm.suffix_array import same_prefix, suffix_order
from jobsift.llm.text_arrays import SpanHash
from jobsift.llm.token_files import TokenFileReader, read_token_files, write_token_files
from jobsift.llm.tokens import PieceEncoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "tab\tand  two   spaces\r\nnext\n\nline ", "é́ 日本 語 🎉 x", "word " * 300, "a\nb\na\n \nb b"]
SCHEMA = "doc_id long, text string, lang string, n_words string, doc string"  # the last two clash with names inside the operators


def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 200))) + "." for _ in range(25)]
    near = [t.replace(t.split()[9], "changed", 1) for t in base[:8]]
    shared = [base[k][:150] + " " + base[k + 1] for k in range(10, 14)]
    return [*ODD, *base, *near, *shared, base[0], base[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "en" if i % 5 else None, "x", "y") for i, t in enumerate(texts())], SCHEMA)


def test_suffix_order():
    rng = np.random.default_rng(1)
    for n in range(1, 60):
        s = rng.integers(1, 3, n).astype(np.uint8)
        order = suffix_order(s)
        assert order.tolist() == sorted(range(n), key=lambda i: bytes(s[i:]))
        starts = [bytes(s[i:i + 8]) for i in order]
        assert same_prefix(s, order, 8).tolist() == [a == b and len(a) == len(b) == 8 for a, b in zip(starts[:-1], starts[1:], strict=True)]


def test_regular_texts_have_their_own_hashes():
    word = b"a"
    for _ in range(12):
        word += word.translate(bytes.maketrans(b"ab", b"ba"))
    other = word.translate(bytes.maketrans(b"ab", b"ba"))
    data = np.frombuffer(word + other + word, np.uint8)
    n = len(word)
    one, two, three = SpanHash(data)(np.array([0, n, 2 * n]), np.array([n, 2 * n, 3 * n]))
    assert one == three != two
    spans = [(a, b) for a in range(40) for b in range(a + 1, 60)]
    hashes = SpanHash(data)(*np.array(spans).T)
    assert len(set(hashes.tolist())) == len({word[a:b] for a, b in spans})


def check_repeats(rows, kept_texts: dict[int, str | None]) -> None:
    """Every string of 50 bytes that also starts in a text with a smaller id is gone, and nothing else."""
    got = {r.doc.doc_id: r for r in rows}
    seen: dict[bytes, int] = {}
    for k, text in sorted(kept_texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if seen.setdefault(data[s:s + 50], k) < k:
                gone[s:s + 50] = b"\1" * 50
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        row = got[k]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(left).digest()


def test_repeated_passages(docs):
    check_repeats(repeated_passages.cut_repeats(docs).collect(), {k * 3: t for k, t in enumerate(texts())})
    assert repeated_passages.without_repeats(docs).columns == docs.columns


@pytest.mark.parametrize("crowd", [0, 3000])
def test_repeated_passages_behind_one_footer(spark, crowd):
    """Grams in many different runs are dealt out by longer grams, down to single strings."""
    rng = random.Random(5)
    footer = " All rights reserved by the made-up company of this test, in every country and for all time."
    rows = {k: "".join(rng.choices("abc ", k=rng.randint(0, 90))) + footer + rng.choice(["", " x", " Read on below."]) for k in range(400)}
    rows |= {400 + k: t for k, t in enumerate(texts())}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(5)
    check_repeats(repeated_passages.cut_repeats(docs, crowd=crowd).collect(), rows)


def test_near_duplicates(docs):
    sets = {}
    for k, text in enumerate(texts()):
        w = WORD.findall((text or "").lower())
        sets[k * 3] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), label[i]) for i in sets}


def test_quality_counts(docs, spark):
    labels = spark.createDataFrame([(0, 1), (3, None), (None, 0)], "doc_id long, quality int")
    for r in quality_rules.judge_quality(docs, labels).collect():
        text = texts()[r.doc_id // 3] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        repeated = set()
        for i in range(len(words) - 7):
            if sum(words[j:j + 8] == words[i:i + 8] for j in range(len(words) - 7)) > 1:
                repeated |= set(range(i, i + 8))
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.kept == (not r.base_failed)  # too few labels to certify any cutoff
    assert quality_rules.keep_good_documents(docs, labels).columns == docs.columns


def test_cutoffs_hold_their_risk():
    assert quality_rules.certified(0, 3000, 0.01, 0.01) and not quality_rules.certified(0, 100, 0.01, 0.01)
    assert not quality_rules.certified(30, 3000, 0.01, 0.01)
    counts = {("en", "symbols"): {0: (5000, 10), 40: (0, 300)}, ("de", "symbols"): {0: (20, 0), 40: (0, 30)}}
    assert list(quality_rules.choose_cutoffs(counts, quality_rules.RiskLimits())) == [("en", "symbols")]


def test_rare_languages_get_cutoffs(spark, caplog):
    def some(lang, n, quality, symbols, repeats, failed=False):
        return [(lang, quality, symbols, 0, 0, 0, repeats, failed)] * n

    rows = some("en", 2000, 1, 0, 0) + some("en", 30, 1, 0, 25) + some("en", 50, 0, 40, 0) + some("es", 297, 1, 0, 0) + some("es", 3, 1, 0, 90, True)
    rows += some("es", 30, 0, 40, 0) + some("es", 5, 0, 25, 20) + some("it", 100, 1, 0, 0) + some("it", 30, 0, 40, 0)
    measures = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], f"doc_id long, stratum string, quality int, {', '.join(f'{r} long' for r in quality_rules.RULES)}, base_failed boolean")
    cutoffs = quality_rules.fit_cutoffs(measures.drop("quality"), measures.select("doc_id", "quality"))
    assert cutoffs == {("en", "symbols"): 40, ("es", "symbols"): 25}
    assert "'it'" in caplog.text and "'es'" not in caplog.text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_are_the_librarys(name):
    encoder = PieceEncoder(tokenizer_file(name), most=50)
    for text in [*(t or "" for t in texts()), "İstanbul ΣΑΣ. it's 'll x\u00a0\ny <|endoftext|> ...\nq", "\n x", "a\n"]:
        ids = encoder.known.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text])[0] == np.array(ids, "<u4").tobytes()


def test_token_files(docs, spark, tmp_path):
    folder = str(tmp_path / "ids")
    manifest = write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), 2, folder).collect()
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.doc_id)
    encoder, start = PieceEncoder(tokenizer_file("byte_bpe_50k.json")), 0
    for r, text in zip(rows, texts(), strict=True):
        assert r.start == start and bytes(r.tokens) == encoder.encode([text or ""])[0] + b"\2\0\0\0"
        start += r.n_tokens
    one = [d for m in manifest for d in TokenFileReader(m.path).documents([27])]
    assert one == [(27, bytes(rows[9].tokens))]
    damaged = bytearray(open(manifest[0].path, "rb").read())
    damaged[12] ^= 1
    (tmp_path / "damaged").write_bytes(damaged)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(TokenFileReader(str(tmp_path / "damaged")).documents())


def test_packing(docs):
    pieces = sorted(packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 1, 256).collect(), key=lambda r: (r.sequence_id, r.offset))
    encoder, filled, joined = PieceEncoder(tokenizer_file("word_bpe_49k.json")), {}, {}
    for p in pieces:
        assert p.offset == filled.get(p.sequence_id, 0) and p.start == len(joined.get(p.doc_id, b"")) // 4
        filled[p.sequence_id] = p.offset + p.length
        joined[p.doc_id] = joined.get(p.doc_id, b"") + bytes(p.tokens)
    assert max(filled.values()) <= 256
    assert joined == {i * 3: encoder.encode([t or ""])[0] + b"\1\0\0\0" for i, t in enumerate(texts())}


def test_cheapest_cuts():
    rng = np.random.default_rng(2)
    for _ in range(30):
        points = np.concatenate([[0], np.cumsum(rng.integers(1, 8, 12))])
        price = rng.integers(0, 4, 13).astype(float)

        def cost(chain):
            sizes = np.diff(points[chain])
            return sum(0 if n in (2, 4, 8) else 16 - n for n in sizes) + price[chain[1:]].sum() if sizes.max() <= 16 else np.inf

        every = [[0, *(k for k in range(1, 12) if bits >> k & 1), 12] for bits in range(0, 4096, 2)]
        assert cost(packing.choose_cuts(points, price, 16)) == min(map(cost, every))


def test_piece_dropout(docs):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = piece_dropout.PieceCodec(model, 0, 1)
    for text in texts():
        assert np.frombuffer(plain.encode(text or ""), "<i4").tolist() == library.encode(text or "")
    rows = piece_dropout.encode_with_dropout(docs, model, rate=0.3).collect()
    assert len(rows) == len(texts()) and all(r.lossless for r in rows)
    assert any(bytes(r.tokens) != plain.encode(texts()[r.doc_id // 3] or "") for r in rows)


@pytest.fixture(scope="module")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_piece_dropout_varies_by_occurrence(piece_model):
    codec = piece_dropout.PieceCodec(piece_model, 0.1, 1)
    text = " ".join(["international"] * 500)
    ids = codec.encode(text, 7)
    assert codec.decode(ids) == text and ids == piece_dropout.PieceCodec(piece_model, 0.1, 1).encode(text, 7) != codec.encode(text, 8)
    cuts = {codec.encode("international", k) for k in range(500)}
    plain = piece_dropout.PieceCodec(piece_model, 0, 1).encode("international")
    assert len(cuts) > 10 and plain in cuts
    # Looked-up words are cut as by a fresh start with the same choices, also long ones.
    for word in ("▁international", "▁" + "abcdefghij" * 9):
        for skipped in (0, 1, 5, 6, 129):
            found, popped, _ = codec.encode_word(word, skipped)
            assert popped > piece_dropout.DRAWN or codec.encode_skipping(word, skipped, 3) == found
    long = "abcdefghij" * 9
    assert len({codec.encode(long, k) for k in range(50)}) > 40 and codec.decode(codec.encode(long)) == long


def test_piece_dropout_keeps_space_marks(piece_model):
    for rate in (0, 0.3):
        codec = piece_dropout.PieceCodec(piece_model, rate, 1)
        for text in ("load ▁▂▃▅▇ now", "▁", " ▁ ▁▁  a▁b "):
            assert codec.decode(codec.encode(text)) == text


def test_licences(spark):
    notice = licences.TEMPLATES["MIT"][2]
    rows = [(1, "some words\nReleased under the MIT license\nmore"), (2, None), (3, notice.replace(", ", ",\n")), (4, "licensed to nobody at all"), (4, "Licensed under CC BY-NC 4.0.")]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence or "") for r in got) == [(1, "MIT"), (2, ""), (3, "MIT"), (4, ""), (4, "CC-BY-NC-4.0")]


def test_licence_notices_within_lines(spark):
    short = "Released under the MIT License."
    rows = [
        (1, "This project is licensed under the MIT License."), (2, f"Copyright 2020 Foo. {short}"), (3, f"The tool sorts long lists of words by their last letter. {short} Have fun with it."),
        (4, f"{short} Some files differ.\nThese are licensed under CC BY 4.0. And so on."), (5, "The license of the tool is under review; the MIT staff decides."),
        (6, "Before the text. " + licences.TEMPLATES["MIT"][2] + " After the text."),
    ]
    got = {r.doc_id: (r.licence, r.notices) for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", 1), 2: ("MIT", 1), 3: ("MIT", 1), 4: ("CC-BY-4.0", 2), 5: (None, 0), 6: ("MIT", 1)}


def test_every_licence_of_a_text(spark):
    text = "The core is released under the MIT License. " + "Other words of this made-up text. " * 20 + "Some files are licensed under the Apache License, Version 2.0."
    row = licences.find_licences(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert {f.licence for f in row[0].licences} == {"MIT", "Apache-2.0"}
    assert (row[0].licence, row[0].dice) == tuple(row[0].licences[0])
    assert row[1].licences == []


def test_licence_versions(spark):
    wanted = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "The library is released under the GNU Lesser General Public License v2.1": "LGPL-2.1", "You may use it under the terms of the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0", "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
        "This work is licensed under a Creative Commons Attribution 1.0 License.": None, "The GNU General Public License, version 3, came out in 2007.": None,
        "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0", "Distributed under GPLv2": "GPL-2.0", "Licensed under the Foo": None, "It is licensed under the BSD 2-Clause License": "BSD-2-Clause",
        licence_templates.BSD_OPENING: "BSD", licence_templates.BSD_TWO: "BSD-2-Clause",
        f"{licence_templates.BSD_TWO} 3. {licence_templates.BSD_NAMES} {licence_templates.BSD_DISCLAIMER}": "BSD-3-Clause",
    }
    wanted |= {f"Some words before. {p.read_text()}": p.stem for p in licence_templates.TEXTS.glob("*.txt")}
    rows = list(enumerate(wanted))
    got = {r.doc_id: r.licence for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {text[:70]: got[k] for k, text in rows} == {text[:70]: name for text, name in wanted.items()}


def test_toxicity_chain(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        rows.append((i, " ".join(rng.choices(words, k=30) + ["Grumblix" + rng.choice("aeiou")] * toxic)))
        labels += [(i, int(toxic), 1)] * (i < 400)
    docs = spark.createDataFrame([*rows, (None, None), (700, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (5, None, 1)], "doc_id long, toxic int, quality int")
    kept = toxicity.keep_clean_documents(docs, labels, {"junk": "quality = 0", "toxic": "toxic = 1"})
    kept = {r.doc_id for r in kept.collect()}
    assert kept >= {None, 700, *(i for i in range(600) if i % 6)}  # no clean document goes
    assert len([i for i in kept if i and i < 600 and i % 6 == 0]) <= 3  # of 100, a third of them never labelled
    assert toxicity.keep_clean_documents(docs, labels.limit(0), {"toxic": "toxic = 1"}).count() == 602


def test_urls(spark):
    rows = [(1, "HTTP://WWW.Shop.org/a?x=/b"), (2, None), (3, "no host"), (4, "https://x.org#top"), (5, "s://shop.org/es/1")]
    rows += [(k, f"http://bad.net/spam/{k}") for k in range(100, 180)] + [(k, f"http://bad.net/news/{k}") for k in range(200, 500)]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "cast(if(url like '%spam%', 0, 1) as int) good")
    got = {r.page_id: r for r in url_filters.judge_urls(pages, {"org/": "allow", "shop.org/es/": "block"}).collect()}
    assert (got[1].host, got[1].path, got[1].rule) == ("www.shop.org", "/a", "org/")
    assert (got[2].host, got[3].path, got[4].path, got[4].rule) == ("", "", "", None)
    assert got[5].verdict == "block" and len(got) == len(rows)
    assert {got[k].verdict for k in range(100, 180)} == {"block"} and {got[k].verdict for k in range(200, 500)} == {"allow"}


def test_urls_deep_branches(spark):
    rows = [(k, f"http://x.net/a/b/c/{'spam' if k < 80 else 'news'}/{k}", int(k >= 80)) for k in range(400)] + [(400, "http://y.net/p/q//r/s/", 1)]
    got = {r.page_id: r for r in url_filters.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int"), {}).collect()}
    assert {got[k].verdict for k in range(80)} == {"block"} and {got[k].verdict for k in range(80, 401)} == {"allow"}
    assert (got[0].template, got[400].template) == ("x.net/a/b/c/spam/*", "y.net/*/*//*/*/")


def test_neighbours(spark):
    x = np.random.default_rng(4).standard_normal((900, 16))
    x[7], x[8] = x[0], 2 * x[0]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2050, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list[int]] = {}
    for r in sorted(neighbours.nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    norm = np.linalg.norm(x, axis=1)
    hits = 0
    for q in range(0, 900, 50):
        cosine = x @ x[q] / (norm * norm[q])
        cosine[q] = -2
        hits += len(set(np.argsort(-cosine)[:5].tolist()) & set(got[q]))
    assert set(got) == set(range(0, 900, 50)) and hits >= 0.9 * 5 * len(got) and set(got[0][:2]) == {7, 8}


def test_empty_tables(docs, spark):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert repeated_passages.cut_repeats(none).count() == near_duplicates.near_duplicate_groups(none).count() == 0
    assert quality_rules.judge_quality(none, labels).count() == packing.pack_documents(none, tokenizer_file("word_bpe_49k.json"), 1).count() == 0
    assert toxicity.keep_clean_documents(none, labels, {"toxic": "toxic = 1"}).count() == licences.find_licences(none).count() == 0


def test_hash_tables_are_given_back():
    from jobsift.llm import text_arrays

    text_arrays.SpanHash(np.zeros(5000, np.uint8))
    assert text_arrays._longest
    text_arrays.release_memory()
    assert not text_arrays._longest
