"""Corpus operators against brute-force versions and round trips, on rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldstone.llm import exact, minhash, packing, quality, repeats, sentencepieces, tokenfiles, topk, toxicity, warc
from fieldstone.llm.charmap import CharMap
from fieldstone.llm.runindex import RunLengthIndex
from fieldstone.llm.texthash import shingle_sets, text_bytes
from fieldstone.llm.tokencoder import MAX_ID, _Frequencies, _Model, decode_ids, encode_ids
from fieldstone.llm.tokens import WordEncoder, json_encoder, tokenizer_path

SCHEMA = "doc_id long, text string, id int, row string"


def passage(seed: int, words: int = 60) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(words))


def near_copy(text: str, seed: int) -> str:
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"new{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared and repeated passages, short, empty and null texts; ids with gaps."""
    rows = [passage(k, 40 + 7 * k) for k in range(12)]
    rows += [rows[0], rows[0].replace(" ", "\n\t"), "", None, " \n ", "one", "ONE", "two words", "é😀 ß", "ab" * 300, rows[1] + " " + rows[1]]
    rows += [near_copy(rows[2], k) for k in range(25)]
    rows += [passage(100 + k, 20) + " " + passage(7, 30) + " " + passage(200 + k, 9) for k in range(5)]
    return [(3 * k + 1, text) for k, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in texts], SCHEMA)


def test_exact_duplicates(docs, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts}
    groups = {}
    for i, t in plain.items():
        groups.setdefault(t, []).append(i)
    want = {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()}
    for capacity in (100_000, 3):
        assert {r[0]: tuple(r)[1:] for r in exact.exact_duplicates(docs, capacity=capacity).collect()} == want


def test_a_directory_of_many_keys_broadcasts_little(spark):
    """What is broadcast passes through the driver, so it may not grow with the number of different texts."""
    keys = spark.range(200_000).select(F.xxhash64("id").alias("key"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "100m")
    try:
        directory, depth = exact._directory(keys, 20_000)
        assert (directory.count(), depth) == (16, 4)
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def shingles(text: str | None, words: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, texts, words):
    sets, above = {i: shingles(t, words) for i, t in texts}, {i: i for i, _ in texts}

    def root(i):
        return i if above[i] == i else root(above[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                above[y] = x
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, words=words).collect()}
    assert got == {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def without_repeats(texts, length: int) -> dict:
    seen, found = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(window)
        found[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return found


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_passages(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    got = {r.id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in repeats.repeated_passages(docs).collect()}
    assert got == without_repeats(texts, 100)


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_rows_are_no_source_of_repeats(spark, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = [(k, passage(400 + k, 30) + " " + passage(7, 40) + " " + passage(500 + k, 30)) for k in range(4)]
    rows = spark.createDataFrame([(i, t, 7, "x") for i, t in texts * 3], SCHEMA).repartition(5)
    found = [(r.id, (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept))) for r in repeats.repeated_passages(rows).collect()]
    assert sorted(found) == sorted([*without_repeats(texts, 100).items()] * 3)


def test_run_length_index():
    r = random.Random(5)
    for _ in range(40):
        depth = r.choice([7, 13, 29])
        texts = [t for t in (bytes(r.choices(b"ab\0", weights=(9, 3, 1), k=r.randint(5, 60))) for _ in range(9)) if len(t) >= depth]
        if texts:
            index = RunLengthIndex(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]), depth)
            seen, want = set(), set()
            for k, text in enumerate(texts):
                for at in range(len(text) - depth + 1):
                    if text[at:at + depth] in seen:
                        want.add((k, at))
                    seen.add(text[at:at + depth])
            assert set(zip(*(x.tolist() for x in index.earlier_matches()), strict=True)) == want


def test_token_coder_round_trip():
    r = np.random.default_rng(0)
    for ids in ([], [5], [0] * 3000, r.integers(0, MAX_ID + 1, 5001), r.zipf(1.3, 9000) % 50_000, [MAX_ID] * 2049):
        ids = np.array(ids, np.int64)
        frequencies, blocks = encode_ids(ids)
        assert (decode_ids(frequencies, blocks) == ids).all()
    crc, n, code = blocks[0]
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(frequencies, [(crc ^ 1, n, code)])


def test_token_coder_leaves_room_for_every_id():
    """However sure one prediction is, the others keep a share."""
    model = _Model(2, _Frequencies(np.ones(9, np.uint8)))
    for sure, other in ((4056, 40), (40, 4056), (4056, 4056), (40, 40)):
        model.trust_two[:], model.trust_one[:] = sure, other
        first, second = model.predict()
        assert (0 < first).all() and (first < second).all() and (second < 4096).all()


def test_new_words_are_encoded_as_running_text():
    """Each letter is an id here; words that would not stay apart begin a text of their own."""
    sent = []

    def encode(texts):
        sent.extend(texts)
        return [list(text.encode()) for text in texts]
    rows = ["first " + " ".join(f"w{k}" for k in range(1000)), "é \t", "last w1 w2", ""]
    encoder = WordEncoder(encode, id_bytes=np.ones(256, np.int64))
    for _ in range(2):
        assert [bytes(ids.tolist()).decode() for ids in encoder(*text_bytes(pa.array(rows)))] == rows
    assert len(sent) < 30 and all(text[0] == " " or text[0] in "fél" or text.isspace() for text in sent)
    assert not any(text[:-1].endswith("\t") for text in sent)


def test_odd_token_files(spark, scratch_dir):
    """No rows give no file; rows without an id come first, and repeated rows follow each other."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    for name, rows in (("none", []), ("odd", [(5, "b c"), (None, "a"), (5, "b c"), (2, None), (9, "long " * 60_000)])):
        path = os.path.join(scratch_dir, name)
        tokenfiles.write_token_files(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int"), path, tokenizer)
        got = [(r.id, r.start, r.n_tokens) for r in tokenfiles.read_token_files(spark, path).collect()]
        sizes = {i: 1 + len(list(json_encoder(tokenizer)(*text_bytes(pa.array([t]))))[0]) for i, t in rows}
        want, before = [], 0
        for i in sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i):
            want.append((i, before, sizes[i]))
            before += sizes[i]
        assert sorted(got, key=lambda r: r[1]) == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_library(texts, name):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path(name))
    library.encode_special_tokens = True
    rows = [t or "" for _, t in texts] + ["  a  b", "x \n\n  y\n z \t", "É é  'S don't  ,,a", "a<|endoftext|> b", "   x 　", "1,2 a.b x×y é,"]
    got = [ids.tolist() for ids in json_encoder(tokenizer_path(name))(*text_bytes(pa.array(rows)))]
    assert got == [e.ids for e in library.encode_batch(rows, add_special_tokens=False)]


def test_token_files(spark, docs, texts, scratch_dir):
    path = os.path.join(scratch_dir, "ids")
    tokenfiles.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"))
    encoder, at, want = json_encoder(tokenizer_path("byte_bpe_50k.json")), 0, {}
    for i, text in texts:
        ids = [*next(iter(encoder(*text_bytes(pa.array([text or ""]))))).tolist(), 2]
        want[i] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        at += len(ids)
    assert {r[0]: tuple(r)[1:] for r in tokenfiles.read_token_files(spark, path).collect()} == want


def test_sentencepieces(docs, texts):
    model = sentencepieces.piece_model(tokenizer_path("piece_bpe_32k.model"))
    by_id = dict(texts)
    for r in sentencepieces.encode_and_decode(docs, tokenizer_path("piece_bpe_32k.model")).collect():
        text = by_id[r.id] or ""
        assert r.ids == [*model.processor.encode(text), model.end_id] and r.decoded == model.processor.decode(r.ids)
        assert r.edges[0] == 0 and r.edges[-1] == len(text.encode()) and r.edges == sorted(r.edges)
    for text in ["  ", " a ", "a▁b ▁", "日本 é😀   q "]:
        (ids, edges), = model.encode([text.encode()])
        assert ids.tolist() == model.processor.encode(text) and edges[-1] == len(text.encode())


def test_character_map():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    library = SentencePieceNormalizer(rule_name="nfkc")
    charmap = CharMap(sentencepiece_model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec()).precompiled_charsmap)
    text = "Ａ①ｱﾞ½㌔ﬁx"
    out, source = charmap(text.encode())
    assert out.decode() == library.normalize(text).replace("▁", " ").strip()
    assert source[0] == 0 and source[-1] == len(text.encode())


def test_packing(docs, texts):
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=64).collect()
    assert {r.id for r in rows} == {i for i, _ in texts}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.length == len(r.ids)
        ends[r.sequence_id] = r.offset + r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    assert max(ends.values()) <= 64 and len(ends) <= 1.05 * sum(r.length for r in rows) / 64 + 1


@pytest.mark.parametrize("block", [topk.BLOCK, 2])
def test_top_inner_products(spark, monkeypatch, block):
    """Also in blocks so small that a query's first one can't fill its list."""
    monkeypatch.setattr(topk, "BLOCK", block)
    r = np.random.default_rng(2)
    vectors = r.normal(size=(300, 6)).round(1)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [1.0, None] * 3), (1000, [float("nan")] * 6), (None, [1.0] * 6)]
    found = topk.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    whole, want = np.floor(vectors * 256).astype(int), set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:5]
        want |= {(q, n + 1, int(k), int(scores[k])) for n, k in enumerate(best)}
    assert {tuple(x) for x in found} == want
    assert topk.top_inner_products(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.col("vec_id") > 0).count() == 0


def test_archives(spark, scratch_dir):
    path, rows = os.path.join(scratch_dir, "warc"), [(1, "http://a/é\n", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (5, "u", "ß\r\n\r\n")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.page_id: (r.url, r.payload, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(spark, path).collect()}
    assert got == {1: ("http://a/é\n", None, 8, "revisit", 2), 2: (None, b"<p>x</p>", 8, "response", None), 3: ("u", None, 0, "revisit", 4),
                   4: ("u", b"", 0, "response", None), 5: ("u", "ß\r\n\r\n".encode(), 6, "response", None)}


def test_archives_of_odd_tables(spark, scratch_dir):
    """No rows; repeated rows and rows without an id. Every record has the fields that its type needs."""
    schema = "page_id long, url string, html string, page_bytes int"
    for name, rows, want in (("none", [], []), ("odd", [(7, "u", "x"), (7, "u", "x"), (None, None, "x"), (None, None, None)],
                                                [(None, None, 0, "response", None), (None, None, 1, "revisit", 7), (7, "u", 1, "response", None), (7, "u", 1, "response", None)])):
        path = os.path.join(scratch_dir, name)
        warc.write_archives(spark.createDataFrame([(*r, 1) for r in rows], schema), path)
        got = warc.read_archives(spark, path, with_payload=False).select("page_id", "url", "payload_bytes", "record_type", "refers_to")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    head = warc._record(3, None, b"", "D", None, "2026-03-02T00:00:00Z").split(b"\r\n\r\n")[0].decode()
    assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "Content-Length"} <= {line.split(":")[0] for line in head.splitlines()}


def test_quality_does_not_depend_on_the_next_text():
    """Random filters, and texts that end at, before and behind the edge of a half chunk."""
    r = np.random.default_rng(3)
    net = quality.ByteNetwork(r.standard_normal((quality.WIDTH, 256, quality.FILTERS)), r.standard_normal(2 * quality.FILTERS), 0.0)
    texts = ["x" * n for n in (0, 1, 250, 251, 255, 256, 257, 512, 1000)]
    alone = [net.score(*text_bytes(pa.array([t])))[0] for t in texts]
    for other in ("", "y" * 300):
        assert np.allclose(net.score(*text_bytes(pa.array([x for t in texts for x in (t, other)])))[::2], alone)


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_packages(zip64):
    import io
    import zipfile

    package = warc.zip_package({"a": b"xyz", "b/ü": b"q" * 1000}, b"\n", zip64)
    assert zipfile.ZipFile(io.BytesIO(package)).read("b/ü") == b"q" * 1000
    assert {k: package[a:b][:3] for k, (a, b) in warc.zip_members(memoryview(package)).items()} == {"a": b"xyz", "b/ü": b"qqq"}


@pytest.mark.parametrize(("scores", "label"), [(toxicity.document_toxicity, "toxic"), (quality.document_quality, "quality")])
def test_classifiers_on_held_out_labels(spark, sf_mid, scores, label):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = scores(spark, sf_mid).where("held_out").join(labels, "doc_id").select("score", "label").collect()
    good, bad = [r.score for r in rows if r.label], [r.score for r in rows if not r.label]
    assert np.mean([(a > b) + (a == b) / 2 for a in good for b in bad]) > 0.85


OPERATORS = {
    "exact": exact.exact_duplicates, "near": minhash.near_duplicates, "repeats": repeats.repeated_passages,
    "packing": lambda d: packing.pack_documents(d, tokenizer_path("word_bpe_49k.json")),
    "pieces": lambda d: sentencepieces.encode_and_decode(d, tokenizer_path("piece_bpe_32k.model")),
    "drop exact": exact.drop_exact_duplicates, "drop near": minhash.drop_near_duplicates, "drop repeats": repeats.drop_repeats}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(spark, docs, odd_dir, name):
    """Empty tables, null ids, and repeated rows and ids have a result."""
    assert OPERATORS[name](docs.limit(0)).count() == 0
    odd = [(None, "a b c", 1, None), (None, None, None, None), (5, "a b c", 1, "x"), (5, "a b c", 1, "x"), (5, passage(1), 2, "y"), (6, None, 3, "z")]
    found = OPERATORS[name](spark.createDataFrame(odd, SCHEMA)).count()
    assert found == 6 if "drop" not in name else 0 < found <= 6
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert OPERATORS[name](rows).count() > 0


def test_stages_decide_by_row(spark):
    """Texts without a copy stay, whatever their id, and copies go also without an id."""
    a, b, c, d, e = (passage(k, 80) for k in range(300, 305))
    rows = [(1, a), (5, a), (5, b), (5, c), (None, c), (None, d), (None, d), (7, near_copy(b, 1)), (5, near_copy(a, 2)), (None, e)]
    left = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], SCHEMA).withColumns({c: F.lit(1) for c in ("gone", "_gone", "_row")})
    columns = left.columns
    left = corpus_pipeline.exact_copies(spark, left, "")
    found = sorted((r.doc_id or 0, r.text) for r in left.collect())
    assert found == sorted([(1, a), (5, b), (5, c), (0, d), (7, near_copy(b, 1)), (5, near_copy(a, 2)), (0, e)])
    for stage in (corpus_pipeline.near_copies, corpus_pipeline.repeated_text):
        left = stage(spark, left, "")
        assert left.columns == columns
        assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted([(1, a), (5, b), (5, c), (0, d), (0, e)])


def test_toxic_rows_go_without_an_id(spark):
    # Made-up texts: "bad" stands for toxic words.
    rows = [(k, f"{'bad' if k % 2 else 'good'} word{k}") for k in range(400)] + [(None, "bad word"), (None, "good word"), (1, "good word")]
    labels = spark.createDataFrame([(k, k % 2) for k in range(2, 400)], "doc_id long, toxic int")
    left = toxicity.drop_toxic(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert sorted((r.doc_id or -1, r.text) for r in left) == sorted((i or -1, t) for i, t in rows if t.startswith("good"))


def test_scores_of_odd_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for scores in (toxicity.toxicity_scores, quality.quality_scores):
        assert {r.score for r in scores(docs, none).collect()} == {0.0}
        assert scores(docs.limit(0), none).count() == 0


def test_regular_words_are_told_apart():
    """Words of two letters whose sums of powers modulo 2**64 are equal; spaces behind a word and capitals don't count."""
    first = "".join("ab"[bin(k).count("1") % 2] for k in range(1024))
    second = first.translate(str.maketrans("ab", "ba"))
    encoder = json_encoder(tokenizer_path("word_bpe_49k.json"))
    alone = [list(next(encoder(*text_bytes(pa.array([t]))))) for t in (first, second)]
    both = [list(ids) for ids in encoder(*text_bytes(pa.array([first, second])))]
    assert both == alone and alone[0] != alone[1]
    sets = list(shingle_sets(*text_bytes(pa.array([first, second, first.upper() + " " * 99, "x" * 64 + " ", "X" * 64 + " " * 9])), 5))
    assert sets[0] != sets[1] and sets[0] == sets[2] and sets[3] == sets[4]
