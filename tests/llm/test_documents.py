"""Document operators against brute-force versions, over small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gameledger.llm import decontaminate, exact_dedup, mixing, personal_data, quality, repeated_text, simhash, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hits string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["the", "café", "x1", "Of", "tree,", "and", "is.", "über"]
    parts = [" ".join(rng.choices(words, k=40)) for _ in range(8)]
    texts = ["\n".join(rng.choices(parts, k=3)) for _ in range(40)] + [parts[0], parts[0] + " ", None, "", "  \n", "De " * 120, "a" * 5000, "one two"]
    return [(k, t, None, rng.choice(["b", "a", None]), len(t or ""), "own") for k, t in enumerate(texts)] + [(None, "no id", None, "a", 5, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_text_is_cut_to_the_byte(docs, rows, none):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        raw = (text or "").encode()
        cover = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                cover[k : k + 100] = b"\1" * 100
            seen.add(raw[k : k + 100])
        want[doc_id] = bytes(b for b, c in zip(raw, cover) if not c), len([x for x in bytes(cover).split(b"\0") if x])
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeated_text.without_repeats(docs).collect()}
    assert got == want
    assert repeated_text.without_repeats(none).count() == 0


def test_exact_duplicates(docs, rows, none):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    want = {d: (min(g)[2], len(g)) for g in groups.values() for _, _, d in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert exact_dedup.exact_duplicates(none).count() == 0
    known = exact_dedup.exact_duplicates(docs.where("doc_id = 41"), known=docs.where("doc_id in (40, 41)"))
    assert known.first().keep_id == 41
    once = exact_dedup.exact_duplicates(docs.where("doc_id = 41"), known=docs.where("doc_id = 40")).first()
    assert (once.keep_id, once.kept) == (40, False)


def test_perfect_hash_gives_every_digest_its_own_slot():
    digests = np.frombuffer(b"".join(hashlib.sha256(bytes([k % 256, k // 256])).digest() for k in range(3000)), np.uint8).reshape(-1, 32)
    sizes, claimed = exact_dedup.perfect_hash(digests)
    assert sorted(exact_dedup.slots(digests, sizes, claimed)) == list(range(3000))


def test_near_duplicates(docs, rows, none):
    prints = {r[0]: simhash.fingerprint(r[1] or "", 3) for r in rows if r[0] is not None}
    root = {d: d for d in prints}
    while True:
        new = {d: min(root[e] for e in prints if ((prints[d] ^ prints[e]) & (1 << 64) - 1).bit_count() <= 3) for d in prints}
        if new == root:
            break
        root = new
    found = simhash.near_duplicates(docs.where("doc_id is not null"))
    assert {r.doc_id: r.component_id for r in found.collect()} == root
    assert simhash.near_duplicates(none).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    one, two, three = ("one two three four", "a quite different text", "nothing like the others")
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (3, three), (2, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.without_near_duplicates(docs)
    assert found.schema == docs.schema
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, one), (None, two), (2, three)], key=str)


def test_benchmark_passages(spark, docs, rows, none):
    items = [(1, rows[0][1][:90]), (2, "one two"), (3, None), (4, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = decontaminate.words(text)
        for k in range(max(len(w) - 9, min(len(w), 1))):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    found = decontaminate.benchmark_hits(docs, benchmark).select("doc_id", decontaminate.hit_words().alias("n"), "hits.items")
    for r in found.collect():
        w = decontaminate.words(next(x[1] for x in rows if x[0] == r.doc_id))
        at = [(k, p) for p in windows for k in range(len(w)) if tuple(w[k : k + len(p)]) == p]
        assert r.n == len({k + i for k, p in at for i in range(len(p))})
        assert r["items"] == sorted({i for _, p in at for i in windows[p]})
    cleaned = decontaminate.without_benchmark_text(docs, benchmark)
    assert cleaned.schema == docs.schema and cleaned.count() == len(rows)
    assert decontaminate.benchmark_hits(cleaned, benchmark).where("size(hits.spans) > 0").count() == 0
    assert decontaminate.benchmark_hits(none, benchmark).count() == 0


def test_mix_meets_targets(spark, docs, rows, none):
    big = docs.crossJoin(spark.range(30)).withColumn("doc_id", F.col("doc_id") * 100 + F.col("id")).drop("id")
    found = mixing.mix_counts(big).toPandas()
    assert len(found) == 30 * len(rows) and (found.taken <= 2 * found["size"]).all()
    by_source = found.groupby("target").taken.sum()
    assert (abs(by_source - by_source.index) < 0.02 * by_source.index + 256).all()
    mixed = mixing.mixed_documents(big)
    assert mixed.schema == big.schema
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] == found.taken.sum()
    assert mixing.mix_counts(none).count() == 0


@pytest.mark.parametrize("cached", [350_000, 40])
def test_token_files_round_trip(spark, docs, rows, none, monkeypatch, cached):
    monkeypatch.setattr(token_files, "CACHED_WORDS", cached)
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    found = token_files.read_token_files(spark, token_files.write_token_files(docs, path, 2)).orderBy("start").collect()
    for r, row in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2]
        assert tuple(r) == (row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_token_files(spark, token_files.write_token_files(none, path, 2)).count() == 0


def test_personal_data(spark, none):
    # Invented addresses and numbers; the card and account numbers are public examples.
    text = "😀 write a@b.com_x@y.org 1.2.3.4 999.1.1.1 card 4111 1111 1111 1111 +34 (600) 123-456 account GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1 " * 3000 + "a." * 3000)], "doc_id long, text string")
    found = {r.doc_id: r.found for r in personal_data.personal_data(docs).collect()}
    assert [text[s.start : s.end] for s in found[1]] == ["a@b.com", "_x@y.org", "1.2.3.4", "4111 1111 1111 1111", "+34 (600) 123-456", "GB82 WEST 1234 5698 7654 32"]
    assert found[2] == found[3] == []
    listed = "Tel: 020 7946 0018, 020 7946 0019" + " and so on" * 4 + " 020 7946 0020"  # made up for the test
    spans = personal_data.personal_data(spark.createDataFrame([(1, listed)], "doc_id long, text string")).first().found
    assert [(listed[s.start : s.end], s.score) for s in spans if s.name == "local_phone"] == [("020 7946 0018", 0.55), ("020 7946 0019", 0.55)]
    assert personal_data.personal_data(none).count() == 0


def luhn(number):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_by_plain_patterns(spark):
    # Invented texts of random pieces of addresses and numbers, one with very many of them.
    rng = random.Random(6)
    pieces = ["a", "B.", "@", "a@b.c", "x-1.org", ".", "-", " ", " ", "+", "+3", "(0)", "1.2.3.4", "256", "7", "00", "4111 1111 1111 111", "4", "1", "é", "😀"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(600)] + ["".join(rng.choices(pieces, k=20_000))]
    digits = lambda found: re.sub("[^0-9]", "", found)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    }
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    seen = dict.fromkeys(kinds, 0)
    for r in found.collect():
        want = [(m.start(), k, m.end(), name) for k, (name, (pattern, check)) in enumerate(kinds.items()) for m in re.finditer(pattern, r.text) if check(m[0])]
        assert [tuple(s)[:4] for s in r.found if s.name in kinds] == sorted(want)
        for *_, name in want:
            seen[name] += 1
    assert min(seen.values()) > personal_data.GROUP / 5 and max(seen.values()) > 2 * personal_data.GROUP


def test_fingerprint_by_counting_bits():
    import xxhash

    rng = random.Random(7)
    for text in ["", " \n", "One", "one TWO", "a b a b a b a b", *(" ".join(rng.choices(["A", "b", "É", "\u00a0", "d.\t"], k=30)) for _ in range(50))]:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) & (1 << 64) - 1 == want


def test_quality_on_held_out_documents(spark, data_root, docs, none):
    tables = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    documents, labels = tables
    network = quality.learn_quality(documents, labels)
    scored = quality.quality_scores(documents, network).join(labels, "doc_id").where(quality.held_out())
    right = F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))
    assert scored.agg(right).first()[0] > 0.93
    assert all(0 <= r.score <= 1 for r in quality.quality_scores(docs, network).collect())
    assert quality.quality_scores(none, quality.learn_quality(none, labels)).count() == 0


def test_word_cache_keeps_what_comes_up_again(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read(), 2)
    rng = random.Random(1)
    for _ in range(40):
        texts = [" ".join(["the", "end.", *(f"w{rng.randint(0, 500)}," for _ in range(8))]) for _ in range(3)]
        ids, counts = encoder.encode(texts)
        want = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
        assert ids.tolist() == sum(want, []) and counts.tolist() == list(map(len, want))
        assert {" the", "end."} <= set(encoder.codes) and len(encoder.codes) < 50 + 60


@pytest.mark.parametrize("together", [1, 16])
def test_words_encoded_together_have_their_own_ids(together):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read(), 2)
    encoder.together = together
    asked = []
    each = encoder.encode_each
    encoder.encode_each = lambda texts, *more: asked.extend(texts) or each(texts, *more)
    plain = " ".join(f"{a}{b}ing" for a in "abcdefgh" for b in "klmnopqr")
    # Made up for the test: accents, other scripts, marks, digits and loose white space.
    texts = [plain, "", " ", "na\u00efve caf\u00e9s, \u00b5 \u0120a \u4f60\u597d. x1 3.5 a\u00a0b \u3000 c", "a  b\n\nc \td. ", "... ,, end.,", "\u0120"]
    ids, counts = encoder.encode(texts)
    want = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert ids.tolist() == sum(want, []) and counts.tolist() == list(map(len, want))
    assert (len(asked) < len(plain.split())) == (together > 1)


def test_a_worker_encodes_without_further_threads():
    # A new process, since threads that another test started would hide those of the encoder.
    code = """if True:
        import os
        from gameledger.llm import token_files
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
            encoder = token_files._encoder(f.read(), 2)
        before = len(os.listdir("/proc/self/task"))
        encoder.encode([" ".join(f"w{k}" for k in range(5000))])
        print(len(os.listdir("/proc/self/task")) - before)
    """
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    found = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True)
    assert found.stdout.strip() == "0"


def test_token_files_refuse_other_tokenizers(spark, none, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    other = Tokenizer(models.WordLevel({"[UNK]": 0, "a": 1}, unk_token="[UNK]"))
    other.pre_tokenizer = pre_tokenizers.Whitespace()
    other.save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="word by word"):
        token_files.write_token_files(none, str(tmp_path / "words.json"), 0)


def test_small_sources_come_near_their_targets(spark):
    # Invented sources of 100 words in documents of 10.
    docs = spark.range(400).selectExpr(
        "id as doc_id", "repeat('word ', 10) as text", "'en' as lang", "concat('s', id div 10) as source", "50L as n_chars", "'x' as hits"
    )
    found = mixing.mix_counts(docs).toPandas().merge(docs.select("doc_id", "source").toPandas())
    by_source = found.groupby("source").agg({"taken": "sum", "target": "first"})
    assert len(by_source) == 40 and (by_source.taken - by_source.target).abs().max() <= 1
    assert (found.taken <= 2 * found["size"]).all()


def test_one_row_of_equal_texts_stays(spark):
    # Invented rows: repeated rows, ids and missing ids.
    rows = [(1, "a b"), (1, "a b"), (1, "ab"), (2, "ab"), (None, "x"), (None, "x"), (3, "y"), (3, "z"), (None, None), (4, "")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, kept string"))
    kept = [r for r in found.collect() if r.kept]
    assert sorted(str(r.doc_id) for r in kept) == ["1", "3", "3", "4", "None"]
    assert len({r.text_sha256 for r in kept}) == 5 and found.count() == len(rows)
