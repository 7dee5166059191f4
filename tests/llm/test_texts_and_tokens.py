"""Per-document operators: exact round trips, plain versions and held-out accuracy."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockpulse.llm import credentials, language, licenses, packing, personal_data, quality, token_codes
from stockpulse.llm.encoding import Encoder, tokenizer_path
from stockpulse.llm.storage import new_folder

WORD_PARTS = ["a", "B", "é", " ", "  ", "\n", "\t", "12", "'s", "!", " ", "<|endoftext|>", "ß", "\x1c", "́", " "]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i}", 0) for i, t in enumerate(texts)], "doc_id bigint, text string, source string, found int")


@pytest.mark.parametrize("name, drops_space", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_cached_words_give_the_tokenizers_ids(name, drops_space):
    r, plain = random.Random(1), Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer_path(name), drops_space)
    for _ in range(1500):
        text = "".join(r.choice(WORD_PARTS) for _ in range(r.randint(0, 20)))
        assert encoder.encode(text.encode()).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name, drops_space", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_of_a_word_are_cached_once(name, drops_space):
    r, encoder = random.Random(2), Encoder(tokenizer_path(name), drops_space)
    text = " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(20_000)).encode()
    tracemalloc.start()
    try:
        encoder.encode(text)
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert kept < 300 * len(encoder)


@pytest.mark.parametrize("largest", [2, 300, 70_000, 2**32])
def test_every_token_is_directly_readable(largest):
    ids = np.random.default_rng(0).integers(0, largest, 2000).astype(np.uint32)
    levels = token_codes.encode_levels(ids)
    assert [token_codes.token_at(levels, i) for i in range(0, 2000, 13)] == ids[::13].tolist()
    for start, end in ((0, 2000), (511, 1030), (7, 7), (2000, 2000), (1999, 2000)):
        assert (token_codes.tokens_between(levels, start, end) == ids[start:end]).all()


def test_token_files_round_trip(spark):
    texts = ["One two.", None, "", "Three  four\nfive " * 50, "One two."]
    path = new_folder(spark, "test-tokens")
    token_codes.write_token_files(documents(spark, texts), path)
    plain, start, expected = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")), 0, []
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_codes.read_documents(spark, path).collect())) == expected


def test_packing_places_every_token_once(spark):
    r = random.Random(2)
    texts = [None, "", *["word " * r.randint(1, 90) for _ in range(120)]]
    by_sequence, by_document = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(documents(spark, texts), capacity=32).collect():
        by_sequence[p.sequence_id].append((p.offset, p.length))
        by_document[p.doc_id].append((p.piece, p.start, p.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 32
    for pieces in by_document.values():
        assert [p[2] for p in sorted(pieces)][1:] == [32] * (len(pieces) - 1)
    tokens = sum(length for places in by_sequence.values() for _, length in places)
    assert len(by_document) == len(texts) and len(by_sequence) <= 1.05 * tokens / 32 + 1


def test_first_completion_wastes_least():
    r = random.Random(3)
    for _ in range(60):
        items = [r.randint(1, 20) for _ in range(r.randint(0, 9))]
        sums = {sum(x for k, x in enumerate(items) if bits >> k & 1) for bits in range(1 << len(items))}
        chosen = next(packing.completions(np.bincount(items, minlength=31), 30, 30))
        assert sum(chosen) == max(s for s in sums if s <= 30) and not Counter(chosen) - Counter(items)


def test_quality_measures_equal_a_plain_version(spark):
    texts = [None, "", "a b c a b c d", "x\nx\n\n\ny x", "é# ü| <>", "A B " * 60, " ".join(f"w{i}" for i in range(60))]
    for text, row in zip(texts, sorted(quality.rule_ledger(documents(spark, texts)).collect()), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
    ledger = quality.rule_ledger(documents(spark, texts))
    kept = quality.keep_passing(documents(spark, texts))
    assert [r.doc_id for r in kept.collect()] == [6] and kept.columns == ["doc_id", "text", "source", "found"]
    assert {r.rule: (r.n_failed, r.n_only) for r in quality.ablate(ledger).collect()}["repeated_words"] == (2, 0)


def test_one_acronym_does_not_reject_other_scripts(spark):
    words = ["слово", "λέξη", "كلمة", "文字", "СЛОВО", "WORD"]
    texts = ["NATO " + " ".join(f"{word}{i}" for i in range(60)) for word in words]
    assert sorted(r.doc_id for r in quality.keep_passing(documents(spark, texts)).collect()) == [0, 1, 2, 3]


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.train_model(docs.where("doc_id % 4 <> 2"))
    found = language.identify_languages(docs.where("doc_id % 4 = 2"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert [r.lang_pred for r in language.identify_languages(documents(spark, [None, "", "12 !"]), model).collect()] == ["und"] * 3
    assert language.identify_languages(documents(spark, ["text"]), language.train_model(docs.limit(0))).first().lang_pred == "und"


def test_repeated_personal_data_is_found_in_other_forms(spark):
    """All numbers and addresses are made up."""
    r = random.Random(4)
    number = lambda n: "".join(r.choice("123456789") for _ in range(n))
    sample = [f"call +{number(11)} or mail x{i}@mail.example.com from 10.0.{i}.7, order {number(8)}, again +{number(11)}" for i in range(80)]
    sample += [f"{phone} and once more {phone}" for phone in (f"+{number(11)}" for _ in range(60))]
    field = personal_data.fit_field([personal_data.mentions(t, personal_data.pattern_spans(t)) for t in sample])
    text = "ring +48 601 555 017 today; later 48.601.555.017 too, but not 99.123.456.789"
    row = personal_data.find_personal_data(documents(spark, [text, None]), field).collect()
    assert [(s.kind, text[s.start : s.end]) for s in row[0].found] == [("phone", "+48 601 555 017")]
    assert [(s.kind, text[s.start : s.end]) for s in row[0].added] == [("phone", "48.601.555.017")]
    assert row[1].found == [] == row[1].added


def test_patterns_equal_plain_expressions():
    """Random mixtures of made-up fragments."""
    r, parts = random.Random(5), ["a@b.co", "@", "1.2.3.4", ".5", "300", " ", "-", "4111111111111111", "+", "(12)", "7", "x", "+1 222 333 4444"]
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return [True, kind == 1 and all(int(p) < 256 for p in match.split(".")), 12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15][kind]

    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randint(1, 9)))
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text) if valid(k, m[0]))
        assert [tuple(s) for s in personal_data.pattern_spans(text)] == expected, text


def test_secrets_with_many_owners_are_examples(spark):
    """All keys are made up."""
    common, own = "0123456789abcdef0123456789abcdef", hashlib.md5(b"made up").hexdigest()
    texts = [f"é key {common}"] * 4 + [f'TOKEN = "{own}" and password: ab, secret:abcdef AKIA{"Q" * 16}', None, "", "id=Zm9vYmFyMTIzNDU2Nzg5MDEy"]
    rows = sorted(credentials.find_secrets(documents(spark, texts)).collect())
    assert [(s.kind, s.start, s.end, s.n_owners, s.live) for s in rows[0].secrets] == [("hex", 6, 38, 4, False)]
    assert [(s.kind, texts[4][s.start : s.end], s.live) for s in rows[4].secrets] == [
        ("assign", f'TOKEN = "{own}', True), ("hex", own, True), ("assign", "secret:abcdef", True), ("access", f"AKIA{'Q' * 16}", True)]
    assert rows[5].secrets == rows[6].secrets == [] and len(rows) == 8


def test_licence_notices_and_other_uses(spark):
    ordinary = [f"The {a} of the {b} was seen near the {c}." for a in ("house", "garden", "roof") for b in ("mill", "farm") for c in ("road", "lake")]
    texts = ["Some text.\nReleased under the MIT License.\nMore.", "Licensed under CC BY-NC 4.0.", "My driving license was released by the office.", None, "", *ordinary]
    docs = documents(spark, texts)
    rows = sorted(licenses.find_licences(docs, licenses.train_licence_model(spark)).collect())
    assert [[(n.paragraph, n.family) for n in r.notices] for r in rows] == [[(1, "MIT")], [(0, "CC-BY-NC")], *[[]] * (len(texts) - 2)]


def test_ordinary_words_hide_no_licence_notice(spark):
    ordinary = [f"The {a} was released and is available under the {b}." for a in ("film", "book", "song", "report") for b in ("bridge", "roof", "tree")]
    docs = documents(spark, ["Released under the MIT License.", "Available under the MIT License.", "The MIT License (MIT)", *ordinary])
    rows = sorted(licenses.find_licences(docs, licenses.train_licence_model(spark)).collect())
    assert [[n.family for n in r.notices] for r in rows] == [["MIT"]] * 3 + [[]] * len(ordinary)
