"""Text operations against brute force and against the libraries that they must agree with.

All texts and personal values here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random
import re
import time
import zlib
from array import array
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from strata.llm import bpe, langid, packing, pii, quality, wordpiece

LONG = "the cat sat on a mat and " * 4_000
TEXTS = [None, "", " \n ", "one", "a  b", LONG, "same words", "same words", "é ́x\ty　z", "don't <|endoftext|> stop"]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, an empty, a very long and repeated texts, beside columns with inner names."""
    rows = [(i if i != 3 else None, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id int, text string, words string, quality int")


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def counted(text: str | None) -> dict:
    """The base counts of the quality rules, straight from their definition."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return {
        "n_words": n,
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": n < 10 or 100 * len(covered) > 20 * n,
    }


def test_quality_counts_equal_their_definition(spark, odd):
    rng = random.Random(2)
    made = [" ".join(rng.choice("abc#") for _ in range(rng.randrange(40))) + "\n" * rng.randrange(3) for _ in range(60)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(100, t) for t in made], "i int, t string"))
    for mixes in ([], [quality.LanguageMix("en", (0.16, 0.8, 0.01, 0.0, 0.02, 0.01), {"the": 0.05, "a": 0.02})]):
        for row in quality.judge(docs, mixes).collect():
            expected = counted(row.text)
            assert {k: row.quality[k] for k in expected} == expected, row.text
            assert not (row.quality.base_failed and row.quality.kept)


def test_quality_rejects_unusual_mixes_only(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "of", "and", "house", "river", "stone", "light", "walks", "green", "slowly"]) + rng.choice(["", "", "s", "er"])
    prose = [" ".join(word() for _ in range(300)) + "." for _ in range(30)]
    noisy = [" | ".join(t.split()[:200]) for t in prose[:3]] + [t.upper() for t in prose[3:6]]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + noisy)], "doc_id int, text string, lang string")
    judged = quality.judge(docs, quality.language_mixes(docs)).select("doc_id", "quality.kept").collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(30, 36))


def test_rare_languages_of_a_large_table_have_a_mix(spark):
    many = spark.range(200_000).select(F.lit("the cat sat").alias("text"), F.lit("en").alias("lang"))
    few = spark.createDataFrame([("ketta situr", "fo"), ("katten sitter", "sv")], "text string, lang string")
    assert [m.lang for m in quality.language_mixes(many.union(few))] == ["en", "fo", "sv"]


def test_quality_finds_the_nearest_of_many_languages(spark):
    shares = (0.16, 0.8, 0.01, 0.0, 0.02, 0.01)
    mixes = [quality.LanguageMix(f"l{i}", shares, {f"w{i}x{k}": 0.02 for k in range(40)}) for i in range(60)]
    rows = [(i, " ".join(f"w{i}x{k * k % 37}" for k in range(200))) for i in (0, 31, 59)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id int, text string"), mixes).collect()
    assert {r.doc_id: r.quality.lang for r in judged} == {0: "l0", 31: "l31", 59: "l59"}


def test_quality_replaces_its_own_column_and_keeps_the_rest(odd):
    judged = quality.judge(odd, [])
    assert judged.columns == odd.columns and judged.count() == odd.count()
    assert quality.judge(odd.limit(0), quality.language_mixes(odd.limit(0), lang="words")).count() == 0


def test_languages_of_mixed_and_odd_texts(spark, odd):
    english, german = "the house and the river with a stone ", "das Haus und der Fluss mit einem Stein "
    labelled = spark.createDataFrame([(english * 9, "en"), (german * 9, "de"), ("дом и река " * 9, "ru"), (None, "en")], "text string, lang string")
    model = langid.fit(labelled)
    assert model.languages == ("de", "en", "ru")
    both = spark.createDataFrame([(english * 3 + german * 2,), ("река",), ("42 !",), (None,)], "text string")
    mixed, russian, none, null = (r.f for r in both.select(langid.identify("text", model).alias("f")).collect())
    assert [s.lang for s in mixed.spans] == ["en", "de"] and mixed.lang == "en" and 0.5 < mixed.score < 0.7
    assert (english * 3 + german * 2)[mixed.spans[1].start :].startswith("das Haus")
    assert (russian.lang, russian.score) == ("ru", 1.0)
    assert none.lang == null.lang == "und" and not none.spans
    found = odd.withColumn("found", langid.identify("text", model))
    assert found.where("found.lang = 'und'").count() == sum(not re.search(r"[^\W\d_]", t or "") for t in TEXTS)
    unknown = odd.select(langid.identify("text", langid.fit(labelled.limit(0))).alias("f"))
    assert {r.f.lang for r in unknown.collect()} == {"und"}


def test_rare_languages_and_unknown_scripts(spark):
    many = spark.range(60_000).select(F.lit("the house").alias("text"), F.lit("en").alias("lang"))
    few = spark.createDataFrame([("das Haus", "de"), ("дом", "ru")], "text string, lang string")
    model = langid.fit(many.union(few))
    assert model.languages == ("de", "en", "ru")
    texts = spark.createDataFrame([("บ้าน",), ("the house บ้านบ้าน",)], "text string")
    thai, both = (r.f for r in texts.select(langid.identify("text", model).alias("f")).collect())
    assert (thai.lang, thai.score, thai.spans) == ("de", 0.0, []) and both.lang == "en" and 0 < both.score < 1


def test_best_path_equals_trying_all_paths():
    import itertools

    import numpy as np

    rng = np.random.default_rng(1)
    for _ in range(40):
        scores = -rng.uniform(0, 5, (6, 3))
        worth = lambda path: sum(scores[i, p] for i, p in enumerate(path)) - 3 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(worth, itertools.product(range(3), repeat=6)))
        assert worth(langid.best_path(scores, 3.0).tolist()) == pytest.approx(best)


def test_pseudonyms_keep_format_and_links(spark, odd):
    # Made-up values.
    texts = [
        "Pay 4111 1111 1111 1111 or 4111111111111111, not 4111 1111 1111 1112.",
        "Call +1 (988) 555-2485 or 988-555-2485; +44 20 7946 0958.",
        "From 70.123.182.155 and 300.1.1.1, version 4.0",
        "Born 1984-02-29, 02/29/1984, 29.02.1984, never 1985-02-29.",
        "Number 123-45-6789, never 000-12-3456. Write to ann.lee7@example.org!",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    cards, phones, address, dates, rest = (r.text for r in pii.pseudonymise(docs, "k").orderBy("doc_id").collect())
    a, b, bad = re.findall(r"\d[\d ]{14,}\d", cards)
    assert a.replace(" ", "") == b != "4111111111111111" and bad == "4111 1111 1111 1112"
    digits = [int(d) for d in b[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    full, short = re.findall(r"\(?[2-9]\d\d\)?[ -][2-9]\d\d-\d{4}", phones)
    assert re.sub(r"\D", "", full) == re.sub(r"\D", "", short) != "9885552485" and "7946" not in phones
    assert re.fullmatch(r"From \d+\.\d+\.\d+\.\d+ and 300\.1\.1\.1, version 4\.0", address) and "70.123" not in address
    iso, us, dotted = re.search(r"Born (\S+), (\S+), (\S+), never 1985-02-29", dates).groups()
    y, m, d = iso.split("-")
    assert (us, dotted) == (f"{m}/{d}/{y}", f"{d}.{m}.{y}") and iso != "1984-02-29"
    assert "123-45-6789" not in rest and "000-12-3456" in rest and re.search(r"\w{3}\.\w{4}@example\.org!", rest)
    assert pii.pseudonymise(docs, "other").first().text != cards
    same = pii.pseudonymise(odd, "k", count="n")
    assert same.columns == [*odd.columns, "n"] and same.select(odd.columns).exceptAll(odd).count() == 0
    assert pii.pseudonymise(odd.limit(0), "k").count() == 0


def test_cards_beside_other_numbers_are_replaced(spark):
    # Made-up values.
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    around = ["{}", "{} 12/27", "{} 123", "5 {}", "12 345 {} 12 345 6789", "{0} {0}", "7 {0} 12 {0} 9", "{} 12th"]
    texts = [a.format(c) for a in around for c in (card, spaced)] + ["1 22 333 " * 9_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = pii.pseudonymise(docs, "k", count="n").orderBy("doc_id").collect()
    new, new_spaced = found[0].text, found[1].text
    assert new == new_spaced.replace(" ", "") != card
    assert [r.text for r in found] == [a.format(c) for a in around for c in (new, new_spaced)] + texts[-1:]
    assert [r.n for r in found] == [a.count("{") for a in around for _ in range(2)] + [0]


def test_phone_numbers_with_every_separator(spark):
    # Made-up values.
    forms = [f"{c}{a}{s}555{t}2485" for c in ("", "+1 ", "+1-", "+1.", "+1", "1-", "1 ") for a in ("988", "(988)") for s in " .-" for t in " .-"]
    forms += ["+19885552485", "(988)555-2485", "1(988) 555-2485"]
    docs = spark.createDataFrame([(f"Call {x}, now",) for x in forms], "text string")
    found = [r.text for r in pii.pseudonymise(docs, "k").collect()]
    shape = lambda x: re.sub(r"\d", "0", x)
    assert [shape(x) for x in found] == [shape(f"Call {x}, now") for x in forms]
    assert len({re.sub(r"\D", "", x)[-10:] for x in found}) == 1 and "5552485" not in re.sub(r"\D", "", found[0])


def test_dates_with_times_and_short_parts(spark):
    # Made-up values.
    texts = ["1984-02-09", "1984-02-09T10:15:00", "2/9/1984", "9.2.1984", "1984-2-9", "2/30/1984", "1.2.1984.5"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    day, *found = (r.text for r in pii.pseudonymise(docs, "k").orderBy("doc_id").collect())
    y, m, d = map(int, day.split("-"))
    assert day != texts[0]
    assert found == [f"{day}T10:15:00", f"{m}/{d}/{y}", f"{d}.{m}.{y}", f"{y}-{m}-{d}", *texts[5:]]


def test_permutation_reaches_every_value_once(spark):
    for a, b in ((7, 13), (1, 10), (17, 4297)):
        n = a * b
        mapped = spark.range(n).select(pii._permute(F.col("id"), F.lit(a), F.lit(b), "k", "t").alias("v"))
        assert mapped.agg(F.count_distinct("v"), F.min("v"), F.max("v")).first()[:] == (n, 0, n - 1)


def test_encoding_equals_the_library(odd, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    for row in odd.select("text", bpe.encode_decode("text", path).alias("t")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.t.ids == ids and row.t.decoded == library.decode(ids, skip_special_tokens=False)


def test_pieces_equal_the_library_and_sequences_are_gapless(odd, tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    pieces = packing.cut_into_pieces(odd, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), end_id=2, capacity=100)
    found = packing.pack(pieces, capacity=100).collect()
    expected = Counter()
    for i, text in enumerate(TEXTS + TEXTS[-1:]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 100 or 100
        cuts = [0, *range(first, len(ids) + 1, 100)] if len(ids) > 100 else [0, len(ids)]
        for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[n, a, b - a, zlib.crc32(array("I", ids[a:b]).tobytes())] += 1
    assert Counter((r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in found) == expected
    ends = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 100 and len(ends) <= -(-sum(ends.values()) // 100) + 1
    assert packing.pack(pieces.limit(0), capacity=100).count() == 0


def test_crossover_keeps_every_item_once():
    rng = random.Random(5)
    sizes = [rng.randrange(1, 60) for _ in range(200)]
    places = packing.evolve(sizes, 100, 1, [])
    again = packing.evolve(sizes, 100, 2, [places])
    for solution in (places, again):
        filled = Counter()
        for size, i in zip(sizes, solution):
            filled[i] += size
        assert max(filled.values()) <= 100
    assert max(again) <= max(places)
    parents = [[[x] for x in range(200)], [[x] for x in reversed(range(200))]]
    child = packing.cross(*parents, [100] * 200, 100, rng)
    assert sorted(x for held in child for x in held) == list(range(200))


def test_piece_counts_equal_the_library(odd, tokenizer_dir):
    rng = random.Random(1)
    some = lambda n: {"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(n)}
    for _ in range(60):
        first, later = some(8), some(8)
        counter = wordpiece.PieceCounter(first, later)
        names = [*sorted(first), *("##" + x for x in sorted(later)), "[UNK]"]
        library = Tokenizer(models.WordPiece({x: i for i, x in enumerate(names)}, unk_token="[UNK]", max_input_chars_per_word=99))
        for _ in range(40):
            word = "".join(rng.choice("abcabcabcd") for _ in range(rng.randint(1, 14)))
            tokens = library.encode(word).tokens
            assert counter.count(word) == (0 if tokens == ["[UNK]"] else len(tokens))
    counter = wordpiece.from_model(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    rows = odd.select("text", wordpiece.token_counts("text", counter).alias("t")).collect()
    for row in rows:
        words = wordpiece.WORD.findall(row.text or "")
        counts = [counter.count(w) for w in words]
        assert tuple(row.t) == (len(words), sum(c or 1 for c in counts), counts.count(0))


def test_byte_letters_are_those_of_the_vocabulary(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        assert set(bpe.byte_letters()) <= set(json.load(file)["model"]["vocab"])


def test_texts_with_very_many_or_very_long_values(spark):
    """Made-up values: an address of 100,000 labels, 2,000 cards, and the longest domain there is."""
    cards = [f"4111 1111 1111 {i:04}" for i in range(20_000) if luhn(f"411111111111{i:04}")][:2_000]
    domain = ".".join("a" for _ in range(120)) + ".org"
    texts = ["x@" + "a." * 100_000 + "b", "; ".join(cards), f"ann@{domain}", "x" * 200_000 + "@", "1" * 200_000, "1 " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(2)
    docs.limit(1).transform(pii.pseudonymise, "k").collect()
    started = time.monotonic()
    found = {r.doc_id: (r.n, r.text) for r in pii.pseudonymise(docs, "k", count="n").collect()}
    assert time.monotonic() - started < 20
    assert found[0] == (0, texts[0]) and found[1][0] == 2_000 and found[2][0] == 1 and found[2][1].endswith(domain)
    assert len(set(found[1][1].split("; "))) == 2_000


def luhn(digits: str) -> bool:
    each = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(each)) % 10 == 0


def test_long_words_and_long_white_space_are_encoded_as_by_the_tokenizers(tokenizer_dir):
    rng = random.Random(8)
    words = bpe.WordVocabulary(f"{tokenizer_dir}/word_bpe_49k.json")
    right = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    right.no_truncation()
    right.no_padding()
    for word in ("".join(rng.choices("etaoinshr", k=100_000)), "a" * 30_001, "ab" * 400 + "é"):
        assert words.encode(word) == right.encode(word, add_special_tokens=False).ids
    spaces = packing.byte_vocabulary(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    whole = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    for text in ("a" + " " * 2_000_000 + "b c", "\n" * 150_000, "x " + " " * 100_000 + "\ny", " " * 100_001 + "1"):
        assert packing.encode(spaces, text).tolist() == whole.encode(text, add_special_tokens=False).ids
