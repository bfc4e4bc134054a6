"""Document operators against plain Python on small odd rows."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from weekcast.llm import cleaning, language, mixing, packing, simhash
from weekcast.llm.tokens import TextEncoder, tokenizer_file


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def token_ids(name, text):
    ids = Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4").tobytes()


def test_mix_reaches_capped_targets(spark):
    rows = [(i, "a b c d " * (1 + i % 3), "big" if i % 10 else "small") for i in range(2_000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (1, 3)).toPandas()
    total = found["size"].sum()
    by_source = found.groupby("source").agg({"source_size": "first", "target": "first", "taken": "sum"})
    small = by_source.loc["small"]
    assert small.target == 3 * small.source_size == small.taken  # weight 3 of 4 is far above the cap
    assert by_source.target.sum() == pytest.approx(total)
    assert abs(by_source.taken - by_source.target).max() <= 12
    assert (found.taken <= 3 * found["size"]).all()


def test_mix_prefers_quality_and_agrees_with_the_mixed_rows(spark):
    rows = [(i, "plain words here" if i % 2 else "1 2 3 4 5 6 7", "ab"[i % 10 == 0]) for i in range(1_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, (1, 5)).toPandas()
    partly = found[found.source == "a"]
    taken = partly.groupby(partly.doc_id % 2)["repeats"].mean()
    assert taken[1] > taken[0]
    copies = mixing.mixed_documents(docs, (1, 5)).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    assert copies.to_dict() == found[found.repeats > 0].set_index("doc_id").repeats.to_dict()


def test_links_are_complete_for_every_distance(spark):
    draw = np.random.default_rng(3)
    prints = [int(x) for x in draw.integers(-2**63, 2**63, 40)]
    for one in prints[:20]:
        for flips in range(1, 6):
            changed = one % 2**64
            for bit in draw.choice(64, flips, replace=False):
                changed ^= 1 << int(bit)
            prints.append(changed - 2**64 if changed >= 2**63 else changed)
    table = spark.createDataFrame([(one,) for one in set(prints)], "print long")
    for distance in (1, 3, 5):
        found = {tuple(row) for row in simhash.fingerprint_links(table, distance).collect()}
        assert found == {(a, b) for a in set(prints) for b in set(prints)
                         if a < b and (a % 2**64 ^ b % 2**64).bit_count() <= distance}


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcdef"]
    rows = [*((None, text) for text in texts[:3]), *((7, text) for text in texts[3:]), (None, texts[0]), (None, texts[3]), (8, texts[4])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.text, row.doc_id) for row in kept) == list(zip(texts, [None] * 3 + [7] * 3))


def test_repeated_passages_count_once_per_word():
    passage = "a b c d e f g h i"
    assert cleaning.assess(f"{passage} x {passage} y")[4] == 18
    assert cleaning.assess("a " * 12)[4] == 12


def test_prose_stays_in_every_language_and_frames_go():
    prose = ["« Oui », dit-il, « non ».", "« Oui » dit-il « non » et « peut-être » enfin.", "«Да», — сказал он, — «нет, не сейчас», и вышел.",
             "La col·lecció de l'il·lustre col·legi és molt gran i bonica.", "วันนี้อากาศดีมากและฉันไปตลาดกับแม่ของฉัน",
             "彼は静かに言った。「明日また来ます」", "我们昨天去了公园，看到了很多花。", "Η γάτα κοιμάται στον ήλιο όλη μέρα.", "ذهبت إلى السوق أمس، ثم عدت؟",
             "»Nein«, sagte sie, »heute nicht«.", "यह किताब बहुत अच्छी है।", "Stop!"]
    frames = ["Home | News | Sport", "Inicio » Noticias » Deportes", "Startseite › Shop › Schuhe", "ข่าว | กีฬา | ติดต่อ", "Главная • Новости • Спорт",
              "Wir verwenden Cookies, um die Seite zu verbessern.", "© 2024 Tous droits réservés", "版权所有 示例公司", "!!! *** $$$ now ###", "Read more"]
    assert [line for line in prose if cleaning.line_fails(line)] == []
    assert [line for line in frames if not cleaning.line_fails(line)] == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_of_every_kind_get_the_tokenizers_own_ids(name):
    draw, plain = np.random.default_rng(7), Tokenizer.from_file(tokenizer_file(name))
    parts = [" ", "  ", "\n", "\t", "\r\n", ".", ",!", "'s", "-", "|", "a", "Foo", "don't", "İ", "ß", "e\u0301", "\u0301", "Σ", "σ", "Ж",
             "中", "ก", "😀", "1", "²", "_", "", "\0", "\x0b", "\x1c", "\x85", "\xa0", "\u3000", "\u200b", "\U000f0000", "<|endoftext|>"]
    texts = ["".join(parts[at] for at in draw.integers(0, len(parts), size)) for size in draw.integers(0, 14, 5_000)]
    texts += [f"{letter}x {letter}{letter}. {letter}a,\n{letter}b" for letter in map(chr, range(0x21, 0x530))]
    texts += ["".join(map(chr, draw.integers(0x4E00, 0x9000, 3_000))) + " plain words" for _ in range(20)]  # no spaces
    expected = [np.array(one.ids, "<u4").tobytes() for one in plain.encode_batch(texts, add_special_tokens=False)]
    assert TextEncoder(tokenizer_file(name)).encode(texts) == expected
    assert TextEncoder(tokenizer_file(name), block_bytes=100).encode(texts[:500] + [None]) == expected[:500] + [b""]
    assert TextEncoder(tokenizer_file(name)).encode([]) == []


def expected_spans(text):
    patterns = {"assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
                "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    return sorted((m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, (pattern, group, least)) in
                  enumerate(patterns.items()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least)


def test_tightest_window_is_found():
    windows = packing.OpenWindows(10)
    assert [windows.place(size) for size in (7, 6, 4, 3, 10, 1)] == [(0, 0), (1, 0), (1, 6), (0, 7), (2, 0), (3, 0)]
    draw, rooms = np.random.default_rng(1), {}
    windows = packing.OpenWindows(100)
    for size in map(int, draw.integers(1, 101, 500)):
        tightest = min((room for room in rooms.values() if room >= size), default=None)
        window, offset = windows.place(size)
        assert offset == (0 if tightest is None else 100 - tightest)
        rooms[window] = 100 - offset - size


def test_a_rare_language_is_known_beside_a_large_one(spark):
    # Made-up words of a large language: more than 200,000, all before Greek in the alphabet.
    large = ["".join(letters) for letters in itertools.product("abcdefgh", repeat=6)]
    rows = [(i, " ".join(large[i % 8::8]), "xx") for i in range(16)] + [(16, "το σπίτι και ο κήπος με λουλούδια", "el")]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["el", "xx"]
    asked = {"ο κήπος": "el", "σπιτικό": "el", large[0]: "xx", f"{large[7]} {large[-1]}": "xx"}
    assert {text: model.predict(text)[0] for text in asked} == asked
