"""Fill-in-the-middle texts, additive fingerprints and ranked search against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from weekcast.llm import infilling, multiset_hash


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_cut_and_form_restores():
    text = "<\nP>a\n\n<S\nü𝒳<"
    seen = Counter()
    for draw in map(str, range(300)):
        _, form, _, _, arranged, digest = infilling.arranged(text, draw)
        assert infilling.restored(arranged, form) == text and digest == sha256(arranged)
        seen[form] += 1
    assert min(seen["psm"], seen["spm"]) > 100
    assert infilling.arranged("has <M> inside", "1")[1] == infilling.arranged(text, "1", rate=0)[1] == "plain"


def expected_fingerprint(text):
    """The sums of +1 and -1 over a text's paragraphs and word runs."""
    total = [0] * 64
    for line in text.split("\n"):
        paragraph = line.strip(" \t\x0b\x0c\r")
        words = re.split(r"[\x20\x09-\x0D]+", paragraph)
        for run in [[paragraph], *(words[at:at + 5] for at in range(max(1, len(words) - 4)))] if paragraph else []:
            value = 42
            for word in run:
                value = xxhash.xxh64_intdigest(word, value)
            total = [one + 2 * (value >> bit & 1) - 1 for bit, one in enumerate(total)]
    return [total[bit] % 2**24 for pair in range(32) for bit in (pair, pair + 32)]


def fingerprints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return {row.id: row.fingerprint for row in multiset_hash.fingerprints(rows, ["id"]).collect()}


def test_likeness_falls_with_the_shared_text(spark):
    draw = random.Random(4)
    words = [f"w{draw.randrange(10**6)}" for _ in range(900)]
    texts = [" ".join(words[:600]), " ".join(words[:500] + words[600:700]), " ".join(words[:300] + words[600:]), " ".join(words[600:]), ""]
    found = fingerprints(spark, texts)
    near = spark.range(1).select(*[multiset_hash.likeness(F.lit(found[0]), F.lit(found[place])) for place in range(5)]).first()
    assert near[0] == 1 and near[4] == 0 and near[1] > near[2] > near[3] and near[1] == pytest.approx(5 / 6, abs=0.15)
