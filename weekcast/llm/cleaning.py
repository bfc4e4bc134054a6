"""Line-first quality rules: remove failing lines, then reject documents that lose too much.

Documents also fail on their whole text when they have too few words or repeat long passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.common import read_table

WINDOW = 8            # words of a passage that counts as repeated
MIN_WORDS = 20
MAX_REPEATED = 30     # percent of words in repeated passages
MAX_REMOVED = 0.5     # share of a document's characters that removed lines may hold

# Phrases of web pages' frames: consent banners, legal footers, calls to act.
BOILERPLATE = re.compile(
    r"all rights reserved|accept (?:all )?cookies|we use cookies|cookie policy|privacy policy|terms of (?:use|service)"
    r"|sign up for|subscribe to our|enable javascript|click here|follow us on|skip to (?:main )?content|lorem ipsum"
    r"|alle rechte vorbehalten|wir verwenden cookies|datenschutzerklärung|tous droits réservés|nous utilisons des cookies"
    r"|politique de confidentialité|todos los derechos reservados|utilizamos cookies|política de privacidad"
    r"|tutti i diritti riservati|utilizziamo i cookie|todos os direitos reservados|все права защищены|мы используем cookie"
    r"|版权所有|隐私政策|無断転載|プライバシーポリシー", re.I)
# Between the items of a menu; quotation marks and dots inside words are none.
QUOTED = re.compile(r"«[^»]*»|»[^«]*«")
SEPARATOR = re.compile(r"\s*\|\s*|\s+[»›•·>]\s+")
# The end of a sentence in any script, with the marks that may close after it, or a closing quotation mark.
ENDS = re.compile(r"(?:[.!?:;…。！？；：؟۔।॥።]|[”»」』])[\s\"'”’»«“)\]」』）》】›]*\Z")
LOUD = re.compile(r"[!?*#=~_&$%-]{2,}")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces: two letters count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "removed_chars long, kept boolean, clean_text string")


def _is_menu(line: str) -> bool:
    """Whether separators stand between short items."""
    items = SEPARATOR.split(QUOTED.sub(" ", line))
    return len(items) > 2 and len(line) < 30 * len(items)


def line_fails(line: str) -> bool:
    """Whether a line is a menu, boilerplate, shouted punctuation or a scrap without an end, in any language."""
    count = len(line.split())
    if not count:
        return False
    if not line.isascii():
        count += len(UNSPACED.findall(line)) // 2
    return bool(_is_menu(line)
                or len(LOUD.findall(line)) >= max(3, count / 4)
                or count < 40 and BOILERPLATE.search(line)
                or count < 4 and not ENDS.search(line))


def _repeated_words(words: list[bytes]) -> int:
    """Words in windows of eight that occur at least twice, the first occurrence included."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - WINDOW + 1
    windows = np.zeros(count, np.uint64)
    for place in range(WINDOW):  # a polynomial of the words' 64-bit hashes tells windows apart
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[place:place + count]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words), bool)
    for place in range(WINDOW):
        covered[starts + place] = True
    return int(covered.sum())


def assess(text: str | None) -> tuple:
    """Counts, verdicts and the cleaned text of one document; a null counts as an empty text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = _repeated_words(words)
    spaces = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED * len(words)
    kept = [line for line in text.split("\n") if not line_fails(line)]
    clean = "\n".join(kept)
    removed = len(text) - len(clean)
    return (len(words), len(text) - spaces, len(data) - len(data.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated, failed, removed,
            not failed and removed <= MAX_REMOVED * len(text), clean)


def quality_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` in column ``row``, and the counts, verdicts and cleaned text of its text in ``quality``.

    A null text counts as empty, and fails. An empty table gives an empty result.
    """
    @F.pandas_udf(RESULT)
    def assessed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in RESULT.split(", ")]
        for texts in batches:
            yield pd.DataFrame([assess(text) for text in texts], columns=names)

    # Called non-deterministic, so that a filter on the verdict does not assess each text a second time.
    assessed = assessed.asNondeterministic()
    return docs.select(F.struct("*").alias("row"), assessed(F.col(text_col)).alias("quality"))


def clean_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with failing lines removed from their texts; other columns unchanged."""
    passed = quality_rules(docs, text_col).where("quality.kept")
    return passed.select(*[F.col("quality.clean_text").alias(name) if name == text_col else F.col("row")[name].alias(name)
                           for name in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules(read_table(spark, data_dir, "documents")).select(
        "row.doc_id", *[f"quality.{name}" for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "removed_chars", "kept")])
