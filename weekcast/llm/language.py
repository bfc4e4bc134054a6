"""Language identification by word frequencies, backing off to character n-grams.

A word the model knows scores its log frequency in each language. For an unseen word, each position
scores the longest known n-gram that starts there, and the word scores their mean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.common import read_table, written

UNKNOWN = "und"
LONGEST_GRAM = 5
_WORDS = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Log frequencies of words and n-grams by language, with a bounded cache of unseen words' scores."""

    def __init__(self, words: pd.DataFrame, grams: pd.DataFrame, cached_words: int = 300_000):
        self.languages = sorted(set(words["lang"]))
        self.cached_words = cached_words
        self.word_rows, self.scores = self._log_frequencies(words)
        self.gram_rows, self.gram_scores = self._log_frequencies(grams)
        self.seen: dict[str, int] = {}
        self.unseen = np.zeros((0, len(self.languages)))

    def _log_frequencies(self, counts: pd.DataFrame) -> tuple[dict[str, int], np.ndarray]:
        """Row of each unit, and its log frequencies; a unit new to a language counts the same in all, however few texts it has."""
        rows = {unit: row for row, unit in enumerate(sorted(set(counts["unit"])))}
        table = np.zeros((len(rows), len(self.languages)))
        np.add.at(table, (counts["unit"].map(rows).to_numpy(int), counts["lang"].map(self.languages.index).to_numpy(int)),
                  counts["count"].to_numpy(float))
        totals = table.sum(axis=0)
        return rows, np.log(table / totals + 0.5 / totals.max()) if rows else table

    def _backoff(self, word: str) -> np.ndarray:
        """Mean score of the longest known n-grams of an unseen word; zeros if it has none."""
        marked, found = f"^{word}$", []
        for start in range(len(marked)):
            for size in range(min(LONGEST_GRAM, len(marked) - start), 0, -1):
                row = self.gram_rows.get(marked[start:start + size])
                if row is not None:
                    found.append(row)
                    break
        return self.gram_scores[found].mean(axis=0) if found else np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language of the whole text and its probability, all languages being equally likely before."""
        counts = Counter(_WORDS.findall((text or "").lower()))
        if not self.languages or not any(letter.isalpha() for word in counts for letter in word):
            return UNKNOWN, 0.0
        total, known = np.zeros(len(self.languages)), ([], [])
        for word, count in counts.items():
            row = self.word_rows.get(word)
            if row is None:
                score = self.seen.get(word)
                if score is None:
                    if len(self.seen) >= self.cached_words:
                        self.seen.clear()
                    score = self.seen[word] = self._backoff(word)
                total += count * score
            else:
                known[0].append(row)
                known[1].append(count)
        if known[0]:
            total += np.array(known[1], float) @ self.scores[known[0]]
        chances = np.exp(total - total.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def fit_language_model(labelled: DataFrame, documents: int = 4_000, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``documents`` texts per language, chosen by a hash of their ids.

    The model keeps every word and n-gram of these texts, so their number bounds its size. Rows without
    a text or language teach nothing.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null")
    shares = rows.groupBy("lang").agg((F.lit(float(documents)) / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(F.broadcast(shares), "lang").where(draw < F.col("share"))
    words = written(sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("unit"))
                    .groupBy("lang", "unit").count(), "language-words")
    marked = words.select("lang", "count", F.concat(F.lit("^"), "unit", F.lit("$")).alias("word"))
    grams = marked.select("lang", "count", F.explode(F.expr(f"""flatten(transform(sequence(1, least({LONGEST_GRAM}, length(word))), size ->
        transform(sequence(1, length(word) - size + 1), start -> substring(word, start, size))))""")).alias("unit"))
    grams = grams.groupBy("lang", "unit").agg(F.sum("count").alias("count"))
    return LanguageModel(*[counts.toArrow().to_pandas(strings_to_categorical=True) for counts in (words, grams)])


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` in column ``row``, with lang_pred and score of its text.

    A text that is null or has no letter gives ``und`` and 0, as does a model that learned nothing.
    An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    return docs.select(F.struct("*").alias("row"), predicted(F.col(text_col)).alias("found")).select("row", "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, by a checksum of their ids, teaches nothing."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "lang_pred", "score").withColumn("held_out", held_out)
