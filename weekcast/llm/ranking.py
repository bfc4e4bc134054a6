"""Ranked lexical search with range-maximum tables over posting lists.

Documents are searched in blocks. In a block each term has a posting list, the documents that hold it
with the score it gives them, and a sparse table that finds the greatest score in any stretch of the
list. For a query, an interval of documents is bounded by the sum of its terms' greatest scores there.
The most promising intervals are split at their document of greatest impact, which is scored exactly,
until no interval left can hold one of the best documents. Nothing is approximated.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.common import read_table, written

ITEMS = 2_000          # queries that one pass over the documents answers
POSTINGS = 1_000_000   # of a block of documents
WIDTH = 128            # intervals that are split at once

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z is lower-cased.
_TO_TERMS = bytes(ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode().translate(_TO_TERMS).split()


class Queries:
    """Query texts as term numbers with their repeats. Texts that share an id are one query."""

    def __init__(self, items: pa.Table):
        rows: dict = {}
        for item, text in dict.fromkeys(zip(items.column(0).to_pylist(), items.column(1).to_pylist())):
            if found := terms(text):
                rows.setdefault(item, Counter()).update(found)
        self.ids = pa.array(list(rows), items.column(0).type)
        self.vocabulary = {term: number for number, term in enumerate(dict.fromkeys(term for counts in rows.values() for term in counts))}
        self.terms = [np.array([self.vocabulary[term] for term in counts], np.int64) for counts in rows.values()]
        self.repeats = [np.array(list(counts.values()), np.int64) for counts in rows.values()]


class Postings:
    """Posting lists of a block whose documents are numbered by rank of id, one after the other, in arrays."""

    def __init__(self, document: np.ndarray, term: np.ndarray, score: np.ndarray, documents: int, vocabulary: int):
        order = np.lexsort((document, term))
        self.documents = documents
        self.document, self.score = document[order], score[order]
        self.places = term[order] * documents + self.document  # ascending
        self.starts = np.searchsorted(self.places, np.arange(vocabulary + 1) * documents)
        # Level k holds the place of the greatest score among 2**k postings from each place on.
        self.greatest = [np.arange(len(order), dtype=np.int32)]
        longest, step = int(np.diff(self.starts).max(initial=0)), 1
        while 2 * step <= longest:
            left, right = self.greatest[-1][:-step], self.greatest[-1][step:]
            self.greatest.append(np.where(self.score[right] > self.score[left], right, left))
            step *= 2
        self.levels = np.cumsum([0, *(len(level) for level in self.greatest)])
        self.table = np.concatenate(self.greatest)

    def peaks(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greatest score among the postings [low, high), 0 if there is none, and its document."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        low = np.minimum(low, len(self.score) - 1)
        first = self.table[self.levels[level] + np.where(size > 0, low, 0)]
        second = self.table[self.levels[level] + np.where(size > 0, high - (1 << level), 0)]
        place = np.where(self.score[second] > self.score[first], second, first)
        return np.where(size > 0, self.score[place], 0), self.document[place]

    def search(self, terms: np.ndarray, repeats: np.ndarray, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``top`` best with at least score ``floor``; ties go to the smaller document."""
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        low, high, first = self.starts[terms][None], self.starts[terms + 1][None], np.zeros(1, np.int64)
        peak, where = self.peaks(low, high)
        while len(low):
            bound, strongest = (peak * repeats).sum(axis=1), (peak * repeats).argmax(axis=1)
            split_at = where[np.arange(len(low)), strongest]
            if len(found) == top:
                hopeful = (bound > scores[-1]) | (bound == scores[-1]) & (first < found[-1])
            else:
                hopeful = bound >= floor
            low, high, first, peak, where, bound, split_at = (
                values[hopeful] for values in (low, high, first, peak, where, bound, split_at))
            order = np.lexsort((first, -bound))
            now, later = order[:WIDTH], order[WIDTH:]
            document = split_at[now]
            # Where the document stands, or would stand, in each list.
            place = np.searchsorted(self.places, terms * self.documents + document[:, None])
            near = np.minimum(place, len(self.places) - 1)
            held = (place < high[now]) & (self.document[near] == document[:, None])
            exact = (np.where(held, self.score[near], 0) * repeats).sum(axis=1)
            found, scores = np.concatenate([found, document]), np.concatenate([scores, exact])
            best = np.lexsort((found, -scores))[:top]
            found, scores = found[best], scores[best]
            new_low, new_high = np.concatenate([low[now], place + held]), np.concatenate([place, high[now]])
            new_peak, new_where = self.peaks(new_low, new_high)
            low, high = np.concatenate([low[later], new_low]), np.concatenate([high[later], new_high])
            first = np.concatenate([first[later], first[now], document + 1])
            peak, where = np.concatenate([peak[later], new_peak]), np.concatenate([where[later], new_where])
            some = peak.any(axis=1)
            low, high, first, peak, where = (values[some] for values in (low, high, first, peak, where))
        return found, scores


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The documents of a batch by id, in blocks of about ``POSTINGS`` postings."""
    batch = batch.take(pc.sort_indices(batch.column("id")))
    block = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False)) // POSTINGS
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]))


def _answer(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """Best documents of one bounded set of queries, up to ``top`` from each block of documents."""
    context = docs.sparkSession.sparkContext
    queries = context.broadcast(Queries(items.toArrow()))
    id_type, item_type = docs.schema["id"].dataType.simpleString(), items.schema[0].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = queries.value.vocabulary.get
        for batch in batches:
            sizes, ends, numbers, repeats = [], [0], [], []
            for text in batch.column("text").to_pylist():
                words = terms(text)
                counts = Counter(map(number, words))
                counts.pop(None, None)
                sizes.append(len(words))
                numbers += counts.keys()
                repeats += counts.values()
                ends.append(len(numbers))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()),
                                   pa.ListArray.from_arrays(ends, pa.array(numbers, pa.int32())),
                                   pa.ListArray.from_arrays(ends, pa.array(repeats, pa.int32()))],
                                  ["id", "size", "terms", "counts"])

    lists = written(docs.mapInArrow(counted, f"id {id_type}, size long, terms array<int>, counts array<int>").where("size > 0"),
                    "term-lists")
    all_docs, all_terms = lists.agg(F.count(F.lit(1)), F.sum("size")).first()
    holders = np.zeros(len(queries.value.vocabulary))
    for row in lists.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * all_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        floors = [1] * len(asked.terms)  # a document counts if its score is above 0
        for block in (block for batch in batches for block in _blocks(batch) if batch.num_rows):
            held = pc.list_value_length(block.column("terms")).to_numpy(zero_copy_only=False)
            document = np.repeat(np.arange(len(held)), held)
            term = block.column("terms").flatten().to_numpy().astype(np.int64)
            count = block.column("counts").flatten().to_numpy().astype(np.int64)
            length = 75 + 25 * block.column("size").to_numpy() * all_docs // all_terms
            score = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[document]))
            postings = Postings(document, term, score, len(held), len(weights))
            for item, (numbers, repeats) in enumerate(zip(asked.terms, asked.repeats)):
                found, scores = postings.search(numbers, repeats, top, floors[item])
                if len(found) == top:
                    floors[item] = max(floors[item], int(scores[-1]))
                if len(found):
                    yield pa.record_batch([asked.ids.take(pa.array([item] * len(found))), block.column("id").take(pa.array(found)),
                                           pa.array(scores)], ["item_id", "id", "score"])

    return lists.where(F.size("terms") > 0).mapInArrow(searched, f"item_id {item_type}, id {id_type}, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 20, item_col: str = "item_id", id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for the text of each item: item_id, rank from 1, id and score.

    Queries are answered in sets of about ``ITEMS``, each set against all documents. Equal scores go to
    the smaller id, null ids last, and repeated rows are ranked one by one. Texts without terms, null and
    empty ones included, find nothing and are not found; so do empty tables.
    """
    asked = items.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = max(1, math.ceil(asked.count() / ITEMS))
    found = None
    for number in range(sets):
        some = _answer(texts, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == number), top)
        found = some if found is None else found.union(some)
    # Each part of the documents sends no more than its best, so no item's rows pile up.
    order = [F.desc("score"), F.asc_nulls_last("id")]
    for group in (["item_id", F.pmod(F.xxhash64("id"), F.lit(64))], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return found.select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
