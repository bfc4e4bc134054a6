"""Fill-in-the-middle training texts, arranged with piece tables.

A document is cut at line ends into a prefix, a middle and a suffix, and rearranged so that a model
sees the prefix and the suffix before it writes the middle. The text itself is never copied around: a
piece table lists pieces of two buffers that do not change, the text and the sentinels. Cutting splits
pieces, an arrangement permutes them, and the inverse permutation restores the document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.common import read_table

#: Stand before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")

#: Pieces in the order of each form. Prefix, middle and suffix are pieces 0 to 2, their sentinels 3, 5 and 4.
FORMS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

RESULT = "n_lines long, form string, prefix_chars long, middle_chars long, text string, sha256 string"


class PieceTable:
    """A text given by pieces (buffer, start, end) of unchanging buffers."""

    def __init__(self, buffers: Sequence[str], pieces: Iterable[tuple[int, int, int]] | None = None):
        self.buffers = buffers
        self.pieces = list(pieces) if pieces is not None else [(0, 0, len(buffers[0]))]

    def cut(self, places: Iterable[int]) -> PieceTable:
        """Split the piece that holds each place, counted in characters of the text; empty pieces are kept."""
        places, pieces, at = sorted(places), [], 0
        for buffer, start, end in self.pieces:
            while places and places[0] <= at + end - start:
                middle = start + places.pop(0) - at
                pieces.append((buffer, start, middle))
                at, start = at + middle - start, middle
            pieces.append((buffer, start, end))
            at += end - start
        return PieceTable(self.buffers, pieces)

    def permuted(self, order: Sequence[int]) -> PieceTable:
        """The pieces in another order; pieces that ``order`` does not name are left out."""
        return PieceTable(self.buffers, [self.pieces[place] for place in order])

    def parts(self) -> Iterator[str]:
        """The text of each piece."""
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def text(self) -> str:
        """The whole text."""
        return "".join(self.parts())

    def sha256(self) -> str:
        """Hash of the text in UTF-8, taken piece by piece."""
        digest = hashlib.sha256()
        for part in self.parts():
            digest.update(part.encode())
        return digest.hexdigest()


def arranged(text: str | None, draw: str, rate: int = 100, spm_rate: int = 50) -> tuple:
    """``RESULT`` for one text; ``draw`` is hashed to choose both cuts and the form."""
    text = text or ""
    ends = [0, *(found.end() for found in re.finditer(r"\n", text))]
    if ends[-1] < len(text):
        ends.append(len(text))
    whole, digest = PieceTable((text, "".join(SENTINELS))), hashlib.sha256(draw.encode()).digest()
    first, second, use, kind = (int.from_bytes(digest[at:at + 4], "big") for at in range(0, 16, 4))
    if not text or any(sentinel in text for sentinel in SENTINELS) or use % 100 >= rate:
        return len(ends) - 1, "plain", None, None, text, whole.sha256()
    start, end = sorted((ends[first % len(ends)], ends[second % len(ends)]))
    form = "spm" if kind % 100 < spm_rate else "psm"
    pieces, at = whole.cut((start, end)).pieces, 0
    for sentinel in SENTINELS:
        pieces.append((1, at, at + len(sentinel)))
        at += len(sentinel)
    found = PieceTable(whole.buffers, pieces).permuted(FORMS[form])
    return len(ends) - 1, form, start, end - start, found.text(), found.sha256()


def restored(text: str, form: str) -> str:
    """The document from which ``arranged`` made ``text`` in ``form``."""
    if form == "plain":
        return text
    order, cuts = FORMS[form], []
    for piece in order[::2]:  # every other piece is a sentinel
        at = text.index(SENTINELS[piece - 3], cuts[-1] if cuts else 0)
        cuts += [at, at + len(SENTINELS[piece - 3])]
    # The first cut, before the first sentinel, would only give an empty piece.
    return PieceTable((text,)).cut(cuts[1:]).permuted([order.index(piece) for piece in range(3)]).text()


def infill_documents(docs: DataFrame, rate: int = 100, spm_rate: int = 50, seed: int = 7, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` in column ``row``, and its rearranged text in ``infill``, with lines and characters of its parts.

    ``rate`` percent of the documents are rearranged, of these ``spm_rate`` percent with the suffix
    first. Which ones, and where they are cut, depends only on ``seed`` and the id, so reruns agree and
    rows that share an id share their draw; null ids draw alike. Empty and null texts, and texts that
    hold a sentinel, stay plain. An empty table gives an empty result.
    """
    names = [part.split()[0] for part in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def infill(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, draws in batches:
            yield pd.DataFrame([arranged(text, draw, rate, spm_rate) for text, draw in zip(texts, draws)],
                               columns=names, dtype=object)

    draw = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    return docs.select(F.struct("*").alias("row"), infill(F.col(text_col), draw).alias("infill"))


def restored_text(text: Column, form: Column) -> Column:
    """Column of ``restored``."""
    @F.pandas_udf("string")
    def of_texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, forms in batches:
            yield pd.Series([restored(text, form) for text, form in zip(texts, forms)], dtype=object)

    return of_texts(text, form)


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, form and parts of every document's fill-in-the-middle text, and hashes of it and of the restored text."""
    found = infill_documents(read_table(spark, data_dir, "documents"))
    return found.select("row.doc_id", F.col("infill.n_lines").alias("n"), "infill.form", "infill.prefix_chars",
                        "infill.middle_chars", F.col("infill.sha256").alias("output_sha256"),
                        F.sha2(restored_text(F.col("infill.text"), F.col("infill.form")), 256).alias("restored_sha256"))
