"""Recover the speakers of plain-text chat transcripts and render them in one canonical format.

The lines of a transcript are the observations of a hidden Markov model. Its states say who speaks
and whether the line opens a turn; a line shows a speaker marker, if any, and a few features of its
form. Viterbi's algorithm finds the most probable speakers, also where markers are missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = [(role, opens) for role in ROLES for opens in (True, False)]

#: Names that transcripts give to each role. A single letter is one only as a capital before a colon: a) lists an option.
NAMES = {
    "system": "system|instructions?|context",
    "user": "user|human|customer|question|prompt|me|(?-i:Q)(?=\\s*:)",
    "assistant": "assistant|ai|bot|agent|answer|response|model|(?-i:A)(?=\\s*:)",
}
MARKER = re.compile(r"\s*(?:[#>*\[(<|]+\s*)?(?:" + "|".join(f"(?P<{role}>{names})" for role, names in NAMES.items())
                    + r")\s*(?:[\])>*|]+\s*:?|:)[*\s]*", re.I)
OTHER_MARKER = re.compile(r"\s*[A-Z]\w{0,20}(?: [A-Z]\w{0,20})?:\s")


def line_features(lines: list[str]) -> list[tuple[str, str, str]]:
    """For each line: its speaker marker, what stands before it, and its form."""
    features, before = [], "start"
    for line in lines:
        found = MARKER.match(line)
        marker = found.lastgroup if found else "other" if OTHER_MARKER.match(line) else "none"
        length = "blank" if not line.strip() else "short" if len(line) < 200 else "long"
        features.append((marker, before, length + "?" * line.rstrip().endswith("?")))
        before = "blank" if length == "blank" else "text"
    return features


class RoleModel:
    """Log probabilities of the first state, of each next state, and of each feature in each state."""

    def __init__(self, transitions: pd.DataFrame, features: pd.DataFrame):
        size = len(STATES)
        moves = np.full((size + 1, size), 0.1)  # the last row: from the start
        for row in transitions.itertuples():
            moves[row.before, row.state] += row.count
        self.moves = np.log(moves / moves.sum(axis=1, keepdims=True))
        self.seen: list[dict[str, np.ndarray]] = []
        for place in range(3):
            own = features[features["place"] == place]
            table = {value: np.full(size, 0.1) for value in {*own["value"], ""}}  # "": any unseen value
            for row in own.itertuples():
                table[row.value][row.state] += row.count
            total = np.sum(list(table.values()), axis=0)
            self.seen.append({value: np.log(counts / total) for value, counts in table.items()})

    def states(self, lines: list[str]) -> list[int]:
        """The most probable state of each line."""
        score, back = None, []
        for features in line_features(lines):
            seen = sum(table.get(value, table[""]) for table, value in zip(self.seen, features))
            if score is None:
                score = self.moves[-1] + seen
            else:
                paths = score[:, None] + self.moves[:-1]
                back.append(paths.argmax(axis=0))
                score = paths.max(axis=0) + seen
        path = [int(score.argmax())] if lines else []
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def turns(self, transcript: str | None) -> list[dict]:
        """The transcript's turns in order, with role and text, markers and outer blanks removed."""
        lines = (transcript or "").split("\n") if (transcript or "").strip() else []
        turns: list[dict] = []
        for line, state in zip(lines, self.states(lines)):
            role, opens = STATES[state]
            if opens or not turns or turns[-1]["role"] != role:
                found = MARKER.match(line)
                turns.append({"role": role, "text": [line[found.end():] if found else line]})
            else:
                turns[-1]["text"].append(line)
        return [{"role": turn["role"], "text": "\n".join(turn["text"]).strip()} for turn in turns]


def fit_role_model(labelled: DataFrame, transcripts: int = 20_000) -> RoleModel:
    """Learn from ``labelled``: rows with an array ``lines`` of (text, role, opens), one row per transcript.

    About ``transcripts`` rows are used, chosen by a hash of their lines. Lines of unknown role teach nothing.
    """
    count = labelled.count()
    share = F.pmod(F.xxhash64("lines"), F.lit(1 << 30)) < int(min(1.0, transcripts / max(count, 1)) * (1 << 30))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lines in batch["lines"]:
                before = len(STATES)
                for line, features in zip(lines, line_features([one["text"] or "" for one in lines])):
                    if line["role"] not in ROLES:
                        continue
                    state = STATES.index((line["role"], bool(line["opens"])))
                    rows += [(-1, str(before), state), *[(place, value, state) for place, value in enumerate(features)]]
                    before = state
            yield pd.DataFrame(rows, columns=["place", "value", "state"]).groupby(
                ["place", "value", "state"], as_index=False).size()

    counts = labelled.where(share).select("lines").mapInPandas(counted, "place int, value string, state int, size long").groupBy(
        "place", "value", "state").agg(F.sum("size").alias("count")).toPandas()
    moves = counts[counts["place"] < 0]
    return RoleModel(moves.assign(before=moves["value"].astype(int)), counts[counts["place"] >= 0])


def parse_transcripts(transcripts: DataFrame, model: RoleModel, text_col: str = "text") -> DataFrame:
    """Each row in column ``row``, its ``turns`` (role, text) and the canonical ``chat`` text.

    The canonical text writes each turn as ``<|role|>``, a line feed, its text and ``<|end|>``. A null
    or blank transcript has no turns and an empty text. An empty table gives an empty result.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.turns(text) for text in texts], dtype=object)

    chat = F.array_join(F.transform("turns", lambda turn: F.concat(
        F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>"))), "\n")
    return transcripts.select(F.struct("*").alias("row"), parsed(F.col(text_col)).alias("turns")).withColumn("chat", chat)
