"""Nearest neighbours against brute force, and transcripts with known speakers."""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from weekcast.llm import chat, neighbours


def table(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in one] if one is not None else None) for i, one in enumerate(vectors)],
                                 "vec_id long, embedding array<double>")


def test_neighbours_reach_their_recall(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(20, 16))
    vectors = centres[draw.integers(0, 20, 3_000)] + 0.3 * draw.normal(size=(3_000, 16))
    found = neighbours.nearest_neighbours(table(spark, vectors), F.col("vec_id") % 50 == 0, top=10).toPandas()
    scores = vectors @ vectors[::50].T
    hits = 0
    for place, query in enumerate(range(0, 3_000, 50)):
        own = found[found.query_id == query].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and query not in set(own.vec_id)
        np.testing.assert_allclose(own.score, scores[own.vec_id, place], rtol=1e-12)
        best = np.argsort(-np.where(np.arange(3_000) == query, -np.inf, scores[:, place]))[:10]
        hits += len(set(best) & set(own.vec_id))
    assert hits / 600 >= 0.9


def test_copies_tie_by_id_and_odd_vectors_take_no_part(spark):
    same = [1.0, 0.0]
    vectors = [same] * 40 + [None, [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [0.5, 0.5]]
    found = neighbours.nearest_neighbours(table(spark, vectors), F.col("vec_id") % 20 == 0, top=5).toPandas()
    assert {query: list(own.sort_values("rank").vec_id) for query, own in found.groupby("query_id")} == {
        0: [1, 2, 3, 4, 5], 20: [0, 1, 2, 3, 4]}
    few = neighbours.nearest_neighbours(table(spark, [same, [0.5, 0.5]]), F.col("vec_id") == 0).collect()
    assert [(row["rank"], row.vec_id, row.score) for row in few] == [(1, 1, 0.5)]
    assert neighbours.nearest_neighbours(table(spark, [same]).limit(0), F.col("vec_id") == 0).count() == 0


def test_every_query_gets_its_neighbours(spark):
    for seed in range(3):
        draw = np.random.default_rng(seed)
        vectors = draw.normal(size=(12, 64))[draw.integers(0, 12, 200)] * 4 + draw.normal(size=(200, 64))
        found = neighbours.nearest_neighbours(table(spark, vectors), F.col("vec_id") % 20 == 0).groupBy("query_id").count().collect()
        assert {row.query_id: row["count"] for row in found} == {query: 20 for query in range(0, 200, 20)}


def test_viterbi_finds_the_best_of_all_paths():
    draw = np.random.default_rng(3)
    size = len(chat.STATES)
    moves = [(before, state, int(draw.integers(1, 50))) for before in range(size + 1) for state in range(size)]
    seen = [(place, value, state, int(draw.integers(1, 50))) for place, values in enumerate(
        (("user", "none", "other"), ("start", "text", "blank"), ("short", "short?", "blank"))) for value in values for state in range(size)]
    model = chat.RoleModel(pd.DataFrame(moves, columns=["before", "state", "count"]),
                           pd.DataFrame(seen, columns=["place", "value", "state", "count"]))
    lines = ["User: hello?", "well", "", "Note: one", "so?"]
    shown = [sum(table.get(value, table[""]) for table, value in zip(model.seen, features)) for features in chat.line_features(lines)]

    def chance(path):
        return sum(model.moves[before, state] + shown[place][state] for place, (before, state) in enumerate(zip((-1, *path), path)))

    best = max(itertools.product(range(size), repeat=len(lines)), key=chance)
    assert tuple(model.states(lines)) == best


def test_lettered_options_are_no_speakers():
    # A made-up question with options.
    lines = ["Q: which town is it?", "a) Lyon", "b) Paris", "(a) Nice", "a: none", "A: Lyon"]
    assert [marker for marker, *_ in chat.line_features(lines)] == ["user", "none", "none", "none", "none", "assistant"]


def test_roles_come_back_without_some_markers(spark):
    # Made-up chats. A missing marker is recovered from the order of speakers.
    def lines(*turns):
        return [(line, role, place == 0) for role, text in turns for place, line in enumerate(text.split("\n"))]

    taught = [lines(("user", f"User: how is number {i}?"), ("assistant", "Assistant: it is fine,\nas far as I can see."),
                    ("user", "User: thanks"), ("assistant", "Assistant: any time.")) for i in range(30)]
    taught += [lines(("user", "User: hello?"), ("assistant", "well, hello there."), ("user", "User: bye")) for _ in range(10)]
    model = chat.fit_role_model(spark.createDataFrame([(one,) for one in taught],
                                                      "lines array<struct<text: string, role: string, opens: boolean>>"))
    texts = ["### Human: what is it?\n### AI: a test.\nIt has two lines.", "Q: hello?\nwell, hello there.\nQ: bye", None, " \n "]
    found = chat.parse_transcripts(spark.createDataFrame([(one,) for one in texts], "text string"), model).collect()
    assert [[tuple(turn) for turn in row.turns] for row in found] == [
        [("user", "what is it?"), ("assistant", "a test.\nIt has two lines.")],
        [("user", "hello?"), ("assistant", "well, hello there."), ("user", "bye")], [], []]
    assert found[0].chat == "<|user|>\nwhat is it?<|end|>\n<|assistant|>\na test.\nIt has two lines.<|end|>"
    assert found[2].chat == ""
