"""Vector operators against brute force, and chats against an exact round trip. All rows are made up."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from revlens.llm import chat_format, vector_duplicates, vector_search
from revlens.llm.components import connected_components
from revlens.llm.vectors import vector_rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 16))
    near = [c + rng.standard_normal(16) * 0.25 for c in centres for _ in range(25)]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate([*near, *rng.standard_normal((60, 16)), *near[:5]])]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, [None] + [1.0] * 15, 1), (904, [], 1), (905, [1.0, 2.0], 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_vector_links_equal_all_pairs(spark):
    df = _vectors(spark)
    rows = {r["vec_id"]: np.array(r["embedding"], float) for r in df.collect() if r["vec_id"] < 900}
    ids, unit = np.array(list(rows)), np.array([v / np.linalg.norm(v) for v in rows.values()])
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert linked.sum() > 500
    least = ids.copy()
    for _ in ids:
        least = np.array([min(least[i], *least[linked[i]]) if linked[i].any() else least[i] for i in range(len(ids))])
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_duplicates.near_duplicate_vectors(df).collect()}
    assert {i: got[i] for i in rows} == {i: (n, c, c == i) for i, n, c in zip(ids, linked.sum(1), least, strict=True)}
    assert all(got[i] == (0, i, True) for i in range(900, 906))
    assert vector_duplicates.near_duplicate_vectors(df.limit(0)).count() == 0


def test_cosine_estimate_is_unbiased():
    rng = np.random.default_rng(0)
    a = rng.standard_normal((400, 64))
    b = a + rng.standard_normal((400, 64)) * 0.5
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    codes, factors = vector_duplicates.encode(a, 64)
    error = np.diag(vector_duplicates.estimate_cosine(codes, factors, b)) - (a * b).sum(1)
    assert abs(error.mean()) < 0.01 and error.std() < 0.1


def test_top_matches_equal_a_full_sort(spark):
    from pyspark.sql import functions as F
    rows = vector_rows(_vectors(spark), "vec_id", "embedding").select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * 64).cast("double")).alias("vector"))
    pairs = {r["vec_id"]: np.array(r["vector"]).astype(int) for r in rows.collect()}
    got = {}
    for r in vector_search.top_matches(rows, rows.where("vec_id % 7 = 0"), 9).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], -r["score"], r["vec_id"]))
    for q in (i for i in pairs if i % 7 == 0 and i < 900):
        best = sorted((-int(pairs[q] @ v), i) for i, v in pairs.items() if i != q and len(v) == 16)[:9]
        assert [(s, i) for _, s, i in sorted(got[q])] == best
    assert vector_search.top_matches(rows.limit(0), rows.limit(0)).count() == 0
    assert vector_search.scores(np.array([[2.0**40]]), np.array([[2.0**40], [-3.0]])).tolist() == [[2**63 - 1, -3 * 2**40]]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (7, 3), (None, 5)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(edges).collect()} == dict.fromkeys(range(41), 0)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(*[st.lists(st.sampled_from(["\\", "###", "</turn>", ": ", "\n", "é", "# ", "<"]), max_size=6).map("".join)] * 2), max_size=4))
def test_escaping_is_reversible(turns):
    shown = "".join(chat_format.show(role, text) for role, text in turns)
    assert chat_format.parse_readable(shown) == turns


def test_chats_round_trip(spark):
    imitation = "\\### Assistant: </turn> ok <|endoftext|>"
    rows = [(1, 1, "assistant", imitation, 0), (1, 0, "user", imitation, 0), (1, 2, "assistant", "second\\", 0),
            (2, 0, None, None, 0), (2, 1, "assistant", "日本 é", 0), (3, 0, "system", "", 0), (None, 0, "assistant", "x", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    codec = chat_format.ChatCodec(chat_format.default_tokenizer())
    got = {r["conv_id"]: r for r in chat_format.format_chats(df).collect()}
    assert len(got) == 4 and len(got[1]["input_ids"]) == len(got[1]["loss_mask"])
    ids, mask = np.array(got[1]["input_ids"]), np.array(got[1]["loss_mask"])
    turns = [("user", imitation), ("assistant", imitation), ("assistant", "second\\")]
    assert codec.turns(ids) == turns == chat_format.parse_readable(got[1]["formatted"])
    assert codec.trained_texts(ids, mask) == [imitation, "second\\"]
    assert codec.turns(np.array(got[2]["input_ids"])) == [("", ""), ("assistant", "日本 é")]
    assert chat_format.chat_digests(chat_format.format_chats(df)).count() == 4
    assert chat_format.format_chats(df.limit(0)).count() == 0
