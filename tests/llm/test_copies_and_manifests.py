"""Exact duplicates, Merkle manifests and collocations against brute force on small made-up texts, odd rows included."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from revlens.llm import collocations, exact_duplicates, merkle

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, part string, node string, run long"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    words = ["the", "of", "and", "a", "tree", "Stone", "river", "été", "x\x01y", "7"]
    def text():
        out = " ".join(rng.choice(words) for _ in range(rng.randint(0, 30)))
        return re.sub(" ", lambda m: rng.choice([" "] * 12 + ["\t", "  ", ". ", "\n", ", "]), out)
    texts = [text() for _ in range(150)] + ["the long winding river of stone and tree, again"] * 120 + [None, "", " ", "\n", "copy", "copy ", "z" * 100_000]
    rng.shuffle(texts)
    rows = [(i * 3 - 20, t, rng.choice(["s", None]), rng.choice(["en", "en", "en", "de", "", None]), rng.choice([None, 5]), "clash", "clash", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, "copy", None, None, None, None, None, None)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize(("keep", "best"), [("largest", max), ("smallest", min)])
def test_exact_duplicates_equal_grouping_by_text(docs, none, keep, best):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r["text"] or ""].append(r["doc_id"])
    want = Counter()
    for text, ids in groups.items():
        keep_id = best([i for i in ids if i is not None], default=None)
        for place, i in enumerate(sorted(ids, key=lambda i: i != keep_id)):
            want[i, keep_id, len(ids), place == 0, sha256(text.encode()).hexdigest()] += 1
    result = exact_duplicates.exact_duplicates(docs, keep=keep)
    assert Counter(tuple(r) for r in result.collect()) == want
    assert exact_duplicates.exact_duplicates(none).count() == 0


def test_copies_spread_over_many_ranges_are_one_group(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    got = exact_duplicates.exact_duplicates(docs).where("group_size > 1")
    assert got.select("keep_id", "group_size").distinct().collect() == [(1, 3333)] and got.where("kept").count() == 1


def test_texts_can_be_normalised(spark):
    docs = spark.createDataFrame([(1, "Ab "), (2, "ab"), (3, "b")], "doc_id long, text string")
    got = exact_duplicates.exact_duplicates(docs, normalise=lambda t: F.lower(F.trim(t)))
    assert {(r["doc_id"], r["keep_id"]) for r in got.collect()} == {(1, 1), (2, 1), (3, 3)}


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root and siblings of every node, level by level."""
    siblings, groups, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], list(nodes)
    while len(level) > 1:
        for at, members in enumerate(groups):
            other = level[at ^ 1] if at ^ 1 < len(level) else ""
            for i in members:
                siblings[i].append(other)
        level = [_h(*level[i:i + 2]) for i in range(0, len(level), 2)]
        groups = [sum(groups[i:i + 2], []) for i in range(0, len(groups), 2)]
    return level[0], siblings


def _leaf(r, **changed):
    values = [changed.get(c, r[c]) for c in merkle.FIELDS]
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("height", [2, 12])
def test_manifest_equals_a_tree_built_level_by_level(docs, none, height):
    rows = sorted(docs.collect(), key=lambda r: (r["lang"] is not None, (r["lang"] or "").encode(), r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r)))
    trees = defaultdict(list)
    for r in rows:
        trees[r["lang"]].append(r)
    built = {lang: _tree([_leaf(r) for r in members]) for lang, members in trees.items()}
    root, top = _tree([subroot for subroot, _ in built.values()])
    want = Counter()
    for (lang, members), above in zip(trees.items(), top, strict=True):
        for r, siblings in zip(members, built[lang][1], strict=True):
            want[r["doc_id"], _leaf(r), built[lang][0], root, (*siblings, *above), r["n_chars"] is None] += 1
    received = docs.withColumn("back", F.col("n_chars") + 1)
    got = merkle.check_received(merkle.manifest(received, received={"n_chars": "back"}, height=height)).collect()
    assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], (*r["siblings"], *r["top_siblings"]), r["verified"]) for r in got) == want
    assert merkle.manifest(none).count() == 0


def _brute_collocations(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for r in rows:
        lang = "und" if r["lang"] is None else r["lang"]
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in r["text"] or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        common = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in common.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in common.items()):
                continue
            score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("least", "top"), [(2, 10_000), (25, 7)])
def test_collocations_equal_counting_every_phrase(docs, none, least, top):
    got = sorted(tuple(r) for r in collocations.collocations(docs, least, top).collect())
    assert got == _brute_collocations(docs.collect(), least, top) and got
    assert collocations.collocations(none).count() == 0


def test_scores_of_huge_counts_are_exact(spark, monkeypatch):
    # Made-up counts whose products pass 64 bits.
    a, left, right, n = 10**13 + 7, 3 * 10**13 + 1, 10**13 + 9, 10**15 + 3
    phrases = spark.createDataFrame([("en", "p q", 2, a), ("en", "p", 1, left), ("en", "q", 1, right)], "lang string, phrase string, size int, f long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: (phrases, spark.createDataFrame([("en", n)], "lang string, n long")))
    assert collocations.collocations(phrases).first()["score"] == 1000 * a * n // (left * right)
