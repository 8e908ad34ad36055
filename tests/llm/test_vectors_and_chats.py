"""Vector searches, clustering and chat examples against plain Python. All vectors and chat turns are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from jobsift.llm import centroids, chat, hard_negatives, neighbours

NAN, INF = math.nan, math.inf
VECTORS = "vec_id long, embedding array<double>, label int, cell string, vector int"  # the last two clash with names inside the operators


def vectors(n=400, length=6, seed=5):
    """Clustered vectors with repeated ones and ties, then odd rows."""
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(9, length))
    rows = [(i, (middle[i % 9] + rng.integers(-2, 3, length) / 8).tolist(), int(rng.integers(4)), "x", 1) for i in range(n)]
    odd = [None, [], [None] * length, [NAN] + [0.0] * (length - 1), [INF] + [1.0] * (length - 1), [1.0] * (length + 1), [1e300] * length, [0.0] * length]
    return rows + [(n + 7 * k, v, 1, "x", 1) for k, v in enumerate(odd)] + [(n + 90, [1.0] * length, None, "x", 1), (None, [1.0] * length, 2, "x", 1)]


def usable(rows, length=6):
    return [r for r in rows if r[0] is not None and r[1] and len(r[1]) == length and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in r[1])]


@pytest.mark.parametrize("how", [hard_negatives.MultiIndex(), hard_negatives.MultiIndex(sample=40, cell=20, block=7, searches=5)])
def test_hard_negatives(spark, how):
    rows = vectors()
    got = hard_negatives.hard_negatives(spark.createDataFrame([*rows, rows[20]], VECTORS), "vec_id % 10 = 0", how=how)
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in usable(rows) if label is not None]
    expected = []
    for i, q, label in (r for r in kept if r[0] % 10 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), j, other == label) for j, v, other in kept if j != i)
        for s, j, _ in [r for r in ranked if r[2]][:5]:
            negatives = [r for r in ranked if not r[2] and -50 * s <= -100 * r[0] <= -95 * s][:3]
            expected += [(i, j, k + 1, r[1], -s, -r[0]) for k, r in enumerate(negatives)]
    assert len(expected) > 100 and sorted(map(tuple, got.collect())) == sorted(expected)


def test_cells_come_by_falling_bound():
    rng = np.random.default_rng(2)
    first, second = rng.normal(size=5), rng.normal(size=4)
    cells = list(hard_negatives.cells_by_bound(first, second))
    assert len({c[1:] for c in cells}) == 20 and [c[0] for c in cells] == pytest.approx(sorted((a + b for a in first for b in second), reverse=True))


def test_large_scores_stay_exact():
    q = np.array([[2**26 - 1, 1], [1, 2]])
    assert [list(map(int, s)) for s in hard_negatives.score_rows(q, q)] == [[(2**26 - 1) ** 2 + 1, 2**26 + 1], [2**26 + 1, 5]]


def test_clusters(spark):
    rows = vectors()
    got = centroids.cluster_vectors(spark.createDataFrame([*rows, rows[3]], VECTORS), k=5, rounds=4, length=6, scale=100).collect()
    kept = sorted((hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[0], [math.floor(100 * x) for x in r[1]]) for r in [*usable(rows), rows[3]])
    middle = [v for *_, v in kept[:5]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(middle))

    for _ in range(4):
        groups = [[v for *_, v in kept if nearest(v)[1] == c] for c in range(5)]
        middle = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else m for g, m in zip(groups, middle, strict=True)]
    found = [(i, *nearest(v)) for _, i, v in kept]
    total = [sum(d for _, d, c in found if c == k) for k in range(5)]
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middle]
    assert sorted(map(tuple, got)) == sorted((i, c, d, total[c], sum(total), digest[c]) for i, d, c in found)


def test_equal_centroids_give_the_smaller_number():
    x = np.array([[0, 0], [4, 0], [2, 0], [9, 9]])
    number, distance = centroids.nearest_centroid(x, np.array([[9, 9], [4, 0], [0, 0], [4, 0]]))
    assert number.tolist() == [2, 1, 1, 0] and distance.tolist() == [0, 0, 4, 0]


def test_empty_vector_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert centroids.cluster_vectors(empty).collect() == [] and hard_negatives.hard_negatives(empty, "true").collect() == []


TURNS = "conv_id long, turn long, role string, text string, example string, turns int"  # the last two clash with names inside the operator
TEXTS = [None, "", "hi", "two\nlines\n", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nno", "<\\|im_start|> <\\\\s> \\<s>", "<<SYS>> [<s> $1 \\", "é日本🎉", "long " * 40_000]


def conversations():
    rng = random.Random(4)
    rows = [(c, t, "assistant" if t % 2 else "user", rng.choice(TEXTS), "x", 1) for c in range(30) for t in range(rng.randint(1, 7))]
    return rows + [(40, 0, "a b\n<|im_end|>", "x", "x", 1), (40, None, None, "first", "x", 1), (40, 1, "assistant", "", "x", 1), (40, 1, "assistant", "", "x", 1)]


def test_chat_examples(spark):
    chats = {}
    for c, t, role, text, *_ in sorted(conversations(), key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        chats.setdefault(c, []).append((role or "", text or ""))
    examples = chat.chat_examples(spark.createDataFrame(conversations(), TURNS)).cache()
    rows = examples.collect()
    ends = {(c, k + 1) for c, turns in chats.items() for k, (role, _) in enumerate(turns) if role == "assistant" or k + 1 == len(turns)}
    assert sorted((r.conv_id, r.example) for r in rows) == sorted(ends)
    for r in rows:
        assert r.text.count(chat.START) == r.text.count(chat.END) == r.example
        assert (r.loss_length is None) == (chats[r.conv_id][r.example - 1][0] != "assistant")
        assert not any(mark in r.text for mark in chat.CONTROL[2:])
    back = {r.conv_id: r for r in chat.read_examples(examples).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in back.items()} == chats
    assert {c: r.replies for c, r in back.items()} == {c: [text for role, text in turns if role == "assistant"] for c, turns in chats.items()}
    assert back[40].formatted_chars == sum(len(r.text) for r in rows if r.conv_id == 40)


def test_chat_digests(spark):
    rows = [(1, 0, "user", "a<s>"), (1, 1, "assistant", "</s>é"), (2, 0, "user", None)]
    got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(chat.chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {1: (2, digest("user\na<s>\nassistant\n</s>é\n"), 5, digest("</s>é")), 2: (1, digest("user\n\n"), 0, digest(""))}
    assert chat.conversation_digests(chat.chat_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).collect() == []


def test_neighbours_of_tiny_repeated_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    rows = spark.createDataFrame([(1, [1e-200, 1e-200]), (2, [1e-200, 0.0]), (3, [1.0, 1.1]), (3, [1.0, 1.1]), (4, [1e300, -1e300])], schema)
    got = [(r.query_id, r["rank"], r.vec_id, round(r.score, 3)) for r in neighbours.nearest_neighbours(rows, rows.where("vec_id = 1")).collect()]
    assert sorted(got) == [(1, 1, 3, 0.999), (1, 2, 2, 0.707), (1, 3, 4, 0.0)]
    assert neighbours.nearest_neighbours(rows.limit(0), rows).collect() == []


def test_neighbours_in_many_cells(spark):
    """With structure in the vectors, few cells are visited and still hold the true neighbours."""
    rng = np.random.default_rng(6)
    middle = rng.normal(size=(40, 24))
    x = middle[np.arange(4000) % 40] + rng.normal(size=(4000, 24)) / 5
    x /= np.linalg.norm(x, axis=1)[:, None]
    how = neighbours.Hashing(cell=100)
    assert neighbours.cells_to_visit(x, neighbours.fit_codebook(x, 40, 8), 5, how.held) <= 10
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(df, df.where("vec_id % 100 = 0"), how=how).collect()}
    true = {(q, int(i)) for q in range(0, 4000, 100) for i in np.argsort(-(x @ x[q]))[:6] if i != q}
    assert len(got & true) >= 0.9 * len(true) == 180
