import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyhouse.llm.nearest import nearest
from tidyhouse.llm.token_counts import TokenTree


def test_token_tree_equals_encoding_the_edited_text():
    tokenizers = pytest.importorskip("tokenizers")
    t = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    count = lambda parts: [len(x.ids) for x in t.encode_batch(parts, add_special_tokens=False)]
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice(["a", "bc", " ", "  ", "\n", "don't", "12", "é", ".", " the"]) for _ in range(rng.randrange(900)))
        tree = TokenTree(text, count)
        assert tree.total == count([text])[0]
        cuts = sorted(rng.randrange(len(text) + 1) for _ in range(2 * rng.randrange(6)))
        for start, end in list(zip(cuts[::2], cuts[1::2]))[::-1]:
            new = rng.choice(["", " ", "x", " new words ", "\n\n"])
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
        assert tree.total == count([text])[0]


def test_nearest_finds_nine_in_ten_of_the_true_neighbours(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = vectors.orderBy("vec_id").collect()
    x, ids = np.array([r.embedding for r in rows], np.float64), np.array([r.vec_id for r in rows])
    found = {}
    for r in nearest(vectors, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for q in np.flatnonzero(ids % 20 == 0):
        score = x @ x[q]
        score[q] = -np.inf
        hits.append(len(found[ids[q]] & set(ids[np.lexsort((ids, -score))[:20]].tolist())) / 20)
    assert np.mean(hits) >= 0.9, np.mean(hits)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 0.5), (2, 2, 0.5)]
    assert nearest(vectors.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("n", [20, 21, 24])
def test_small_tables_give_every_candidate(spark, n):
    rng = np.random.default_rng(n)
    x = [rng.normal(size=8 if i % 5 else 6).tolist() for i in range(n)]
    vectors = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>")
    padded = np.array([v + [0.0] * (8 - len(v)) for v in x])
    found = nearest(vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    wanted = []
    for q in range(0, n, 10):
        order = sorted((i for i in range(n) if i != q), key=lambda i: (-(padded[i] @ padded[q]), i))[:20]
        wanted += [(q, rank, i) for rank, i in enumerate(order, 1)]
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == wanted
