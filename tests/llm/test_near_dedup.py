"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import pytest

from tidyhouse.llm import near_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {i: shingles(text) for i, text in rows}
    top = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            common = len(sets[a] & sets[b])
            if common and top[a] != top[b] and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((top[a], top[b]))
                top = {k: low if v == high else v for k, v in top.items()}
    return {i: (len(sets[i]), top[i], top[i] == i) for i in ids}


def with_own_ending(common, own, i):
    """Made-up texts that share their first words; two of them have a similarity of about common / (common + 2 * own)."""
    return " ".join([f"shared{k}" for k in range(common + 4)] + [f"own{i}x{k}" for k in range(own)])


@pytest.mark.parametrize("block_shingles", [near_dedup.BLOCK_SHINGLES, 3000])
def test_groups_equal_brute_force(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block_shingles)
    rng = random.Random(4)
    base = [" ".join(f"b{g}w{rng.randrange(4000)}" for _ in range(120)) for g in range(6)]
    rows = [(i, with_own_ending(80, 18, i)) for i in range(60)]
    for i in range(60, 240):
        words = rng.choice(base).split(" ")
        for _ in range(rng.randrange(7)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
        rows.append((i, " ".join(words)))
    rows += [(300, None), (301, ""), (302, " \n"), (303, "One two"), (304, "one\ttwo"), (305, "word " * 50_000), (306, "word " * 9)]
    rng.shuffle(rows)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows)


def test_texts_just_under_the_limit_never_become_a_list_of_all_pairs(spark, monkeypatch):
    written, stage = {}, near_dedup.stage

    def counted(df, name):
        table = stage(df, name)
        written[name, len(written)] = table.count()
        return table

    monkeypatch.setattr(near_dedup, "stage", counted)
    monkeypatch.setattr("tidyhouse.llm.graph.stage", counted)
    rows = [(i, with_own_ending(80, 18, i)) for i in range(600)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("component_id = doc_id and kept").count() == 600
    assert max(written.values()) <= 600 * near_dedup.BANDS, written
