"""Manifest proofs, fill-in-the-middle texts and SimHash groups against plain versions on made-up rows."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tidyhouse.llm import manifest, simhash
from tidyhouse.llm.fill_middle import MARKERS, UnitIndex, fill_in_middle, original_text
from tidyhouse.llm.manifest import folded, inclusion_proofs, path_digest, record_digest
from tidyhouse.llm.simhash import fingerprint, similar_prints

WORDS = ["alpha", "Beta", "gamma", "süß", "日本", "x", "😀", "delta\x1cepsilon", "ZETA", "eta"]


def made_up_texts():
    rng = random.Random(3)
    long = [" ".join(rng.choices(WORDS, k=rng.randint(1, 400))) for _ in range(60)]
    near = [long[0] + " end", long[0].upper(), "start " + long[1]]
    return [*long, *near, long[2], None, "", " \n ", "one", "one two", "a <S> b", "é" * 5000, "word " * 300_000]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, [None, "", "é", "a", "b"][i % 5] if i > 40 else "big") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "a")], "doc_id long, text string, source string").withColumn(
        "digest", F.lit("clash")
    )


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_skip_list_finds_every_rank():
    text = " ".join(random.Random(1).choices(WORDS, k=3000))
    ends = [0, *(m.end() for m in re.finditer(r"[^ ]+ *", text))]
    index = UnitIndex(text, re.compile(r"[^ ]+ *"))
    assert index.units == 3000 and len(index.lanes) > 1
    assert [index.code_point(r) for r in range(3001)] == ends
    assert [UnitIndex(text).code_point(r) for r in range(len(text) + 1)] == list(range(len(text) + 1))
    assert UnitIndex("").code_point(0) == 0


@pytest.mark.parametrize("unit", [None, r"[^ ]+ *"])
def test_texts_come_back_from_every_form(texts, unit):
    moved = fill_in_middle(texts, unit=unit)
    rows = moved.withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    source = dict(enumerate(made_up_texts())) | {None: "no id"}
    assert len(rows) == texts.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = source[r.doc_id] or ""
        assert r.back == text
        assert r.n == (len(text) if unit is None else len(re.findall(unit, text)))
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None
        else:
            cut, end = r.prefix_chars, r.prefix_chars + r.middle_chars
            p, s, m = MARKERS
            first = p + text[:cut] + s + text[end:] if r.form == "psm" else s + text[end:] + p + text[:cut]
            assert r.output == first + m + text[cut:end]
    assert fill_in_middle(texts.where("false")).count() == 0


def plain_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def test_proofs_equal_a_plain_tree(texts):
    fields = [F.col("doc_id"), F.col("source"), F.col("text")]
    proofs = inclusion_proofs(texts.withColumn("leaf", record_digest(*fields)).drop("text"), F.col("leaf"), "source", "doc_id")
    found = proofs.select("row.*", F.col("leaf").alias("own"), "subroot", "root", path_digest("path").alias("proof"), folded(F.col("leaf"), F.col("path")).alias("fold")).drop("leaf")
    groups = {}
    for r in texts.collect():
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.text)))
        groups.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, _, leaf in sorted(groups[g])]) for g in order}
    root = plain_tree([trees[g][-1][0] for g in order])[-1][0]
    rows = found.collect()
    assert sorted((str(r.source), r.own, r.subroot) for r in rows) == sorted((str(g), leaf, trees[g][-1][0]) for g in order for leaf in trees[g][0])
    assert {r.root for r in rows} == {r.fold for r in rows} == {root}
    big = [r for r in rows if r.source == "big"]
    assert len(big) == 42 and len({r.proof for r in big}) == 41  # one document is there twice
    assert inclusion_proofs(texts.where("false").drop("text"), F.col("digest"), "source", "doc_id").count() == 0


def test_paths_are_never_broadcast(texts, monkeypatch, capsys):
    """Paths compress so well that a few megabytes of them can fill the memory of the driver that gathers a broadcast."""
    stage = manifest.stage

    def shown(df, name):
        if name == "starts":
            df.explain()
        return stage(df, name)

    monkeypatch.setattr(manifest, "stage", shown)
    inclusion_proofs(texts.drop("text"), F.col("digest"), "source", "doc_id").explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") >= 4 and "Broadcast" not in plan


def test_altered_leaf_does_not_fold_to_the_root(texts):
    leaves = texts.select("doc_id", "source", record_digest(F.col("text")).alias("leaf"))
    proofs = inclusion_proofs(leaves, F.col("leaf"), "source", "doc_id")
    assert proofs.where(folded(F.sha2(F.lit("other"), 256), F.col("path")) == F.col("root")).count() == 0


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints_read_whole_texts():
    for text in made_up_texts():
        if len(text or "") < 10_000:
            assert fingerprint(text) == plain_print(text)
    long = " ".join(random.Random(5).choices(WORDS, k=400_000))
    assert fingerprint(long) == plain_print(long)


def plain_groups(prints):
    labels = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for p in labels:
            least = min(labels[q] for q in labels if (p ^ q).bit_count() <= 3)
            changed |= least < labels[p]
            labels[p] = least
    return labels


@pytest.mark.parametrize("shard_rows,stripe_rows", [(20_000, 200_000), (30, 200_000), (30, 50)])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, shard_rows, stripe_rows):
    """Fingerprints with chains, a dense cluster and one half in common, in one shard, in many and in stripes."""
    rng = random.Random(11)
    centre, prints = rng.getrandbits(64), []
    for _ in range(150):
        prints.append(centre ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 4))))
        prints.append((centre & 0xFFFFFFFF) | rng.getrandbits(32) << 32)
        prints.append(rng.getrandbits(64))
    for p in prints[2:60:3]:
        for _ in range(4):
            p ^= sum(1 << k for k in rng.sample(range(64), 3))
            prints.append(p)
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(simhash, "STRIPE_ROWS", stripe_rows)
    signed = [p - (1 << 64) if p >> 63 else p for p in set(prints)]
    cells = simhash._striped(simhash._sharded(spark.createDataFrame([(p,) for p in signed], "fingerprint long")))
    links = [(r.a, r.b) for r in cells.groupBy("shard", "cell").applyInArrow(simhash._compared, "a long, b long").collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in links)
    label = {p: p for p in signed}
    for _ in signed:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    wanted = plain_groups(set(prints))
    assert len(set(label.values())) == len(set(wanted.values()))


def test_simhash_groups_on_odd_rows(texts):
    rows = similar_prints(texts).collect()
    plain = {i: plain_print(t) if len(t or "") < 10_000 else fingerprint(t) for i, t in enumerate(made_up_texts())}
    label = plain_groups(set(plain.values()))
    least = {}
    for i, p in plain.items():
        least[label[p]] = min(i, least.get(label[p], i))
    assert len(rows) == texts.count()
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.fingerprint, r.component_id) == (f"{plain[r.doc_id]:016x}", least[label[plain[r.doc_id]]])
    assert similar_prints(texts.where("false")).count() == 0
