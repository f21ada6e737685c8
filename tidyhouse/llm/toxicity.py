"""Toxicity from a learned lexicon, found through misspellings and weighed by context.

The lexicon forms a trie. Its product with a Levenshtein automaton for one edit
is turned into one table of states, which all words of many texts walk through
side by side. A term between quotation marks is counted apart from a direct one,
and a logistic regression on these counts gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyhouse.llm.staging import stage
from tidyhouse.llm.text_arrays import lower_code_points, text_slices

QUOTES = np.array([ord(c) for c in "\"“”„«»"], np.uint32)
CONTEXT = 40  # characters on either side
MIN_EDIT_LENGTH = 5
STEM_LENGTHS = (5, 6, 7)


class LexiconAutomaton:
    """States of a trie of terms walked with at most one edit after the first letter.

    A term ending in ``*`` is a stem: it fits every word that starts with it, without edits.
    """

    def __init__(self, terms: list[str]) -> None:
        self.letters = np.array(sorted({ord(c) for t in terms for c in t.rstrip("*")}), np.uint32)
        children, ends, stems = [{}], {}, {}
        for i, term in enumerate(terms):
            node = 0
            for c in term.rstrip("*"):
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            (stems if term.endswith("*") else ends)[node] = i
        long_enough = {n for n, i in ends.items() if len(terms[i]) >= MIN_EDIT_LENGTH}

        def after(state: frozenset, c: str | None) -> frozenset:
            out = set()
            for node, edits in state:
                if node < 0:  # a stem was found; the rest of the word is free
                    out.add((node, 0))
                    continue
                if c in children[node]:
                    out.add((children[node][c], edits))
                if node and not edits:
                    out.add((node, 1))
                    for child in children[node].values():
                        out.add((child, 1))
                        if c in children[child]:
                            out.add((children[child][c], 1))
            out |= {(-1 - stems[n], 0) for n, e in out if n in stems and not e}
            return frozenset((n, e) for n, e in out if not (e and (n, 0) in out))

        def found(state: frozenset) -> int:
            """Twice the term's number, plus 1 if misspelled; -1 for none."""
            exact = [ends[n] for n, e in state if not e and n in ends] + [-1 - n for n, _ in state if n < 0]
            near = [ends[n] for n, e in state if e and n in long_enough]
            near += [ends[m] for n, e in state if n > 0 and not e for m in children[n].values() if m in long_enough]
            return 2 * min(exact) if exact else 2 * min(near) + 1 if near else -1

        alphabet = [*map(chr, self.letters.tolist()), None]
        numbers, queue, rows = {frozenset(): 0, frozenset({(0, 0)}): 1}, [frozenset(), frozenset({(0, 0)})], []
        for state in queue:
            row = []
            for c in alphabet:
                to = after(state, c)
                if to not in numbers:
                    numbers[to] = len(queue)
                    queue.append(to)
                row.append(numbers[to])
            rows.append(row)
        self.table, self.found = np.array(rows, np.int32), np.array([found(s) for s in queue], np.int32)

    def search(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """``found`` for each word ``points[starts[i]:ends[i]]``."""
        at = np.minimum(np.searchsorted(self.letters, points), max(0, len(self.letters) - 1))
        kinds = np.where(self.letters[at] == points, at, len(self.letters)) if len(self.letters) else np.zeros(len(points), int)
        state, live, step = np.ones(len(starts), np.int32), np.arange(len(starts)), 0
        while len(live):
            state[live] = self.table[state[live], kinds[starts[live] + step]]
            step += 1
            live = live[(state[live] > 0) & (starts[live] + step < ends[live])]
        return self.found[state]


@dataclass
class ToxicityModel:
    automaton: LexiconAutomaton
    weights: np.ndarray  # one for each term
    factors: np.ndarray
    bias: float

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: direct, misspelled and quoted evidence, the strongest direct term, and evidence by length."""
        points, offsets = lower_code_points(texts)
        out = np.zeros((len(texts), 5))
        if not len(points):
            return out
        kinds, place = np.unique(points, return_inverse=True)
        letter = np.array([chr(c).isalpha() for c in kinds.tolist()])[place]
        before = np.r_[False, letter[:-1]]
        inner = offsets[(offsets > 0) & (offsets < len(points))]
        before[inner] = False
        starts = np.flatnonzero(letter & ~before)
        stops = np.flatnonzero(~letter)
        ends = np.append(stops, len(points))[np.searchsorted(stops, starts)]
        doc = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(ends, offsets[doc + 1])
        found = self.automaton.search(points, starts, ends)
        hit = np.flatnonzero(found >= 0)
        words = np.bincount(doc, minlength=len(texts))
        doc, term, near = doc[hit], found[hit] // 2, found[hit] % 2 == 1
        marks = np.r_[0, np.cumsum(np.isin(points, QUOTES))]
        left = marks[starts[hit]] - marks[np.maximum(starts[hit] - CONTEXT, offsets[doc])]
        right = marks[np.minimum(ends[hit] + CONTEXT, offsets[doc + 1])] - marks[ends[hit]]
        quoted, weight = (left > 0) & (right > 0), self.weights[term]
        for k, kind in enumerate((~near & ~quoted, near & ~quoted, quoted)):
            out[:, k] = np.log1p(np.bincount(doc[kind], weight[kind], len(texts)))
        direct = ~near & ~quoted
        np.maximum.at(out[:, 3], doc[direct], weight[direct])
        out[:, 4] = np.expm1(out[:, 0]) / np.sqrt(np.maximum(words, 1))
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(texts) @ self.factors + self.bias)))


def learn_lexicon(labelled: DataFrame, size: int) -> list[tuple[str, float]]:
    """Words and word stems that are far more frequent in toxic texts, with their log-odds."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    stems = [F.transform(F.filter("w", lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    units = labelled.select("toxic", words.alias("w")).select("toxic", F.explode(F.array_distinct(F.concat("w", *stems))).alias("term"))
    total = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not total[0] or not total[1]:
        return []
    counts = units.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    odds = F.log((F.col("bad") + 0.5) / (total[0] + 1) / ((F.col("good") + 0.5) / (total[1] + 1)))
    chosen = counts.where("bad >= 5").withColumn("odds", odds).where("odds >= 2.5")
    return [(r["term"], r["odds"]) for r in chosen.orderBy(F.desc(F.col("bad") * F.col("odds")), "term").limit(size).collect()]


def _regression(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps with a small ridge."""
    x, w = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * w)
    return w[:-1], float(w[-1])


def fit_toxicity(labelled: DataFrame, lexicon_size: int = 100, sample_rows: int = 20_000) -> ToxicityModel:
    """Learn from ``labelled(text, toxic)``, with ``toxic`` 1 or 0; rows with nulls teach nothing.

    The classifier uses about ``sample_rows`` rows, chosen by a hash of the text.
    """
    labelled = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, labelled.count()))
    # A text drawn comes with all its copies, of which one is enough.
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).distinct()
    sample = stage(drawn, "toxicity-sample")  # read by every step below
    lexicon = learn_lexicon(sample, lexicon_size)
    model = ToxicityModel(LexiconAutomaton([t for t, _ in lexicon]), np.array([o for _, o in lexicon]), np.zeros(5), -3.0)
    if not lexicon:
        return model

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in text_slices(batch.column(0)):
                x = model.features(batch.column(0).slice(first, end - first).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, end - first), pa.array(list(x))], ["toxic", "x"])

    rows = sample.mapInArrow(measure, "toxic int, x array<double>").collect()
    x, y = np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows])
    order = np.lexsort([*x.T, y])
    model.factors, model.bias = _regression(x[order], y[order])
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of ``documents(doc_id, text)``; null and empty texts score as texts without terms."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the lexicon's size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in text_slices(batch.column(1)):
                texts = batch.column(1).slice(first, end - first).to_pylist()
                scores = pa.array(shared.value.scores(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), scores], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
