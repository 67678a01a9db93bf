"""Find toxic passages with a linear-chain conditional random field.

Each word of a text is clean or toxic. A word's evidence comes from how often
the word, and its beginnings of a few letters, occur in toxic and in clean
labelled texts; so inflected forms count that no label has shown. Words without
evidence are clean. What is left are runs of neighbouring words with evidence;
the field has one weight for each level of evidence and one for toxic words in
a row, and forward-backward sums over a run give the probability that each word
is toxic. A document's score is the probability that not all its words are
clean.

Labels belong to documents, not words: every word of a clean document is clean,
and in a toxic one at least one word is toxic. The weights are fitted to that.
While fitting, a document's own words don't count as evidence about itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the beginnings of words that are counted beside whole words.
STEMS = (4, 5, 6)
LEVELS = 16
_PUNCTUATION = ".,;:!?\"'()[]{}<>*_-|#%&$"
#: Share of labels taken to be wrong, so that one odd label can't outweigh the rest.
_NOISE = 0.01


def pieces(word: str) -> list[str]:
    """A lower-case word without outer punctuation, and its beginnings."""
    word = word.strip(_PUNCTUATION)
    return [word, *[word[:n] + "~" for n in STEMS if len(word) >= n]] if word else []


def level(toxic: int, clean: int, prior: float, weight: tuple[float, float] = (1, 1)) -> int:
    """Level of evidence, 0 to LEVELS - 1, of a piece that ``toxic`` and ``clean`` texts hold; -1 for none.

    ``weight`` tells how much a clean and a toxic text count.
    """
    if toxic < 2:
        return -1
    clean, toxic = clean * weight[0], toxic * weight[1]
    rate = (toxic + 2 * prior) / (toxic + clean + 2)
    return -1 if rate < 0.4 else min(LEVELS - 1, int(2 * math.log(rate / (1 - rate)) + 1))


@dataclass
class Tagger:
    """Fitted weights; ``levels`` gives each known piece its level of evidence."""

    levels: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.linspace(-4, 4, LEVELS))
    in_a_row: float = 0.0
    _known: dict = field(default_factory=dict, repr=False)

    def run(self, levels: tuple[int, ...]) -> tuple[float, list[float], float]:
        """Log of the sum over all labellings of a run (that of all-clean is 0),
        each word's probability of being toxic, and the expected number of
        toxic neighbours."""
        if levels in self._known:
            return self._known[levels]
        emit = [math.exp(self.weights[k]) for k in levels]
        bond, n = math.exp(self.in_a_row), len(levels)
        forward, log_z = [], 0.0
        clean, toxic = 1.0, 0.0
        for e in emit:
            clean, toxic = clean + toxic, (clean + toxic * bond) * e
            total = clean + toxic
            clean, toxic, log_z = clean / total, toxic / total, log_z + math.log(total)
            forward.append((clean, toxic))
        after, marginals, pairs = (1.0, 1.0), [0.0] * n, 0.0
        for i in range(n - 1, -1, -1):
            c, t = forward[i][0] * after[0], forward[i][1] * after[1]
            marginals[i] = t / (c + t)
            if i:
                e = emit[i] * after[1]
                before_c, before_t = after[0] + e, after[0] + bond * e
                pairs += forward[i - 1][1] * bond * e / (forward[i - 1][0] * before_c + forward[i - 1][1] * before_t)
                after = (before_c / (before_c + before_t), before_t / (before_c + before_t))
        result = log_z, marginals, pairs
        if n < 8 and len(self._known) < 100_000:
            self._known[levels] = result
        return result

    def evidence(self, words: set[str]) -> dict[str, int]:
        """Level of each of the words that has any."""
        found = {w: max((self.levels.get(p, -1) for p in pieces(w)), default=-1) for w in words}
        return {w: k for w, k in found.items() if k >= 0}

    def score(self, text: str, evidence: dict[str, int], threshold: float) -> tuple[float, list[tuple[int, int]]]:
        """Score of a text and the offsets (code points, end exclusive) of its toxic words."""
        log_clean, toxic = 0.0, set()
        for start, levels in runs(text.lower().split(), evidence):
            log_z, marginals, _ = self.run(levels)
            log_clean -= log_z
            toxic.update(start + i for i, p in enumerate(marginals) if p >= threshold)
        spans = [m.span() for i, m in enumerate(re.finditer(r"\S+", text)) if i in toxic] if toxic else []
        return abs(math.expm1(log_clean)), spans


def runs(words: list[str], evidence: dict[str, int]) -> Iterator[tuple[int, tuple[int, ...]]]:
    """First place and levels of each run of neighbouring words with evidence."""
    if evidence.keys().isdisjoint(words):
        return
    run: list[int] = []
    for i, w in enumerate(words):
        if w in evidence:
            run.append(evidence[w])
        elif run:
            yield i - len(run), tuple(run)
            run = []
    if run:
        yield len(words) - len(run), tuple(run)


def _fit_weights(tagger: Tagger, texts: list[tuple[int, list[tuple[int, ...]]]], weight: tuple[float, float], steps: int = 200) -> Tagger:
    """Weights under which toxic texts have a toxic word and clean ones have none.

    ``weight`` tells how much a clean and a toxic text count.
    """
    known = {r: i for i, r in enumerate(dict.fromkeys(r for _, found in texts for r in found))}
    if not known:
        return tagger
    doc = np.repeat(np.arange(len(texts)), [len(found) for _, found in texts])
    run = np.array([known[r] for _, found in texts for r in found])
    toxic = np.array([label for label, _ in texts], dtype=float)
    counted = np.where(toxic == 1, weight[1], weight[0])
    params = np.append(tagger.weights, tagger.in_a_row)
    start, speed, size = params.copy(), np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        tagger = Tagger(tagger.levels, params[:-1], float(params[-1]))
        log_z, expected = np.zeros(len(known)), np.zeros((len(known), LEVELS + 1))
        for r, i in known.items():
            log_z[i], marginals, expected[i, -1] = tagger.run(r)
            np.add.at(expected[i], list(r), marginals)
        clean = np.exp(-np.bincount(doc, log_z[run], len(texts)))
        q = _NOISE + (1 - 2 * _NOISE) * (1 - clean)
        slope = counted * (1 - 2 * _NOISE) * clean * (toxic / q - (1 - toxic) / (1 - q))
        gradient = (slope[doc][:, None] * expected[run]).sum(axis=0) - 0.1 * (params - start)
        speed, size = 0.9 * speed + 0.1 * gradient, 0.99 * size + 0.01 * gradient**2
        params = params + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        # More evidence never makes a word look cleaner.
        params[:-1] = np.maximum.accumulate(params[:-1])
    return Tagger(tagger.levels, params[:-1], float(params[-1]))


def fit_tagger(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_toxic: int = 5_000, max_clean: int = 15_000,
) -> Tagger:
    """Fit to at most ``max_toxic`` toxic and ``max_clean`` clean labelled texts, chosen by a hash of the id.

    The chosen texts are weighted so that toxic and clean ones have the shares they
    have among all labels. Rows whose label is neither 0 nor 1 are left out. Without toxic labels the
    tagger finds nothing.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    order = [F.xxhash64("id"), "id"]
    chosen = usable.where("label = 1").orderBy(*order).limit(max_toxic).union(usable.where("label = 0").orderBy(*order).limit(max_clean))
    of_all = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    taken = {label: min(of_all.get(label, 0), most) for label, most in ((0, max_clean), (1, max_toxic))}
    if not taken[1]:
        return Tagger()
    # How many labels a chosen text stands for, over the mean of all chosen ones.
    weight = tuple(of_all[label] / n * sum(taken.values()) / sum(of_all.values()) if n else 1.0 for label, n in taken.items())
    # At most max_toxic + max_clean rows of two numbers.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("label", "text").where("text is not null")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(), Counter()
            for label, text in zip(batch["label"], batch["text"]):
                counts[label].update({p for w in set(text.lower().split()) for p in pieces(w)} | {""})
            found = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame({"piece": found, "clean": [counts[0][p] for p in found], "toxic": [counts[1][p] for p in found]})

    counts = texts.mapInPandas(count, "piece string, clean long, toxic long").groupBy("piece").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rows = counts.where(f"toxic >= 2 and clean * {weight[0]}D < 2 * toxic * {weight[1]}D + 3 + {weight[0]}D or piece = ''").collect()  # no more than the chosen texts hold
    known = {r["piece"]: (r["toxic"], r["clean"]) for r in rows}
    all_toxic, all_clean = known.pop("", (0, 0))
    if not all_toxic:
        return Tagger()
    prior = all_toxic * weight[1] / (all_toxic * weight[1] + all_clean * weight[0])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        without = {label: {p: level(t - label, c - 1 + label, prior, weight) for p, (t, c) in known.items()} for label in (0, 1)}
        taggers = {label: Tagger({p: k for p, k in levels.items() if k >= 0}) for label, levels in without.items()}
        for batch in batches:
            found = []
            for label, text in zip(batch["label"], batch["text"]):
                words = text.lower().split()
                found.append([list(r) for _, r in runs(words, taggers[label].evidence(set(words)))])
            yield pd.DataFrame({"label": batch["label"], "runs": found})

    found = texts.mapInPandas(find, "label int, runs array<array<int>>").collect()
    levels = {p: k for p, (t, c) in known.items() if (k := level(t, c, prior, weight)) >= 0}
    return _fit_weights(Tagger(levels), [(r["label"], [tuple(x) for x in r["runs"]]) for r in found], weight)


def toxicity(tagger: Tagger, text: Column, threshold: float = 0.5) -> Column:
    """Struct of ``score`` (0 to 1; 0 for null and empty texts) and ``spans``, the
    offsets of words that are toxic with probability ``threshold`` or more."""

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            batch = batch.fillna("")
            words: set[str] = set()
            for text in batch:
                words.update(text.lower().split())
            evidence = tagger.evidence(words)
            found = [tagger.score(t, evidence, threshold) for t in batch]
            yield pd.DataFrame({"score": [s for s, _ in found], "spans": [[{"start": a, "end": b} for a, b in x] for _, x in found]})

    return of(text)
