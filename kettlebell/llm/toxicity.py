"""Toxicity of whole texts: a fuzzy lexicon, read in context.

The lexicon is learned from labelled documents: words, and stems that take many endings,
which occur in toxic documents and hardly ever in clean ones.  A Levenshtein automaton runs
over the lexicon's trie, so one pass over a word's letters finds every term within a few
edits.  States are built when first reached and kept, as are the words already looked up.

Each occurrence is then judged by a window of text around it: inside quotation marks or
next to a word of reporting it counts as quoted, otherwise as abuse.  A logistic model over
these counts gives the score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kettlebell.llm.arrow import in_pieces
from kettlebell.llm.stored import stored

CACHE_ENTRIES = 200_000
PART_COUNTS = 200_000
WINDOW = 60
END = "$"
_WORD = re.compile(r"\w+(?:[@!$*]\w+)*")
_OPEN, _CLOSE = re.compile("[\"“«„‘]"), re.compile("[\"”»“’]")
_REPORT = re.compile(r"\b(?:said|says|quote[ds]?|called|wrote|slur|dit|écrit|sagte|schrieb|zitat|dijo|escribió|cita)\b")
#: Logistic weights before any data: bias, abuse exact, abuse misspelled, quoted.
PRIOR = np.array([-3.0, 4.0, 2.0, 0.0])


@dataclass
class Term:
    """A word (``whole``) or the beginning of words, and how many edits still match it."""

    text: str
    whole: bool
    edits: int


class Lexicon:
    """The trie of the terms, with the automaton that walks it."""

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int | None] = [None]
        for k, term in enumerate(terms):
            node = 0
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][letter]
            self.ends[node] = k
        self.most = max((t.edits for t in terms), default=0)
        start = self._closed({(0, 0, "")})
        self._numbers: dict[frozenset, int] = {frozenset(): 0, start: 1}
        self._states = [frozenset(), start]
        self._steps: list[dict[str, int]] = [{}, {}]
        self._found: dict[str, tuple[int, int]] = {}
        self._clean: set[str] = set()
        self._stems: set[int] = set()
        self._looked_at = 0

    def _closed(self, states: set) -> frozenset:
        """With every state that skipping letters of a term reaches."""
        todo = list(states)
        while todo:
            node, edits, due = todo.pop()
            if edits < self.most and not due:
                new = {(child, edits + 1, "") for child in self.children[node].values()} - states
                states |= new
                todo += new
        return frozenset(states)

    def _step(self, state: int, letter: str) -> int:
        """The state after reading ``letter``: kept, replaced, added, or swapped with the next."""
        new = set()
        for node, edits, due in self._states[state]:
            if due:
                if letter == due:
                    new.add((node, edits, ""))
                continue
            if letter in self.children[node]:
                new.add((self.children[node][letter], edits, ""))
            if edits < self.most:
                new.add((node, edits + 1, ""))
                for other, child in self.children[node].items():
                    new.add((child, edits + 1, ""))
                    if letter in self.children[child]:
                        new.add((self.children[child][letter], edits + 1, other))
        closed = self._closed(new)
        if closed not in self._numbers:
            self._numbers[closed] = len(self._states)
            self._states.append(closed)
            self._steps.append({})
        self._steps[state][letter] = self._numbers[closed]
        return self._numbers[closed]

    def _matches(self, state: int, whole: bool) -> Iterator[tuple[int, int]]:
        for node, edits, due in self._states[state]:
            k = self.ends[node]
            if k is not None and not due and self.terms[k].whole == whole and edits <= self.terms[k].edits:
                yield edits, k

    def find(self, word: str) -> tuple[int, int] | None:
        """``(edits, term)`` of the closest term in ``word``, or nothing."""
        state, path = 1, []
        for letter in word:
            following = self._steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not state:
                break
            path.append(state)
        stems = [m for s in set(path) & self._stem_ends() for m in self._matches(s, False)]
        return min([*stems, *self._matches(state, True)], default=None)

    def _stem_ends(self) -> set[int]:
        """States in which a stem has been read; looked at once for each new state."""
        for state in range(self._looked_at, len(self._states)):
            if any(self._matches(state, False)):
                self._stems.add(state)
        self._looked_at = len(self._states)
        return self._stems

    def hits(self, text: str) -> list[tuple[int, int, bool]]:
        """``(term, edits, quoted)`` of each occurrence in a text."""
        text = text.lower()
        words = set(_WORD.findall(text)) - self._clean
        for word in words - self._found.keys():
            if found := self.find(word):
                self._found[word] = found
            else:
                self._clean.add(word)
        bad = words & self._found.keys()
        if len(self._clean) + len(self._found) > CACHE_ENTRIES:
            self._clean = set()
        out = []
        for m in _WORD.finditer(text) if bad else ():
            if m[0] in bad:
                edits, term = self._found[m[0]]
                before, after = text[max(0, m.start() - WINDOW) : m.start()], text[m.end() : m.end() + WINDOW]
                quoted = len(_OPEN.findall(before)) % 2 == 1 and bool(_CLOSE.search(after))
                out.append((term, edits, quoted or bool(_REPORT.search(before[-25:]))))
        return out


def _features(hits: list[tuple[int, int, bool]]) -> list[float]:
    counts = Counter("quoted" if quoted else "fuzzy" if edits else "exact" for _, edits, quoted in hits)
    return [1.0, *(float(np.log1p(counts[k])) for k in ("exact", "fuzzy", "quoted"))]


def _allowed_edits(letters: int) -> int:
    return 0 if letters < 5 else 1 if letters < 9 else 2


def _choose_terms(counts: dict[str, tuple[int, int]]) -> list[Term]:
    """The shortest telling beginnings, each extended while nearly all its words agree."""
    chosen: list[Term] = []
    longer = defaultdict(list)
    for p in counts:
        longer[p[:-1]].append(p)
    for p in sorted(counts, key=lambda x: (len(x), x)):
        if any(p.startswith(t.text) for t in chosen):
            continue
        while following := [q for q in longer[p] if counts[q][0] >= 0.9 * counts[p][0]]:
            p = following[0]
        text = p.removesuffix(END)
        chosen.append(Term(text, p.endswith(END), _allowed_edits(len(text))))
    return chosen


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", evidence: float = 8.0, majority: float = 0.6, purity: float = 0.9) -> tuple[list[Term], np.ndarray]:
    """Lexicon and model weights from labelled texts.

    A beginning of four to fourteen characters (a word's end counts as one) enters if most
    documents that have it are toxic, a ``majority`` at least, and chance would hardly make
    them so: ``evidence`` is the least log likelihood ratio against the toxic share of all
    documents.  Rare terms of a language with few labels can so enter if clean texts avoid
    them.  Copies of a text count once, so that its other words don't enter.  Misspelled
    forms of a term count only if ``purity`` of the documents with them are toxic.  Labels
    other than 0 and 1 don't count.  The result is small: it grows with what the labelled
    rows hold, so the caller bounds those.
    """
    rows = stored(labelled.select(F.col(text_col).cast("string"), F.col(label_col).cast("int")).where(F.col(label_col).isin(0, 1)).dropDuplicates([text_col]))
    usual = rows.agg(F.avg(label_col)).first()[0] or 0.0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()

        def counts() -> pa.RecordBatch:
            keys = list(seen[0].keys() | seen[1].keys())
            columns = [pa.array(keys, pa.string()), *(pa.array([s[k] for k in keys], pa.int64()) for s in (seen[1], seen[0]))]
            for s in seen:
                s.clear()
            return pa.RecordBatch.from_arrays(columns, ["start", "toxic", "clean"])

        for batch in in_pieces(batches):
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = {w + END for w in _WORD.findall((text or "").lower())}
                seen[toxic].update({w[:n] for w in words for n in range(4, min(len(w), 14) + 1)})
                if len(seen[0]) + len(seen[1]) > PART_COUNTS:
                    yield counts()
        yield counts()

    starts = rows.mapInArrow(count, "start string, toxic long, clean long").groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    ratio = F.col("toxic") * F.log(share / usual) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    telling = starts.where((share >= majority) & (share > usual) & (ratio >= evidence)) if 0 < usual < 1 else starts.limit(0)
    terms = _choose_terms({r.start: (r.toxic, r.clean) for r in telling.collect()})

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in in_pieces(batches):
            found = [[v for h in lexicon.hits(t or "") for v in h] for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([list(map(int, f)) for f in found], pa.list_(pa.int32())), batch.column(1)], ["hits", "toxic"])

    # One short row per labelled document and no text, so the bound on them holds here.
    found = [([tuple(r.hits[i : i + 3]) for i in range(0, len(r.hits), 3)], r.toxic) for r in rows.mapInArrow(match, "hits array<int>, toxic int").collect()]
    misspelled = [Counter(), Counter()]
    for hits, toxic in found:
        misspelled[toxic].update({(term, edits) for term, edits, _ in hits if edits})
    for k, term in enumerate(terms):
        sound = [e for e in range(1, term.edits + 1) if misspelled[0][k, e] <= (1 - purity) * misspelled[1][k, e]]
        term.edits = next((e for e in range(term.edits, 0, -1) if sound[:e] == list(range(1, e + 1))), 0)
    x = np.array([_features([h for h in hits if h[1] <= terms[h[0]].edits]) for hits, _ in found]).reshape(-1, 4)
    return terms, fit_logistic(x, np.array([t for _, t in found], float), PRIOR)


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, drawn towards ``prior`` where the data say little."""
    w = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + strength * (w - prior)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w)), slope)
    return w


def score(docs: DataFrame, terms: list[Term], weights: np.ndarray, text_col: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for texts more likely toxic.

    The whole text counts, and nothing but the text.  Null and empty texts score as texts
    without any hit.  An existing column named like ``into`` is replaced.
    """
    kept = docs.drop(into)
    names = kept.columns

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in in_pieces(batches):
            texts = batch.column(names.index(text_col)).to_pylist()
            x = np.array([_features(lexicon.hits(t)) if t else [1.0, 0.0, 0.0, 0.0] for t in texts]).reshape(-1, 4)
            found = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*names, into])

    return kept.mapInArrow(step, kept.withColumn(into, F.lit(0.0)).schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", max_rows: int = 20_000) -> DataFrame:
    """Texts of at most ``max_rows`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label_col).orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    # At most max_rows ids and labels, so they may go to every task; no text is shuffled.
    return docs.select(id_col, "text").join(F.broadcast(chosen), id_col).select("text", F.col(label_col).alias("toxic"))
