"""Toxicity scores from a small convolutional text classifier trained in numpy.

Words are hashed to embeddings, which words that few of the learnt texts hold lack; filters that span one, two and three words slide over the whole
text, the strongest answer of each filter is kept, and a logistic layer weighs them.  The score
at which a text counts as toxic is set for each language on all labelled texts that the filters
did not learn from, and scores are shifted so that it is the same number everywhere.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.names import unused

LEAST_TEXTS = 3
DEPTH = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
THRESHOLD = 0.7
AT_ONCE = 1 << 15
TEXTS_AT_ONCE = 128
# Logits are counted in steps of this size, and those further from 0 than the last step with it.
STEP, LAST_STEP = 0.05, 1000
LEAST_TOXIC = 5
_WORDS = regex.compile(r"\p{L}+")

# Frequent words, each of one language only, that tell apart the languages for which thresholds are set.
COMMON_WORDS = {
    "de": {"der", "die", "das", "und", "nicht", "ist", "von", "mit", "den", "ein"},
    "en": {"the", "and", "of", "to", "is", "that", "with", "was", "for", "it"},
    "es": {"el", "los", "las", "y", "que", "en", "una", "por", "con", "del"},
    "fr": {"le", "les", "et", "des", "est", "une", "pour", "dans", "qui", "du"},
    "it": {"il", "di", "che", "è", "della", "gli", "sono", "più", "anche", "nel"},
    "nl": {"het", "een", "van", "niet", "zijn", "op", "dat", "ook", "voor", "maar"},
    "pt": {"não", "os", "uma", "em", "são", "mais", "ao", "foi", "pelo", "você"},
}

_LANGUAGE = {word: lang for lang, common in COMMON_WORDS.items() for word in common}
_AT_CUT = float(np.log(THRESHOLD / (1 - THRESHOLD)))
_EMPTY = np.zeros(WIDTHS[-1] - 1, np.int64)


def text_words(text: str | None) -> list[str]:
    return _WORDS.findall(text.lower()) if text else []


def language_of(words: list[str]) -> str:
    """The language whose common words are most frequent in the text; empty if none occurs."""
    counts = Counter(map(_LANGUAGE.get, words))
    del counts[None]
    return min(counts, key=lambda lang: (-counts[lang], lang), default="")


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Classifier:
    """Weights of the network, and for each language the logit at which a text is toxic."""

    known: np.ndarray
    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    shift: float = 0.0
    cuts: dict[str, float] = field(default_factory=dict)

    @classmethod
    def new(cls, known: np.ndarray, seed: int) -> Classifier:
        """Random weights for words of the ``known`` hashes; row 0 is for all others."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        words = draw(len(known) + 1, DEPTH) * np.float32(0.1)
        words[0] = 0
        return cls(known, words, [draw(w * DEPTH, FILTERS) / np.float32(np.sqrt(w * DEPTH)) for w in WIDTHS],
                   np.zeros(FILTERS * len(WIDTHS), np.float32), draw(FILTERS * len(WIDTHS)) * np.float32(0.3))

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding rows of a text, after as many empty places as the widest filter reaches back."""
        place = np.searchsorted(self.known, hashes)
        found = np.append(self.known, -1)[place] == hashes
        return np.concatenate([_EMPTY, np.where(found, place + 1, 0)])

    def _answers(self, rows: np.ndarray) -> np.ndarray:
        """Each filter's answer wherever it can begin; the last places only complete the widest."""
        seen, n, answers = self.words[rows], len(rows) - len(_EMPTY), []
        for width, weights in zip(WIDTHS, self.filters):
            answers.append(sum(seen[i:i + n] @ weights[i * DEPTH:(i + 1) * DEPTH] for i in range(width)))
        return np.concatenate(answers, axis=1)

    def pool(self, texts: list[np.ndarray]) -> np.ndarray:
        """Each filter's strongest answer in each text, over the whole text and in bounded memory."""
        rows = np.concatenate([*texts, _EMPTY])
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        best = np.full((len(texts), len(self.bias)), -np.inf, np.float32)
        for at in range(0, len(rows) - len(_EMPTY), AT_ONCE):
            answers = self._answers(rows[at:at + AT_ONCE + len(_EMPTY)])
            first = np.searchsorted(starts, at, side="right") - 1
            begins = np.maximum(starts[first:np.searchsorted(starts, at + len(answers))] - at, 0)
            part = best[first:first + len(begins)]
            np.maximum(part, np.maximum.reduceat(answers, begins), out=part)
        return best + self.bias

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        return np.maximum(self.pool(texts), 0) @ self.out + self.shift

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and the logit of each text; works for empty texts too."""
        found = [text_words(t) for t in texts]
        return [language_of(w) for w in found], self.logits([self.rows(word_hashes(w)) for w in found])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Between 0 and 1; the language's cut lies at ``THRESHOLD``."""
        langs, logits = self.judge(texts)
        cuts = np.array([self.cuts.get(lang, self.cuts.get("", 0.0)) for lang in langs])
        return _sigmoid(logits - cuts + _AT_CUT)


def _start_words(model: Classifier, texts: list[np.ndarray], toxic: np.ndarray) -> None:
    """Begin with each word's log odds in toxic texts, drawn to even odds for rare words, as one part of its embedding."""
    seen = [np.bincount(np.concatenate([np.unique(t) for t, y in zip(texts, toxic) if y == kind] or [np.zeros(0, np.int64)]),
                        minlength=len(model.words)) for kind in (1, 0)]
    share = toxic.mean()
    odds = np.log((seen[0] + 10 * share) / share) - np.log((seen[1] + 10 * (1 - share)) / (1 - share))
    model.words[:, 0] = odds * 0.5
    model.words[0] = 0
    for weights in model.filters:
        weights[::DEPTH] = np.abs(weights[::DEPTH]) + 0.5
    model.out[:] = np.abs(model.out)


def teaches(texts: int) -> np.ndarray:
    """Which of the texts given to ``train`` teach the filters."""
    return np.arange(texts) % 4 != 3


def train(texts: list[str | None], toxic: np.ndarray, weights: np.ndarray | None = None, epochs: int = 3,
          rate: float = 0.01, seed: int = 0) -> Classifier:
    """Fit a classifier: three quarters of the texts teach the filters, the rest set the cuts.

    ``weights`` says how many labelled texts each one stands for when cuts are set.
    With labels of one kind only, or none, every text scores under the threshold unless all labels
    are toxic.
    """
    toxic = np.asarray(toxic, np.int64)
    words = [text_words(t) for t in texts]
    hashes = [word_hashes(w) for w in words]
    taught = teaches(len(texts))
    seen, in_texts = np.unique(np.concatenate([np.unique(h) for h, t in zip(hashes, taught) if t] or [_EMPTY]), return_counts=True)
    model, rng = Classifier.new(seen[in_texts >= LEAST_TEXTS], seed), np.random.default_rng(seed)
    if len(set(toxic.tolist())) < 2:
        model.out[:] = 0
        model.cuts = {"": -3.0 if toxic.any() else 3.0}
        return model
    rows = [model.rows(h) for h in hashes]
    _start_words(model, [r for r, t in zip(rows, taught) if t], toxic[taught])
    weight = np.where(toxic == 1, (toxic == 0).sum() / max(1, toxic.sum()), 1.0)
    weight = np.minimum(weight, 5.0)
    squares = {k: np.full(v.shape, 1e-2, np.float32) for k, v in
               (("words", model.words), ("bias", model.bias), ("out", model.out), *((i, f) for i, f in enumerate(model.filters)))}

    def step(name, value, at, gradient):
        """Adagrad: the more a weight has moved, the smaller its steps."""
        squares[name][at] += gradient ** 2
        value[at] -= rate * gradient / np.sqrt(squares[name][at])

    for _ in range(epochs):
        for i in rng.permutation(np.flatnonzero(taught)):
            padded = np.concatenate([rows[i], _EMPTY])
            answers = model._answers(padded)
            places = answers.argmax(axis=0)
            pooled = answers[places, np.arange(len(places))] + model.bias
            active = np.maximum(pooled, 0)
            error = (_sigmoid(active @ model.out + model.shift) - toxic[i]) * weight[i]
            back = error * model.out * (pooled > 0)
            step("out", model.out, slice(None), error * active)
            step("bias", model.bias, slice(None), back)
            model.shift -= rate * 0.3 * error
            for k, width in enumerate(WIDTHS):
                for f in np.flatnonzero(back[k * FILTERS:(k + 1) * FILTERS]):
                    pull, at = back[k * FILTERS + f], padded[places[k * FILTERS + f]:][:width]
                    seen, pulled = model.words[at].ravel(), model.filters[k][:, f].copy()
                    step(k, model.filters[k], (slice(None), f), pull * seen)
                    for place, row in enumerate(at):
                        if row:
                            step("words", model.words, row, pull * pulled[place * DEPTH:(place + 1) * DEPTH])
    tested = np.flatnonzero(~taught)
    stands_for = np.ones(len(rows)) if weights is None else np.asarray(weights, float)
    _set_cuts(model, model.logits([rows[i] for i in tested]), toxic[tested], stands_for[tested],
              np.array([language_of(words[i]) for i in tested]))
    return model


def _best_cut(logits: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The cut with the best F1, in the middle of the gap around it."""
    levels, place = np.unique(-logits, return_inverse=True)
    hits = np.cumsum(np.bincount(place, toxic * weights))
    f1 = 2 * hits / (np.cumsum(np.bincount(place, weights)) + hits[-1])
    best = int(f1.argmax())
    below = -levels[best + 1] if best + 1 < len(levels) else -levels[best] - 1
    return float((below - levels[best]) / 2)


def _set_cuts(model: Classifier, logits: np.ndarray, toxic: np.ndarray, weights: np.ndarray, langs: np.ndarray,
              counts: np.ndarray | None = None) -> None:
    """One cut for all texts, and one for each language with ``LEAST_TOXIC`` toxic texts or more.

    ``counts`` says how many texts an entry is made of, one if it isn't given.
    """
    counts = np.ones(len(logits)) if counts is None else counts
    model.cuts[""] = _best_cut(logits, toxic, weights) if toxic.any() else 0.0
    for lang in COMMON_WORDS:
        own = langs == lang
        if (toxic * counts)[own].sum() >= LEAST_TOXIC:
            model.cuts[lang] = _best_cut(logits[own], toxic[own], weights[own])


def judge(docs: DataFrame, model: Classifier, text_col: str = "text") -> DataFrame:
    """Add ``toxicity_lang`` and ``toxicity_logit``, from which ``scored`` makes scores, to every row from its whole text."""
    @F.pandas_udf("lang string, logit double")
    def place(texts: pd.Series) -> pd.DataFrame:
        found = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            found += zip(*model.judge(texts[at:at + TEXTS_AT_ONCE].tolist()))
        return pd.DataFrame(found, columns=["lang", "logit"])

    own = docs.drop("toxicity_lang", "toxicity_logit")
    judged = unused(own, "_judged")
    return (own.withColumn(judged, place(text_col))
            .select(*own.columns, F.col(f"{judged}.lang").alias("toxicity_lang"), F.col(f"{judged}.logit").alias("toxicity_logit")))


def calibrate(model: Classifier, judged: DataFrame, labels: DataFrame, taught: pd.Series, id_col: str = "doc_id",
              label_col: str = "toxic") -> None:
    """Set the cuts of ``model`` anew on all labelled rows of ``judged`` but those of the ``taught`` ids.

    Texts of either label weigh as much as all that have it, taught ones included.  The driver gets
    a bounded table of counts.  Without a toxic text among them the cuts stay as they are.
    """
    known = labels.where(f"{label_col} IS NOT NULL").select(id_col, F.col(label_col).cast("int").alias("label")).distinct()
    used = judged.sparkSession.createDataFrame([(i,) for i in taught.tolist()], judged.select(id_col).schema)
    step = F.greatest(F.lit(-LAST_STEP), F.least(F.lit(LAST_STEP), F.rint(F.col("toxicity_logit") / STEP))).cast("int")
    # As many ids as the sample has at most.
    rest = known.join(F.broadcast(used), id_col, "left_anti")
    seen = (judged.select(id_col, F.col("toxicity_lang").alias("lang"), step.alias("step")).join(rest, id_col)
            .groupBy("label", "lang", "step").agg(F.count("*").alias("n")).toPandas())
    if not seen["label"].any():
        return
    every = known.groupBy("label").count().toPandas().set_index("label")["count"]
    stands_for = seen["label"].map(every / seen.groupby("label")["n"].sum())
    _set_cuts(model, seen["step"].to_numpy() * STEP, seen["label"].to_numpy(), (seen["n"] * stands_for).to_numpy(float),
              seen["lang"].to_numpy(), seen["n"].to_numpy())


def sample(docs: DataFrame, labels: DataFrame, each: int = 2500, id_col: str = "doc_id", text_col: str = "text",
           label_col: str = "toxic") -> pd.DataFrame:
    """Labelled texts to learn from: up to ``each`` of either label, chosen by a hash of the id.

    ``weight`` is the number of labelled ids that a text stands for.
    """
    known = labels.where(f"{label_col} IS NOT NULL").select(id_col, label_col).distinct()
    order = [F.xxhash64(id_col), id_col]
    counts = dict(known.groupBy(label_col).count().collect())
    some = [known.where(F.col(label_col) == kind).orderBy(*order).limit(each)
            .withColumn("weight", F.lit(max(1.0, counts.get(kind, 0) / each))) for kind in (0, 1)]
    # At most 2 x ``each`` ids.
    return (docs.select(id_col, text_col).join(F.broadcast(some[0].union(some[1])), id_col)
            .toPandas().sort_values([id_col, text_col], ignore_index=True))


def scored(judged: DataFrame, model: Classifier) -> DataFrame:
    """``toxicity`` and ``toxic`` in place of what ``judge`` added."""
    cut = F.lit(model.cuts.get("", 0.0))
    for lang, own in model.cuts.items():
        cut = F.when(F.col("toxicity_lang") == lang, F.lit(own)).otherwise(cut)
    return (judged.drop("toxicity", "toxic").withColumn("toxicity", 1 / (1 + F.exp(cut - F.col("toxicity_logit") - _AT_CUT)))
            .withColumn("toxic", (F.col("toxicity") >= THRESHOLD).cast("int")).drop("toxicity_lang", "toxicity_logit"))


def score(docs: DataFrame, model: Classifier, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic`` (1 from ``THRESHOLD`` on) to every row, from its whole text.

    Missing and empty texts get the score of a text without words.  Repeated rows get the same
    score.  Columns of these names are replaced.
    """
    return scored(judge(docs, model, text_col), model)
