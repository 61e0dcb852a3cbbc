"""A document classifier trained by co-training two views of each document.

One view is the text: which telling words and word beginnings it has, how often words repeat, which
marks it uses. The other is the page's metadata: source, language and length. Each view has its own
logistic model. Over some rounds, each model labels all documents without labels that it is sure of,
by its calibrated probability, for the other to learn from. In the end the calibrated views are
combined, and the result scores every document.

Models are fitted on at most SAMPLE_LABELLED labelled documents, drawn by a hash of the id. What
the views learn from each other covers all documents: tasks add up the slope of the other view's
labels and a bound of its curvature, so one number of each kind for every feature comes back.

Null and empty texts count as texts without words. Documents without an id, source, language or
length take part like any other; a null is a value of its own. Columns not named here are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.shingling import word_hashes
from gaugeline.session import materialize

SAMPLE_LABELLED = 12_000
TELLING = 2.5         # standard errors from which a word tells the labels apart and is a feature
STEM_BYTES = 6        # words that begin alike count together, too, as inflected words do
METADATA_SLOTS = 128  # hashed sources and languages
ROUNDS = 3
SURE = 0.97           # calibrated probability from which a label is passed to the other view
RIDGE = 3.0
_MARKS = np.array([i for i in range(33, 127) if not chr(i).isalnum()])
_STYLE = len(_MARKS) + 4
_FEATURES = "source string, lang string, n_chars bigint, good int, held boolean, style array<float>, words array<int>"


@dataclass
class Rows:
    """Documents in one view: dense columns, the first always 1, and the places of their flags."""

    dense: np.ndarray
    flags: np.ndarray
    counts: np.ndarray  # flags of each document

    def times(self, weights: np.ndarray) -> np.ndarray:
        width = self.dense.shape[1]
        owner = np.repeat(np.arange(len(self.counts)), self.counts)
        return self.dense @ weights[:width] + np.bincount(owner, weights[width + self.flags], len(self.counts))

    def summed(self, by: np.ndarray, size: int, dense: np.ndarray | None = None) -> np.ndarray:
        """Each feature's sum over all documents, weighted ``by`` document; there are ``size`` features."""
        dense = self.dense if dense is None else dense
        return np.concatenate([by @ dense, np.bincount(self.flags, np.repeat(by, self.counts), size - dense.shape[1])])

    def some(self, chosen: np.ndarray) -> Rows:
        """The rows where ``chosen`` is true."""
        return Rows(self.dense[chosen], self.flags[np.repeat(chosen, self.counts)], self.counts[chosen])


@dataclass
class View:
    """A logistic model; its dense columns are standardised and its output is calibrated."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def rows(self, dense: np.ndarray, flags: np.ndarray, counts: np.ndarray) -> Rows:
        return Rows(np.column_stack([np.ones(len(dense)), (dense - self.mean) / self.scale]), flags, counts)

    def logit(self, rows: Rows) -> np.ndarray:
        return np.clip(self.slope * rows.times(self.weights) + self.offset, -30, 30)


@dataclass
class CoTrained:
    """The two views' models, the words the text view looks for, and the views' weights in the end."""

    words: np.ndarray
    text: View
    metadata: View
    combined: np.ndarray


@dataclass
class Lesson:
    """What a view learns from the other's labels: their slope at some weights, and a bound of the curvature."""

    at: np.ndarray
    slope: np.ndarray
    bend: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _solve(product, diagonal: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x with product(x) = target, by conjugate gradients; no matrix is built."""
    x, rest = np.zeros(len(target)), target.copy()
    scaled = rest / diagonal
    direction, size = scaled, rest @ scaled
    for _ in range(40):
        if size < 1e-9 * max(target @ (target / diagonal), 1e-12):
            break
        moved = product(direction)
        step = size / (direction @ moved)
        x += step * direction
        rest -= step * moved
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        direction = scaled + size / before * direction
    return x


def _fit(rows: Rows, y: np.ndarray, penalty: np.ndarray, weights: np.ndarray, lesson: Lesson | None = None) -> np.ndarray:
    """Logistic weights by Newton's method, from the given ones on."""
    size, weights = len(weights), weights.copy()
    lesson = lesson or Lesson(weights.copy(), np.zeros(size), np.zeros(size))
    for _ in range(15):
        p = _sigmoid(rows.times(weights))
        slope = rows.summed(p - y, size) + penalty * weights + lesson.slope + lesson.bend * (weights - lesson.at)
        sure = p * (1 - p) + 1e-6
        fixed = penalty + lesson.bend
        step = _solve(lambda v: rows.summed(sure * rows.times(v), size) + fixed * v, rows.summed(sure, size, rows.dense ** 2) + fixed, slope)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _plain(columns: np.ndarray) -> Rows:
    """Rows of dense columns only."""
    return Rows(np.column_stack([np.ones(len(columns)), columns]), np.zeros(0, int), np.zeros(len(columns), int))


def _calibrated(view: View, held: Rows, y: np.ndarray) -> View:
    view.slope, view.offset = 1.0, 0.0
    view.offset, view.slope = _fit(_plain(view.logit(held)[:, None]), y, np.array([1e-6, 1e-2]), np.array([0.0, 1.0]))
    return view


def _style(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Marks by kind, repeated words and word length, each relative to the number of words."""
    n = max(len(words), 1)
    counts = np.bincount(data, minlength=256)
    again = np.count_nonzero(words[1:] == words[:-1]) / n
    return np.concatenate([np.log1p(10 * counts[_MARKS] / n), [again, len(np.unique(words)) / n, np.log1p(n), len(data) / n / 10]])


def _places(words: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Which of the sorted telling words are among ``words``."""
    if not len(telling):
        return np.zeros(0, np.int32)
    place = np.minimum(np.searchsorted(telling, words), len(telling) - 1)
    return np.unique(place[telling[place] == words]).astype(np.int32)


def _text_parts(column: pa.Array, telling: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(_style(data, words), _places(np.concatenate([words, stems]), telling)) for data, words, stems in word_hashes(column, STEM_BYTES)]


def _metadata_parts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length as dense columns; source and language as one flag each."""
    def slot(value, salt: int) -> int:
        return zlib.crc32(f"{salt}{value!r}".encode()) % METADATA_SLOTS

    source, lang, chars = (batch.column(c).to_pylist() for c in ("source", "lang", "n_chars"))
    flags = [(slot(s, 1), METADATA_SLOTS + slot(v, 2)) for s, v in zip(source, lang, strict=True)]
    dense = [(n is None, np.log1p(max(n or 0, 0))) for n in chars]
    return np.array(dense, float).reshape(-1, 2), np.array(flags, int).ravel(), np.full(len(flags), 2)


def _stored_text_parts(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = [w.values.to_numpy() for w in batch.column("words")]
    style = np.array([s.values.to_numpy() for s in batch.column("style")], float).reshape(-1, _STYLE)
    return style, np.concatenate([np.zeros(0, int), *words]), np.array([len(w) for w in words], int)


def _columns(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    given = {c.lower() for c in docs.columns}
    optional = [(F.col(c) if c in given else F.lit(None)).cast(kind).alias(c)
                for c, kind in (("source", "string"), ("lang", "string"), ("n_chars", "bigint"))]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *optional)


def _telling_words(labelled: DataFrame) -> np.ndarray:
    """Words whose share of good documents differs clearly from the rest, on the whole or in one language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = {}
            own = zip(batch.column("lang").to_pylist(), batch.column("good").to_pylist(), word_hashes(batch.column("text"), STEM_BYTES), strict=True)
            for lang, good, (_, words, stems) in own:
                groups.setdefault((lang, good), []).append(np.unique(np.concatenate([words, stems])))
            for (lang, good), found in groups.items():
                words, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words.view(np.int64)), pa.array(n), pa.array(n * good)],
                                                 ["lang", "word", "n", "k"])

    counts = (labelled.select("lang", "good", "text").mapInArrow(count, "lang string, word bigint, n bigint, k bigint")
              .groupBy("lang", "word").agg(F.sum("n").alias("n"), F.sum("k").alias("k")))
    counts = materialize(counts.where("n > 0"), "word-counts")
    own = labelled.groupBy(F.col("lang").alias("own")).agg(F.avg("good").alias("base"))
    whole = counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).crossJoin(F.broadcast(labelled.agg(F.avg("good").alias("base"))))
    found = counts.join(own, F.col("lang").eqNullSafe(F.col("own"))).select("word", "n", "k", "base").unionByName(whole)
    found = found.where(f"n >= 4 AND abs(k - n * base) > {TELLING} * sqrt(n * base * (1 - base) + 1)").select("word").distinct()
    return np.sort(found.toArrow()["word"].to_numpy().view(np.uint64))


def _features(docs: DataFrame, telling: np.ndarray) -> DataFrame:
    """Both views' features of every document, with its label if it has one."""
    shared = docs.sparkSession.sparkContext.broadcast(telling)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _text_parts(batch.column("text"), shared.value)
            arrays = [pa.array([p[k] for p in parts], pa.list_(kind)) for k, kind in ((0, pa.float32()), (1, pa.int32()))]
            names = ["source", "lang", "n_chars", "good", "held"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *arrays], [*names, "style", "words"])

    return materialize(docs.select("text", "source", "lang", "n_chars", "good", "held").mapInArrow(run, _FEATURES), "features")


def _lessons(free: DataFrame, views: list[View], most: int) -> list[Lesson]:
    """What each view learns from the other's sure labels of the documents in ``free``.

    Together they weigh no more than ``most`` documents.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((2, len(v.weights) + 1)) for v in views]
        for batch in batches:
            rows = [v.rows(*parts) for v, parts in zip(views, (_stored_text_parts(batch), _metadata_parts(batch)), strict=True)]
            given = [_sigmoid(v.logit(r)) for v, r in zip(views, rows, strict=True)]
            for view, own, other, total in zip(views, rows, reversed(given), sums, strict=True):
                sure = np.maximum(other, 1 - other) >= SURE
                own, size = own.some(sure), len(view.weights)
                total[0, :-1] += own.summed(_sigmoid(own.times(view.weights)) - (other[sure] > 0.5), size)
                # (sum of x d)^2 <= (sum of |x|) (sum of |x| d^2), and p (1 - p) <= 1/4.
                spread = np.abs(own.dense)
                total[1, :-1] += own.summed((spread.sum(axis=1) + own.counts) / 4, size, spread)
                total[0, -1] += sure.sum()
        for k, total in enumerate(sums):
            size = total.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array([k] * size, pa.int32()), pa.array(np.arange(size)), *map(pa.array, total)],
                                             ["view", "place", "slope", "bend"])

    found = (free.mapInArrow(add_up, "view int, place bigint, slope double, bend double")
             .groupBy("view", "place").agg(F.sum("slope").alias("slope"), F.sum("bend").alias("bend")).toArrow().sort_by([("view", "ascending"), ("place", "ascending")]))
    lessons = []
    for k, view in enumerate(views):
        own = found.filter(pa.compute.equal(found["view"], k))
        slope, bend = (own[c].to_numpy() if len(own) else np.zeros(len(view.weights) + 1) for c in ("slope", "bend"))
        share = min(1.0, most / max(slope[-1], 1))
        lessons.append(Lesson(view.weights, share * slope[:-1], share * bend[:-1]))
    return lessons


def fit(docs: DataFrame, labels: DataFrame, good: str, id_col: str = "doc_id", text_col: str = "text") -> CoTrained | None:
    """Train on documents with labels; ``good`` is an SQL condition on the labels' columns.

    Labels for which the condition is null are left out; of several for one id, a bad one counts.
    Returns None when fewer than 20 labelled documents, or only one kind of them, are there.
    """
    known = labels.select(F.col(id_col).alias("id"), F.expr(good).cast("int").alias("good")).where("id IS NOT NULL AND good IS NOT NULL")
    known = known.groupBy("id").agg(F.min("good").alias("good"))
    docs = _columns(docs, id_col, text_col)
    sample = materialize(known.join(docs.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_LABELLED)
                         .withColumn("held", F.expr("pmod(xxhash64(id, 1), 4) = 0")), "labels")
    if len({r.good for r in sample.select("good").distinct().collect()}) < 2 or sample.count() < 20:
        return None
    docs = docs.join(F.broadcast(sample), "id", "left")  # at most SAMPLE_LABELLED rows
    telling = _telling_words(materialize(docs.where("NOT held"), "labelled"))
    features = _features(docs, telling)

    known = features.where("good IS NOT NULL").toArrow()
    y, held = known["good"].to_numpy().astype(float), known["held"].to_numpy()
    train, views, rows = ~held, [], []
    for parts, flags in ((_stored_text_parts(known), len(telling)), (_metadata_parts(known), 2 * METADATA_SLOTS)):
        mean, scale = parts[0][train].mean(axis=0), parts[0][train].std(axis=0)
        view = View(mean, np.where(scale > 0, scale, 1.0), np.zeros(1 + len(mean) + flags))
        rows.append(view.rows(*parts))
        views.append(view)
    penalties = []
    for own, view in zip(rows, views, strict=True):
        # As if flags were standardised, too: rare ones may weigh more.
        share = own.some(train).summed(np.ones(train.sum()), len(view.weights))[own.dense.shape[1]:] / train.sum()
        penalties.append(RIDGE * np.concatenate([[1e-6], np.ones(own.dense.shape[1] - 1), np.maximum(share * (1 - share), 1e-4)]))

    free = features.where("good IS NULL")
    for turn in range(ROUNDS + 1):
        lessons = _lessons(free, views, int(train.sum())) if turn else [None, None]
        for view, own, penalty, lesson in zip(views, rows, penalties, lessons, strict=True):
            view.weights = _fit(own.some(train), y[train], penalty, view.weights, lesson)
            _calibrated(view, own.some(held), y[held])
    both = np.column_stack([v.logit(own.some(held)) for v, own in zip(views, rows, strict=True)])
    return CoTrained(telling, *views, _fit(_plain(both), y[held], np.array([1e-6, 1.0, 1.0]), np.zeros(3)))


def classify(docs: DataFrame, model: CoTrained | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's probability of being good: id_col, text_score, metadata_score, score.

    Null and empty texts are scored as texts without words. Without a model all scores are null.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if not len(batch):
                continue
            if model is None:
                scores = [pa.nulls(len(batch), pa.float64())] * 3
            else:
                style, places = zip(*_text_parts(batch.column("text"), model.words), strict=True)
                text = model.text.rows(np.array(style), np.concatenate(places), np.array([len(p) for p in places]))
                logits = np.column_stack([model.text.logit(text), model.metadata.logit(model.metadata.rows(*_metadata_parts(batch)))])
                scores = [pa.array(_sigmoid(v)) for v in (*logits.T, _plain(logits).times(model.combined))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *scores], ["id", "text_score", "metadata_score", "score"])

    return (_columns(docs, id_col, text_col)
            .mapInArrow(run, f"id {kind}, text_score double, metadata_score double, score double")
            .withColumnRenamed("id", id_col))


def is_rejected(least: float = 0.5) -> Column:
    """Whether a scored document is more likely bad than good; false without a score."""
    return F.coalesce(F.col("score") < least, F.lit(False))
