"""Toxicity scores from a small convolutional text classifier, trained on all labelled texts.

A word's embedding is the sum of hashed rows for the word and for its beginnings,
so forms of a known word count as well. Filters over one, two and three words run
over the whole text, the strongest answer of each is kept, and a logistic output
weighs them. One more group of filters over one word hears a share of the vocabulary
each, so several different toxic words weigh more than one, however long the text.

Spark counts the words of the labelled texts and deals the texts out to tasks. Each task
improves the same first model by gradient descent on its texts, and the mean of what they
learned is the classifier.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from railtally.llm.labelled import calibration, labelled_texts, logistic
from railtally.llm.steps import Steps, shuffle_files_end_with_the_query
from railtally.llm.words import NOT_ALPHANUMERIC, TextBlock, mix, text_blocks
from railtally.session import ship_package

TOXIC_FROM = 0.7
# Texts that one task learns from, about. More texts make more tasks.
PART_TEXTS = 5000
# A word or beginning seen in fewer labelled texts has no embedding of its own.
LEAST_TEXTS = 4

_BUCKET_BITS = 18
_BEGINNINGS = (4, 5, 6, 7)
_DIMENSIONS = 8
# The first group is the one whose filters share out the vocabulary.
_WIDTHS = (1, 1, 2, 3)
_FILTERS = 10
# Parts of the labelled texts, each scored by a model trained on the others, for calibration.
_FOLDS = 3
_VALUES = [f"v{k}" for k in range(_DIMENSIONS)]


def _rows(block: TextBlock) -> np.ndarray:
    """Hashed embedding rows of each word: itself, and its first bytes if more follow (else itself again)."""
    hashes = block.bytes_hashed(lower=True)
    shift = np.uint64(64 - _BUCKET_BITS)
    own = (hashes.hash(block.starts, block.ends) >> shift).astype(np.int32)
    rows = np.repeat(own[:, None], 1 + len(_BEGINNINGS), 1)
    for k, n in enumerate(_BEGINNINGS, 1):
        longer = block.starts + n < block.ends
        starts = block.starts[longer]
        rows[longer, k] = mix(hashes.hash(starts, starts + n)) >> shift
    return rows


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    #: Score from which texts of a language are rejected; TOXIC_FROM for others.
    thresholds: dict[str, float] = field(default_factory=dict)

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """Each filter's answer at each word; words past the end count as zero."""
        x = self.embeddings[rows[:, 0]]
        for k in range(1, rows.shape[1]):
            x = x + self.embeddings[rows[:, k]]
        out = []
        for width, taps in zip(_WIDTHS, self.filters):
            z = x @ taps[0]
            for k in range(1, width):
                z[:-k] += x[k:] @ taps[k]
            out.append(z)
        answers = np.concatenate(out, 1) + self.bias
        answers[:, :_FILTERS] *= rows[:, :1] % _FILTERS == np.arange(_FILTERS)
        return answers

    def pooled(self, block: TextBlock) -> np.ndarray:
        """The strongest answer of each filter in each text, at least zero."""
        best = np.zeros((block.rows, len(self.bias)), np.float32)
        filled = block.n_words > 0
        if filled.any():
            best[filled] = np.maximum.reduceat(self.answers(_rows(block)), block.first_word[:-1][filled], 0)
        return np.maximum(best, 0)

    def raw(self, block: TextBlock) -> np.ndarray:
        return (self.pooled(block) @ self.output[:-1] + self.output[-1]).astype(np.float64)

    def score(self, block: TextBlock) -> np.ndarray:
        return logistic(self.scale * self.raw(block) + self.shift)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each fold and label each embedding row occurs."""
    counts = np.zeros(2 * _FOLDS << _BUCKET_BITS, np.int64)
    for batch in batches:
        kinds = 2 * batch.column("fold").to_numpy() + batch.column("toxic").to_numpy()
        for block in text_blocks(batch.column("text"), NOT_ALPHANUMERIC):
            owner = np.repeat(np.arange(block.rows), block.n_words)
            cells = np.unique(owner[:, None] << _BUCKET_BITS | _rows(block))
            kind = kinds[block.first_row + (cells >> _BUCKET_BITS)].astype(np.int64)
            counts += np.bincount(kind << _BUCKET_BITS | cells & ((1 << _BUCKET_BITS) - 1), minlength=len(counts))
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(counts[cells])], ["cell", "n"])


def _evidence(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How much being in a text raises the log odds that it is toxic, for each row; zero for rows in too few texts.

    ``seen`` and ``texts`` count those that hold the row, and all, by label. Each row's share of
    toxic texts is drawn toward the overall share, as by eight more texts.
    """
    if not texts.all():
        return np.zeros(seen.shape[1], np.float32)
    share = texts[1] / texts.sum()
    toxic = (seen[1] + 8 * share) / (seen.sum(0) + 8)
    odds = np.log(toxic / (1 - toxic)) - np.log(share / (1 - share))
    return np.where(seen.sum(0) >= LEAST_TEXTS, odds, 0).astype(np.float32)


class _Descent:
    """Stochastic gradient descent from a start in which the first dimension holds each row's evidence."""

    def __init__(self, evidence: np.ndarray, texts: np.ndarray):
        rng = np.random.default_rng(0)
        self.known = evidence != 0
        embeddings = rng.normal(0, 0.05, (len(evidence), _DIMENSIONS)) * self.known[:, None]
        embeddings[:, 0] = evidence / 3
        filters = [rng.normal(0, 0.2, (w, _DIMENSIONS, _FILTERS)) for w in _WIDTHS]
        for taps in filters:
            taps[:, 0] = np.abs(taps[:, 0]) + 0.5 / len(taps)
        output = np.append(np.full(_FILTERS * len(_WIDTHS), 0.2), -3.0)
        self.model = ToxicityModel(embeddings.astype(np.float32), [f.astype(np.float32) for f in filters],
                                   np.zeros(_FILTERS * len(_WIDTHS), np.float32), output.astype(np.float32))
        self._parameters = [self.model.embeddings, *self.model.filters, self.model.bias, self.model.output]
        self._squares = [np.full_like(p, 1.0) for p in self._parameters]
        self._weight = 0.5 * texts.sum() / np.maximum(texts, 1)
        self._touched = np.zeros(len(evidence), bool)

    def learn(self, rows: np.ndarray, label: int) -> None:
        """One step down the gradient of one text, given as its words' embedding rows."""
        model, squares = self.model, self._squares
        z = model.answers(rows)
        at = z.argmax(0)
        top = np.maximum(z[at, np.arange(z.shape[1])], 0)
        error = self._weight[label] * (logistic(top @ model.output[:-1] + model.output[-1]) - label)
        back = np.where(top > 0, error * model.output[:-1], 0)
        gradients = [np.zeros_like(f) for f in model.filters]
        touched, pushed = [], []
        for j, width in enumerate(_WIDTHS):
            columns = slice(j * _FILTERS, (j + 1) * _FILTERS)
            for k in range(width):
                heard = np.flatnonzero((back[columns] != 0) & (at[columns] + k < len(rows)))
                words, push = rows[at[columns][heard] + k], back[columns][heard, None]
                gradients[j][k][:, heard] = (push * model.embeddings[words].sum(1)).T
                touched.append(words)
                pushed.append(push * model.filters[j][k][:, heard].T)
        changed = np.concatenate(touched).ravel()
        if len(changed):
            order = np.argsort(changed)
            places, first = np.unique(changed[order], return_index=True)
            change = np.add.reduceat(np.concatenate(pushed)[order // (len(_BEGINNINGS) + 1)], first, 0)
            change *= self.known[places, None]
            squares[0][places] += change ** 2
            model.embeddings[places] -= 0.1 * change / np.sqrt(squares[0][places])
            self._touched[places] = True
        for p, s, g in zip(self._parameters[1:], squares[1:], [*gradients, back, np.append(error * top, error)]):
            s += g ** 2
            p -= (0.05 * g / np.sqrt(s)).astype(np.float32)

    def learned(self) -> tuple[np.ndarray, np.ndarray]:
        """Changed embeddings by their row, then all other parameters in rows of the same width."""
        places = np.flatnonzero(self._touched & self.known)
        others = np.concatenate([p.ravel() for p in self._parameters[1:]])
        others = np.pad(others, (0, -len(others) % _DIMENSIONS)).reshape(-1, _DIMENSIONS)
        return (np.append(places, len(self.known) + np.arange(len(others))).astype(np.int32),
                np.concatenate([self.model.embeddings[places], others]))

    def take(self, places: np.ndarray, values: np.ndarray) -> ToxicityModel:
        """The model with the given parameters, laid out as by ``learned``."""
        inside = places < len(self.known)
        self.model.embeddings[places[inside]] = values[inside]
        others, at = values[~inside][np.argsort(places[~inside])].ravel(), 0
        for p in self._parameters[1:] if len(others) else []:
            p[...] = others[at:at + p.size].reshape(p.shape)
            at += p.size
        return self.model


def _train(rows: DataFrame, starts: list[tuple[np.ndarray, np.ndarray]], passes: int, parts: int) -> list[ToxicityModel]:
    """A model for each start: number k has not learned from fold k, the last one has from all texts.

    Few texts are gone through several times, each time in another order. A parameter is the
    mean over the tasks that changed it.
    """
    shared = rows.sparkSession.sparkContext.broadcast(starts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        descents = []
        for batch in batches:
            folds, labels = batch.column("fold").to_numpy(), batch.column("toxic").to_numpy()
            for block in text_blocks(batch.column("text"), NOT_ALPHANUMERIC):
                words = _rows(block)
                for text in np.flatnonzero(block.n_words):
                    descents = descents or [_Descent(*start) for start in shared.value]
                    here, row = words[block.first_word[text]:block.first_word[text + 1]], block.first_row + text
                    for number, descent in enumerate(descents):
                        if number != folds[row]:
                            descent.learn(here, int(labels[row]))
        for number, descent in enumerate(descents):
            places, values = descent.learned()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), number, np.int32)), pa.array(places), *map(pa.array, values.T.copy())],
                ["model", "place", *_VALUES])

    turn = F.explode(F.sequence(F.lit(1), F.lit(passes)))
    dealt = (rows.select("doc_id", "text", "toxic", "fold", turn.alias("turn")).repartition(parts, "doc_id")
             .sortWithinPartitions("turn", F.xxhash64("doc_id", "turn"), "doc_id", "toxic"))
    means = (dealt.mapInArrow(learn, f"model int, place int, {', '.join(f'{v} float' for v in _VALUES)}")
             .groupBy("model", "place").agg(*(F.avg(v).cast("float").alias(v) for v in _VALUES)).toArrow())
    model, place = means["model"].to_numpy(), means["place"].to_numpy()
    values = np.column_stack([means[v].to_numpy() for v in _VALUES])
    shared.destroy()
    return [_Descent(*start).take(place[model == k], values[model == k]) for k, start in enumerate(starts)]


def _unseen_scores(rows: DataFrame, models: list[ToxicityModel]) -> pa.Table:
    """How many texts of each language and label have which raw score, to two digits, from the model that had not seen them."""
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, model in enumerate(shared.value):
                part = batch.filter(pa.array(batch.column("fold").to_numpy() == fold))
                for block in text_blocks(part.column("text"), NOT_ALPHANUMERIC):
                    here = part.slice(block.first_row, block.rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(model.raw(block).round(2)), here.column("toxic"), here.column("lang")], ["raw", "toxic", "lang"])

    counts = (rows.select("text", "toxic", "lang", "fold").mapInArrow(score, "raw double, toxic int, lang string")
              .groupBy("raw", "toxic", "lang").count().orderBy("raw", "toxic", "lang").toArrow())
    shared.destroy()
    return counts


def fit_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame, steps: int = 4_000) -> ToxicityModel:
    """Train on every labelled text, whole, in at least ``steps`` steps.

    Scores and each language's threshold are calibrated on scores from models that had not seen the text.
    """
    rows = labelled_texts(documents, labels, "toxic").withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(_FOLDS)).cast("int"))
    rows = Steps(spark, "toxicity").store(rows)
    texts = np.zeros((_FOLDS, 2), np.int64)
    for r in rows.groupBy("fold", "toxic").count().collect():
        texts[r["fold"], r["toxic"]] = r["count"]
    if not texts.sum(0).all():
        model = _Descent(np.zeros(1 << _BUCKET_BITS, np.float32), texts.sum(0)).model
        model.scale, model.shift = 0.0, 30.0 if texts[:, 1].any() else -30.0
        return model

    found = (rows.select("text", "toxic", "fold").mapInArrow(_word_counts, "cell int, n bigint")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    seen = np.zeros(2 * _FOLDS << _BUCKET_BITS, np.int64)
    seen[found["cell"].to_numpy()] = found["n"].to_numpy()
    seen = seen.reshape(_FOLDS, 2, -1)
    starts = []
    for left_out in range(_FOLDS + 1):
        used = np.arange(_FOLDS) != left_out
        starts.append((_evidence(seen[used].sum(0), texts[used].sum(0)), texts[used].sum(0)))
    passes = -(-steps // int(texts.sum()))
    *others, model = _train(rows, starts, passes, max(1, round(int(texts.sum()) * passes / PART_TEXTS)))

    counts = _unseen_scores(rows, others)
    raw, truth, weights = (counts[name].to_numpy() for name in ("raw", "toxic", "count"))
    model.scale, model.shift = calibration(raw, truth, weights)
    scores = logistic(model.scale * raw + model.shift)
    languages = np.array([str(x) for x in counts["lang"].to_pylist()])
    limits = sorted(np.arange(0.3, 0.96, 0.05), key=lambda t: abs(t - TOXIC_FROM))
    for language in set(languages.tolist()):
        here = languages == language
        wrong = [(weights[here] * ((scores[here] >= t) != (truth[here] == 1))).sum() for t in limits]
        model.thresholds[language] = float(limits[int(np.argmin(wrong))])
    return model


def toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from 0.7 on) and rejected for every whole text.

    ``labels`` has doc_id and toxic (1 or 0, others unused). A score depends on the text
    alone; ``rejected`` compares it with the threshold of the document's language, the
    one most often right on labelled rows, each scored by a model that had not learned from it. A null or empty
    text has the score of a text in which no filter answers. Without both classes every
    text gets the verdict of the only one, or is not toxic. Other columns are ignored.
    """
    ship_package(spark)
    with shuffle_files_end_with_the_query(spark):
        fitted = fit_toxicity(spark, documents, labels)
    model = spark.sparkContext.broadcast(fitted)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), NOT_ALPHANUMERIC):
                scores = model.value.score(block)
                rows = slice(block.first_row, block.first_row + block.rows)
                limits = [model.value.thresholds.get(str(x), TOXIC_FROM) for x in batch.column(2)[rows].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32)),
                     pa.array(scores >= np.array(limits))], ["doc_id", "score", "predicted", "rejected"])

    language = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", language.alias("lang")).mapInArrow(
        judge, "doc_id bigint, score double, predicted int, rejected boolean")


def held_out(doc_id):
    """Documents whose labels are never learned from: a third, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the stored documents, learned from the two thirds of the labels that are not held out."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity(spark, documents, labels.where(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "rejected")
