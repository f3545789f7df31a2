"""Toxicity: gradient-boosted trees over dense features of whole texts, calibrated by isotonic regression.

Two lexicons count insults. One is stated below. The other is learned from the
labelled texts: beginnings of words, which also catch inflected and compound
forms, that are found far more often in toxic texts than chance allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.llm.quality import capitals, totals
from tabsmith.llm.words import LOWER, blocks, span_hashes, text_bytes, word_spans
from tabsmith.workspace import ensure_checkpoint_dir

#: Insults in English, German, French and Spanish.
INSULTS = """
asshole bastard bitch clown coward creep disgusting dumb dumbass fool freak garbage idiot idiotic idiots imbecile jerk loser losers moron
morons pathetic pig rat retard scum shit stupid trash ugly vermin worthless
abschaum arschloch blödmann depp dreck drecksau dumm dummkopf ekelhaft hurensohn idioten miststück schlampe schwein trottel versager wertlos
abruti connard connasse crétin débile déchet dégoûtant imbécile merde minable ordure pourriture salaud salope stupide
asqueroso basura cabrón cerdo escoria estúpido gilipollas idiota imbécil inútil mierda patético perdedor payaso tonto
""".split()

#: Words that address the reader.
SECOND_PERSON = """
you your yours yourself u ur du dich dir dein deine euch euer ihr tu te toi ton ta tes vous votre vos tú ti contigo usted ustedes vosotros
""".split()

FEATURES = ["words", "insults", "insult_share", "learned", "learned_share", "addressed", "capitals", "exclamations", "punctuation", "obfuscated"]
#: Labelled rows that a model learns from at most; which ones depends on their ids alone.
MOST_ROWS = 20_000
#: Word beginnings, in bytes, that the learned lexicon may hold; the last stands for whole words.
PREFIXES = (5, 6, 7, 8, 10, 1 << 30)
#: Log-likelihood gain from which a word beginning counts as a sign of toxicity: at 12, chance adds about six in a million.
EVIDENCE = 12.0
_NEAR = 5

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_WORD[[ord("@"), ord("$"), ord("*")]] = True  # stand for letters inside words
_LETTER = _WORD.copy()
_LETTER[48:58] = _LETTER[[ord("@"), ord("$"), ord("*")]] = False
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[33:48] = _PUNCTUATION[58:65] = _PUNCTUATION[91:97] = _PUNCTUATION[123:127] = True


def _hashes(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return np.sort(span_hashes(data, offsets[:-1], offsets[1:]))


def _known(values: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if not len(lexicon):
        return np.zeros(len(values), bool)
    return lexicon[np.minimum(np.searchsorted(lexicon, values), len(lexicon) - 1)] == values


def _beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """For each length the hashes of all words' beginnings; a shorter word has its own hash each time."""
    for size in PREFIXES:
        yield span_hashes(data, starts, np.minimum(starts + size, ends))


def toxic_features(column: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of :data:`FEATURES` for each text. Empty texts have zeros."""
    data, offsets = text_bytes(column)
    capital = totals(capitals(data), offsets)
    lower = LOWER[data]
    starts, ends, rows = word_spans(lower, offsets, _WORD)
    whole = span_hashes(lower, starts, ends)
    insult = _known(whole, _hashes(INSULTS))
    sign = insult.copy()
    for hashes in _beginnings(lower, starts, ends):
        sign |= _known(hashes, learned)
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    own = letters[ends] - letters[starts]
    mixed = (own > 1) & (own < ends - starts) & _LETTER[data[starts]] & _LETTER[data[ends - 1]] if len(ends) else np.zeros(0, bool)
    you = np.concatenate([[0], np.cumsum(_known(whole, _hashes(SECOND_PERSON)))])
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    at = np.arange(len(whole))
    addressed = sign & (you[np.minimum(at + _NEAR + 1, rows[row + 1])] > you[np.maximum(at - _NEAR, rows[row])])
    words, size = np.maximum(np.diff(rows), 1), np.maximum(np.diff(offsets), 1)
    insults, signs = totals(insult, rows), totals(sign, rows)
    return np.column_stack([
        np.log1p(np.diff(rows)), insults, insults / words, signs, signs / words, totals(addressed, rows),
        capital / size, totals(data == 33, offsets) / size, totals(_PUNCTUATION[data], offsets) / size, totals(mixed, rows) / words,
    ])


def _measured(docs: DataFrame, lexicons: list[np.ndarray]) -> DataFrame:
    """``docs`` without ``text``, with the features by the lexicon that column ``fold`` names, else by the first."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            values = toxic_features(batch.column("text"), lexicons[0])
            if len(lexicons) > 1:
                fold = batch.column("fold").to_numpy()
                for i in range(1, len(lexicons)):
                    values[fold == i] = toxic_features(batch.column("text"), lexicons[i])[fold == i]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, values.T.copy())], names=[*kept, *(f"_{f}" for f in FEATURES)])

    fields = [*(docs.schema[c] for c in kept), *(T.StructField(f"_{f}", T.DoubleType()) for f in FEATURES)]
    return docs.select(*kept, "text").mapInArrow(run, T.StructType(fields))


def _learn_terms(labelled: DataFrame) -> list[np.ndarray]:
    """Hashes of telling word beginnings: from all rows, from fold 1 alone and from fold 0 alone."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = text_bytes(batch.column("text"))
            data = LOWER[data]
            starts, ends, rows = word_spans(data, offsets, _WORD)
            hashes = np.column_stack(list(_beginnings(data, starts, ends)))
            own = [np.unique(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:])]
            group = 2 * batch.column("fold").to_numpy() + batch.column("label").to_numpy()
            terms, code = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]), return_inverse=True)
            counts = np.bincount(code * 4 + np.repeat(group, [len(x) for x in own]), minlength=4 * len(terms)).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts.T)], names=["term", "n0", "n1", "n2", "n3"])

    sizes = {(r["fold"], r["label"]): r["count"] for r in labelled.groupBy("fold", "label").count().collect()}
    counts = labelled.mapInArrow(counted, "term long, n0 long, n1 long, n2 long, n3 long").groupBy("term")
    counts = counts.agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(4))).where("n1 + n3 > 3").checkpoint()
    found = []
    for folds in ((0, 1), (1,), (0,)):
        toxic, clean = (sum(F.col(f"n{2 * f + label}") for f in folds) for label in (1, 0))
        n_toxic, n_clean = (sum(sizes.get((f, label), 0) for f in folds) for label in (1, 0))
        rate = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
        both = toxic + clean
        gain = toxic * F.log(toxic / (both * rate)) + F.when(clean > 0, clean * F.log(clean / (both * (1 - rate)))).otherwise(0.0)
        best = counts.where(toxic > 0).where(toxic > 2 * rate * both).where(gain > EVIDENCE)
        rows = best.select("term").collect()  # no more than the labelled rows have, of which there are few
        found.append(np.sort(np.array([r["term"] for r in rows], np.int64).view(np.uint64)))
    return found


@dataclass
class ToxicityModel:
    terms: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    #: The score of every text where the labelled rows are of one class only.
    constant: float


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="_features").transform(features)


def _raw_score(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    return trees.transform(_assembled(features)).withColumn("_raw", vector_to_array("_raw_prediction")[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> ToxicityModel:
    """Learn to tell texts with ``label`` 1 from those with 0.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either, and
    labels without a document, don't count. Of more than ``most_rows`` labelled
    documents those with the lowest hash of their id are taken. A row's learned
    insults come from the other half of the rows, so trees see them as they are
    on new texts; a quarter of the rows calibrates.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    labelled = docs.select("doc_id", docs["text"].cast("string").alias("text")).join(chosen, "doc_id")
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")).checkpoint()
    classes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    total = sum(classes.values())
    if min(classes.get(0, 0), classes.get(1, 0)) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), None, None, (classes.get(1, 0) + 0.5) / (total + 1))
    terms, without_first, without_second = _learn_terms(labelled)
    measured = _measured(labelled, [without_first, without_second]).checkpoint()
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(4)) == 0
    learner = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_prediction", maxDepth=3, maxIter=20, stepSize=0.3, seed=5)
    learner = learner.setRawPredictionCol("_raw_prediction").setProbabilityCol("_probability")
    trees = learner.fit(_assembled(measured.where(~calibrates)))
    held_back = _raw_score(trees, measured.where(calibrates)).select(F.col("label").cast("double").alias("label"), "_raw")
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="score").fit(held_back)
    return ToxicityModel(terms, trees, calibration, 0.5)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of ``docs`` but ``text``, with ``score``, the probability that the text is toxic.

    Null and empty texts are scored like any other. A column ``score`` is replaced.
    """
    docs = docs.drop("score")
    if model.trees is None:
        return docs.drop("text").withColumn("score", F.lit(model.constant))
    # As one column the others can't clash with the names used here.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("string").alias("text"))
    return model.calibration.transform(_raw_score(model.trees, _measured(rows, [model.terms]))).select("row.*", "score")
