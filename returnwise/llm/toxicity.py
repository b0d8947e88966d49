"""Toxicity scores by a factorization machine over hashed terms, learnt from a bounded sample of labelled texts."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnwise.llm.words import MARKS, hash_words, slices, text_bytes

#: Labelled rows learnt from at most, the rows with the smallest hashes of their ids.
SAMPLE_ROWS = 20_000
HASH_BITS = 20
#: Bytes of the word beginnings that are terms of their own: they tie inflected forms together.
HEAD_BYTES = 4
FACTORS = 4
#: Terms in this share of the sample are learnt together, with their interactions.
COMMON_SHARE = 0.002
#: Rarer ones get a weight of their own if they are telling and so many texts have them, however large the sample is.
LEAST_TEXTS = 3
RARE_STEPS = 200
RARE_DECAY = 0.1
STEPS = 400
BATCH = 256
RATE = 0.003
DECAY = 1e-5
#: Weights start at half the log-odds of terms whose count in toxic texts is so many deviations off.
TELLING = 4


def fold(doc_id: str, folds: int) -> Column:
    """Remainder of the checksum of the id's text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of texts: how many, and the distinct (text, hashed term) pairs, by text."""
    buf, offsets = text_bytes(column)
    for a, b in slices(offsets):
        part = buf[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], MARKS
        hashes, counts = hash_words(*part)
        terms = np.concatenate([hashes, ~hash_words(*part, head=HEAD_BYTES)[0]]) >> np.uint64(64 - HASH_BITS)
        rows = np.repeat(np.arange(b - a), counts)
        pairs = np.unique(np.tile(rows, 2) << HASH_BITS | terms.astype(np.int64))
        yield b - a, pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def _sums(rows: np.ndarray, n: int, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(rows, column, n) for column in np.ascontiguousarray(values.T)], axis=1)


def _margin(model: dict, rows: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each text, and its factor sums: bias, weights and all pairwise interactions."""
    v = model["factors"][terms]
    sums = _sums(rows, n, v)
    pairs = 0.5 * ((sums**2).sum(1) - np.bincount(rows, (v**2).sum(1), n))
    return model["bias"][0] + np.bincount(rows, model["weights"][terms], n) + pairs, sums


def _telling(both: np.ndarray, bad: np.ndarray, rate: float) -> np.ndarray:
    """Which terms are in far more or fewer toxic texts than the share of these lets expect."""
    expected = both * rate
    return np.abs(bad - expected) > TELLING * np.sqrt(expected * (1 - rate))


def _fit_common(texts: list[np.ndarray], labels: np.ndarray) -> dict:
    """A factorization machine on the common terms of each text, by Adam steps on small batches."""
    rng = np.random.default_rng(7)
    found = np.bincount(np.concatenate(texts), minlength=1 << HASH_BITS) >= max(LEAST_TEXTS, COMMON_SHARE * len(texts))
    slot = np.where(found, np.cumsum(found) - 1, -1).astype(np.int32)
    texts = [slot[t][slot[t] >= 0] for t in texts]
    rate = (labels.sum() + 1) / (len(labels) + 2)
    marked = np.repeat(labels, [len(t) for t in texts])
    every = np.concatenate(texts)
    both, bad = np.bincount(every, minlength=found.sum()), np.bincount(every, marked, found.sum())
    odds = np.log((bad + rate) / (both - bad + 1 - rate) * (1 - rate) / rate)
    model = {"bias": np.array([np.log(rate / (1 - rate))]), "weights": np.where(_telling(both, bad, rate), odds / 2, 0),
             "factors": rng.normal(0, 0.01, (found.sum(), FACTORS))}
    first, second = ({k: np.zeros_like(x) for k, x in model.items()} for _ in range(2))
    step = 0
    while texts and step < STEPS:
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            some = order[at:at + BATCH]
            rows = np.repeat(np.arange(len(some)), [len(texts[i]) for i in some])
            terms = np.concatenate([texts[i] for i in some])
            margin, sums = _margin(model, rows, terms, len(some))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[some]) / len(some)
            each = error[rows]
            slopes = {"bias": np.array([error.sum()]), "weights": np.bincount(terms, each, len(model["weights"])) + DECAY * model["weights"],
                      "factors": _sums(terms, len(model["weights"]), each[:, None] * (sums[rows] - model["factors"][terms])) + DECAY * model["factors"]}
            step += 1
            for k, slope in slopes.items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope**2 - second[k])
                model[k] -= RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model | {"slot": slot}


def _margins(model: dict, texts: list[np.ndarray]) -> np.ndarray:
    out = [np.zeros(0)]
    for at in range(0, len(texts), BATCH):
        slots = [x[x >= 0] for x in (model["slot"][t] for t in texts[at:at + BATCH])]
        out.append(_margin(model, np.repeat(np.arange(len(slots)), [len(x) for x in slots]), np.concatenate(slots), len(slots))[0])
    return np.concatenate(out)


def fit(texts: list[np.ndarray], labels: np.ndarray) -> dict:
    """The model of the common terms, plus weights of the rare telling ones.

    Rare terms explain what the common ones leave open in the texts with them.  To see that, each half of the texts
    is judged by a model of the other half: a model finds some way to explain the texts it has learnt from.  All
    rare weights move at once, by steps so short that the likelihood never falls.
    """
    model = _fit_common(texts, labels)
    both, bad = (np.bincount(np.concatenate([np.zeros(0, np.int32), *some]), minlength=1 << HASH_BITS)
                 for some in (texts, [t for t, y in zip(texts, labels) if y]))
    rare = (model["slot"] < 0) & (both >= LEAST_TEXTS) & _telling(both, bad, (labels.sum() + 1) / (len(labels) + 2))
    n = int(rare.sum())
    if not n:
        return model
    margin = np.zeros(len(texts))
    for half in (0, 1):
        margin[half::2] = _margins(_fit_common(texts[1 - half::2], labels[1 - half::2]), texts[half::2])
    place = np.where(rare, np.cumsum(rare) - 1, -1)
    held = [place[t][place[t] >= 0] for t in texts]
    sizes, terms, weights = np.array([len(x) for x in held]), np.concatenate(held), np.zeros(n)
    rows = np.repeat(np.arange(len(texts)), sizes)
    bend = np.bincount(terms, sizes[rows] / 4, n) + RARE_DECAY
    for _ in range(RARE_STEPS):
        error = labels - 1 / (1 + np.exp(-np.clip(margin + np.bincount(rows, weights[terms], len(texts)), -30, 30)))
        weights += (np.bincount(terms, error[rows], n) - RARE_DECAY * weights) / bend
    return {"bias": model["bias"], "weights": np.concatenate([model["weights"], weights]),
            "factors": np.concatenate([model["factors"], np.zeros((n, FACTORS))]),
            "slot": np.where(rare, len(model["weights"]) + place, model["slot"]).astype(np.int32)}


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict | None:
    """The model learnt from the texts of ``docs`` that ``labels`` (doc_id, toxic) marks; None without such texts.

    At most ``sample_rows`` labels are used, picked by a hash of their ids; null labels and ids are left out.
    """
    picked = (labels.filter("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = []
            for n, rows, found in _terms(batch["text"]):
                terms += [x.astype(np.int32).tobytes() for x in np.split(found, np.searchsorted(rows, np.arange(1, n)))]
            yield pa.record_batch({"terms": pa.array(terms, pa.binary()), "toxic": batch["toxic"]})

    def fitted(rows: pa.Table) -> pa.Table:
        rows = sorted(zip(rows["terms"].to_pylist(), rows["toxic"].to_pylist()))
        model = fit([np.frombuffer(t, np.int32) for t, _ in rows], np.array([y for _, y in rows]))
        return pa.table({"model": [pickle.dumps(model)]})

    sample = texts.mapInArrow(hashed, "terms binary, toxic double")
    found = sample.groupBy().applyInArrow(fitted, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else None


def score(docs: DataFrame, model: dict | None, name: str = "toxicity") -> DataFrame:
    """``docs`` plus its toxicity between 0 and 1; null and empty texts score the bias alone, and all score 0 without a model.

    An existing column of that ``name`` is replaced; the other columns stay.
    """
    docs = docs.drop(name)
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            margins = [np.zeros(0)]
            for n, rows, terms in _terms(batch["text"]):
                slots = model["slot"][terms]
                margins.append(_margin(model, rows[slots >= 0], slots[slots >= 0], n)[0])
            values = 1 / (1 + np.exp(-np.clip(np.concatenate(margins), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, name])

    schema = T.StructType([*docs.schema, T.StructField(name, T.DoubleType())])
    return docs.mapInArrow(scored, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, by checksum of the id, is never learnt from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(fold("doc_id", 5) != 0)
    scored = score(docs, learn(docs, labels)).drop("text")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
