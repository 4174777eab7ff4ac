"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The number of documents that each n-gram slot occurs in is counted over all rows that may teach.  The classifier is
fitted on a bounded number of them for each language with the follow-the-regularised-leader rule and elastic-net
penalties: every round, Spark tasks go on from the shared state over their share of the rows, and their states are
averaged.  A temperature, fitted on rows that the rounds did not see, then turns scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.shared import stored

SLOTS = 1 << 14
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.01


def _counts(text: str) -> np.ndarray:
    """How often each slot's n-grams of one to three characters occur; all white space and case are alike."""
    text = " ".join(text.lower().split())
    c = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")
    out = np.bincount((c * np.uint32(0x9E3779B1)) >> np.uint32(18), minlength=SLOTS)
    two = c[:-1] * np.uint32(0x85EBCA6B) + c[1:]
    out += np.bincount((two * np.uint32(0x9E3779B1)) >> np.uint32(18), minlength=SLOTS)
    three = two[:-1] * np.uint32(0xC2B2AE35) + c[2:]
    return out + np.bincount((three * np.uint32(0x9E3779B1)) >> np.uint32(18), minlength=SLOTS)


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's slots and their TF-IDF weights, of length one together."""
    counts = _counts(text)
    at = np.flatnonzero(counts)
    x = np.log1p(counts[at]) * idf[at]
    return at, x / max(1e-12, float(np.sqrt(x @ x)))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            found += _counts(text.as_py()) > 0
    there = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(found[there])], ["slot", "docs"])


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that the state stands for; those whose z stays under the L1 penalty are zero."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _round(state, idf, languages: list[str]):
    """One task's rows -> its state after a pass over them."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        z, n = (x.copy() for x in state.value)
        for text, language in rows.sort_values(["order", "text"])[["text", "lang"]].itertuples(index=False):
            at, x = _vector(text, idf.value)
            w = _weights(z[:, at], n[:, at])
            p = _softmax(w @ x)
            p[languages.index(language)] -= 1
            g = p[:, None] * x
            z[:, at] += g - (np.sqrt(n[:, at] + g * g) - np.sqrt(n[:, at])) / ALPHA * w
            n[:, at] += g * g
        return pd.DataFrame({"z": [z.tobytes()], "n": [n.tobytes()]})

    return run


def _scored(model):
    """doc_id, held_out, text -> the language and its probability."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, idf, languages, temperature = model.value
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text").to_pylist():
                if not languages or not text or not any(map(str.isalpha, text)):
                    found.append("und")
                    scores.append(0.0)
                    continue
                at, x = _vector(text, idf)
                p = _softmax(weights[:, at] @ x / temperature)
                found.append(languages[int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "held_out", "lang_pred", "score"])

    return run


def _fit(known: DataFrame, per_language: int, rounds: int, shards: int) -> tuple:
    """Weights, IDF, languages and temperature from (doc_id, text, lang)."""
    spark = known.sparkSession
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().orderBy("lang").collect()}
    languages = list(sizes)
    if not languages:
        return np.zeros((0, SLOTS)), np.zeros(SLOTS), languages, 1.0
    found = np.zeros(SLOTS)
    for slot, n in known.select("text").mapInArrow(_frequencies, "slot long, docs long").groupBy("slot").agg(F.sum("docs")).collect():
        found[slot] = n
    idf = np.log((1 + sum(sizes.values())) / (1 + found))

    order = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
    enough = F.create_map(*(x for k, n in sizes.items() for x in (F.lit(k), F.lit(int(min(1.0, per_language / n) * (1 << 40))))))
    sample = stored(known.withColumn("order", order).where(F.col("order") < enough[F.col("lang")]), "teaching").withColumn("shard", F.pmod(F.xxhash64("order"), F.lit(shards + 1)))
    held, teach = sample.where(f"shard = {shards}"), sample.where(f"shard < {shards}")
    state = [np.zeros((len(languages), SLOTS)) for _ in range(2)]
    shared_idf = spark.sparkContext.broadcast(idf)
    for _ in range(rounds):
        now = spark.sparkContext.broadcast(state)
        tasks = teach.groupBy("shard").applyInPandas(_round(now, shared_idf, languages), "z binary, n binary").collect()
        if tasks:  # one state a shard, of fixed size
            state = [np.mean([np.frombuffer(t[k]).reshape(state[0].shape) for t in tasks], 0) for k in (0, 1)]
    weights = _weights(*state)

    def logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text").to_pylist():
                at, x = _vector(text, shared_idf.value)
                scores.append((final.value[:, at] @ x).tolist())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(scores, pa.list_(pa.float64()))], ["lang", "scores"])

    final = spark.sparkContext.broadcast(weights)
    rows = held.select("text", "lang").mapInArrow(logits, "lang string, scores array<double>").collect()
    if not rows:
        return weights, idf, languages, 1.0
    scores, right = np.array([r.scores for r in rows]), np.array([languages.index(r.lang) for r in rows])
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean()
    return weights, idf, languages, float(min(np.geomspace(0.02, 5, 60), key=loss))


def identify_languages(docs: DataFrame, *, per_language: int = 1500, rounds: int = 4, shards: int = 4) -> DataFrame:
    """The language of every whole text of ``docs`` (doc_id, text, lang, ...): doc_id, held_out, lang_pred, score.

    held_out marks documents whose crc32 of the doc_id as text leaves 1 when divided by 3; they never teach, nor do
    rows with a null doc_id, text or lang.  Of the others, at most about ``per_language`` rows for each language fit the
    weights and the temperature; n-gram statistics cover all of them.  lang_pred is one of the taught languages, or
    ``und`` with score 0 for a text that is null or has no letter, or if nothing teaches.  Repeated rows get equal results.
    """
    rows = docs.select("doc_id", F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False)).alias("held_out"),
                       F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    known = rows.where("not held_out and doc_id is not null and text is not null and lang is not null").select("doc_id", "text", "lang")
    model = docs.sparkSession.sparkContext.broadcast(_fit(known, per_language, rounds, shards))
    return rows.drop("lang").mapInArrow(_scored(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double")
