"""Toxicity of documents, learned from document labels and traced to sentences.

Multiple-instance learning: only whole documents are labelled, and one bad
sentence makes a document toxic. Each sentence gets a probability from its
words; a noisy-or of the sentences, 1 - product(1 - p), is the document's.
Fitting that to the labels teaches the model which sentences offend.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.llm.blocks import stored
from panenlake.llm.words import Words, byte_hashes, in_chunks, split_words

TABLE = 1 << 18
#: Labelled documents that the model is fitted on, at most: those whose ids have the smallest hashes.
MAX_TRAINING = 20_000
_PREFIXES = (4, 5, 6, 8)
_MIN_DOCUMENTS = 4
_MIN_RATIO = 4.0


def sentences(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of the texts, and the first word of each sentence; no sentence runs on into another text."""
    words = split_words(texts, lower=True)
    last = words.data[words.ends - 1]
    after = np.append(words.data, 0)[words.ends]
    closes = np.isin(last, list(b".!?")) | (after == 10)
    starts = np.unique(np.concatenate([np.flatnonzero(closes) + 1, words.first]))
    return words, starts[starts < len(words.starts)]


def features(words: Words) -> np.ndarray:
    """Places in the weight table for each word: itself without closing marks, and its beginnings."""
    ends, marks = words.ends.copy(), list(b".,;:!?\"')")
    for _ in range(2):
        ends -= np.isin(words.data[ends - 1], marks) & (ends - words.starts > 1)
    hashes = [byte_hashes(words.data, words.starts, ends)]
    hashes += [byte_hashes(words.data, words.starts, np.minimum(ends, words.starts + n)) + np.uint64(n) for n in _PREFIXES]
    return np.stack([(h >> np.uint64(46)).astype(np.int64) for h in hashes], axis=1)


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _telling(sample: DataFrame) -> np.ndarray:
    """Features that toxic documents of the sample have much more often than others."""

    def count(batches):
        seen = np.zeros((2, TABLE), dtype=np.int32)
        for batch in in_chunks(batches, "text"):
            words = split_words(batch["text"], lower=True)
            owner, places = words.owner(), features(words)
            pairs = np.unique(np.repeat(owner, places.shape[1]) * TABLE + places.reshape(-1))
            toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            np.add.at(seen, (toxic[pairs // TABLE], pairs % TABLE), 1)
        yield pa.RecordBatch.from_pydict({"seen": [seen.tobytes()]})

    # The sample is bounded, and so are its tasks and these tables.
    seen = sum((np.frombuffer(r.seen, np.int32).reshape(2, TABLE) for r in sample.mapInArrow(count, "seen binary").toLocalIterator()), np.zeros((2, TABLE)))
    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = max(totals[0] or 0, 1), max((totals[1] or 0) - (totals[0] or 0), 1)
    return np.flatnonzero((seen[1] >= _MIN_DOCUMENTS) & ((seen[1] / toxic) >= _MIN_RATIO * (seen[0] + 0.5) / clean))


def _fit(labels: np.ndarray, n_sentences: np.ndarray, doc: np.ndarray, sentence: np.ndarray, feature: np.ndarray, n_features: int,
         steps: int = 400, rate: float = 0.1, shrink: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient descent on the noisy-or likelihood.

    Only sentences that hold a telling feature are listed; a document's others
    all have the bias alone.
    """
    known, at = np.unique(sentence, return_inverse=True)
    owner = np.zeros(len(known), dtype=np.int64)
    owner[at] = doc
    plain = n_sentences - np.bincount(owner, minlength=len(labels))
    theta = np.append(np.full(n_features, 0.5), -5.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        p = _probability(theta[-1] + np.bincount(at, weights=theta[feature], minlength=len(known)))
        base = _probability(theta[-1:])[0]
        clean = plain * np.log1p(-base) + np.bincount(owner, weights=np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(labels))
        none = np.exp(clean)
        # d loss / d log(1 - p): -1 for clean documents' sentences, and the odds of no toxic sentence for toxic ones'.
        pull = np.where(labels == 1, -none / np.maximum(1 - none, 1e-9), 1.0)
        by_sentence = pull[owner] * p
        slope = np.append(np.bincount(feature, weights=by_sentence[at], minlength=n_features), by_sentence.sum() + (pull * plain).sum() * base)
        slope = slope / max(1, len(labels)) + shrink * np.append(theta[:-1], 0) / max(1, n_features)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> tuple[np.ndarray, float]:
    """A weight table and a bias from labelled documents (``labels``: doc_id, toxic 0 or 1).

    Repeated labels of a document count as toxic if any of them does.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training)
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = stored(own.join(F.broadcast(chosen), "doc_id"), "labelled")
    telling = _telling(sample)
    number = np.full(TABLE, -1)
    number[telling] = np.arange(len(telling))

    def gather(batches):
        for batch in in_chunks(batches, "text"):
            words, starts = sentences(batch["text"])
            places = number[features(words)]
            word, nth = np.nonzero(places >= 0)
            owner, sentence = words.owner()[word], np.searchsorted(starts, word, side="right") - 1
            per_doc = np.diff(np.searchsorted(starts, words.first))
            found = places[word, nth]
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array(per_doc.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(sentence.astype(np.int64))),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(found.astype(np.int64)))], ["toxic", "n_sentences", "sentence", "feature"])

    rows = sample.mapInArrow(gather, "toxic int, n_sentences long, sentence array<long>, feature array<long>").toPandas()
    weights = np.zeros(TABLE, dtype=np.float32)
    if not len(rows) or not len(telling):
        return weights, -5.0
    sizes = rows["sentence"].map(len).to_numpy()
    doc = np.repeat(np.arange(len(rows)), sizes)
    sentence = doc * (int(rows["n_sentences"].max()) + 1) + _relative(np.concatenate(rows["sentence"].to_list()), sizes)
    fitted, bias = _fit(rows["toxic"].to_numpy(), rows["n_sentences"].to_numpy(), doc, sentence, np.concatenate(rows["feature"].to_list()).astype(np.int64), len(telling))
    weights[telling] = fitted
    return weights, bias


def _relative(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Values of each run less the run's first."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    return values - np.repeat(values[starts], sizes[sizes > 0])


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1), and the sentences with a score of 0.5 or more.

    Null and empty texts score 0. Each input row gives one row; null or
    repeated ids stay. Other columns are ignored.
    """
    weights, bias = model
    schema = "doc_id long, score double, offending array<struct<score: double, sentence: string>>"
    kinds = pa.list_(pa.struct([("score", pa.float64()), ("sentence", pa.string())]))

    def score(batches):
        for batch in in_chunks(batches, "text"):
            words, starts = sentences(batch["text"])
            logits = np.add.reduceat(weights[features(words)].sum(axis=1, dtype=np.float64), starts) if len(starts) else np.zeros(0)
            p = _probability(bias + logits)
            clean = np.append(0, np.cumsum(np.log1p(-np.minimum(p, 1 - 1e-9))))
            cuts = np.searchsorted(starts, words.first)
            total = np.where(np.diff(cuts) > 0, 1 - np.exp(clean[cuts[1:]] - clean[cuts[:-1]]), 0.0)
            bad = [[] for _ in range(batch.num_rows)]
            raw, lasts, owner = words.data, np.append(starts[1:], len(words.starts)) - 1, np.searchsorted(cuts, np.arange(len(starts)), side="right") - 1
            for s in np.flatnonzero(p >= 0.5).tolist():
                found = raw[words.starts[starts[s]] : words.ends[lasts[s]]].tobytes().decode(errors="replace")
                bad[owner[s]].append({"score": float(p[s]), "sentence": found})
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.clip(total, 0, 1)), pa.array(bad, kinds)], ["doc_id", "score", "offending"])

    return docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")).mapInArrow(score, schema)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never sees a fifth of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
