"""Scores of texts by a log-bilinear language model.

Words fall into classes: frequent words have one each, others share classes by
their last letters.  A log-bilinear network predicts the class of each token from
the classes of the three tokens before it; within a class, words have the
probability their counts in the training texts give them.  The network is trained
in numpy with noise-contrastive estimation, in rounds: several tasks train on a
portion of the corpus each, from the averaged weights of the round before.  Texts
are dealt to rounds and tasks by their hashes, so the model depends on the corpus
alone and not on its files, and a larger corpus trains it further.  For scoring, matrix products
over batches of tokens give the logits of all classes, so that each token's
probability is normalised.

Word counts may be larger than memory.  Only the most frequent words are sent to
the tasks; the counts of others are joined to the texts that use them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onsetkit.llm.tables import read, stored
from onsetkit.llm.words import grouped, hash_words

#: Words with a class of their own, and classes for all others.  Class 0 is the end of a text.
OWN_CLASSES, SHARED_CLASSES = 127, 128
CLASSES = 1 + OWN_CLASSES + SHARED_CLASSES
#: Words whose counts are sent to every task (3 MB).
FREQUENT_WORDS = 1 << 18

CONTEXT, DIMENSIONS = 3, 16
NOISE, BATCH, RATE = 32, 4096, 0.05
#: Tokens scored at once, so that their logits fit into the processor's cache.
SCORED = 512
SEED = 5
#: Tokens on which a task trains between two averages, about, and most tasks of a round.
PORTION, LEARNERS = 1 << 20, 64


@dataclass
class Vocabulary:
    """Frequent words in order of their hashes, with counts and classes (0: a
    shared class), and for each class the log10 of its tokens and words plus one."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_sizes: np.ndarray
    frequency: np.ndarray


def _ending_class(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The shared class of each word, from its last two bytes."""
    last = data[ends - 1].astype(np.uint32) | 32
    before = data[np.maximum(ends - 2, 0)].astype(np.uint32) | 32
    return (((last * 31 + before) * 0x9E37) >> 4) % SHARED_CLASSES


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for _, group in grouped(batch["text"]):
            hashes, _, data, ends = hash_words(group)
            words, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            found.append(pd.DataFrame({"word": words.view(np.int64), "ending": _ending_class(data, ends[at]).astype(np.int32), "n": counts}))
        if found:
            yield pd.concat(found).groupby("word", as_index=False).agg({"ending": "min", "n": "sum"})


def _vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    # Words are chosen by a lowest count, found in a histogram, so that no more than those reach the driver.
    level = F.floor(F.log2(F.col("n").cast("double")) * 64)
    lowest, words = 64 * 64, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        if (words := words + row["count"]) > FREQUENT_WORDS:
            break
        lowest = row.level
    frequent = counts.where(level >= lowest).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    own = np.zeros(len(frequent), dtype=np.int16)
    own[:OWN_CLASSES] = np.arange(1, 1 + len(own[:OWN_CLASSES]))
    tokens, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).collect():
        tokens[1 + OWN_CLASSES + row.ending], kinds[1 + OWN_CLASSES + row.ending] = row.n, row.kinds
    top = frequent[:OWN_CLASSES]
    np.subtract.at(tokens, 1 + OWN_CLASSES + top["ending"], top["n"])
    np.subtract.at(kinds, 1 + OWN_CLASSES + top["ending"], 1)
    tokens[0], tokens[1:1 + len(top)] = texts, top["n"]
    order = np.argsort(frequent["word"].to_numpy().view(np.uint64))
    return Vocabulary(frequent["word"].to_numpy().view(np.uint64)[order], frequent["n"].to_numpy()[order], own[order],
                      np.log10(tokens + kinds + 1), (tokens + 1) / (tokens + 1).sum())


def _look_up(vocabulary: Vocabulary, hashes: np.ndarray, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count of each word (0 if it isn't frequent) and its class."""
    if not len(vocabulary.words):
        return np.zeros(len(hashes), dtype=np.int64), 1 + OWN_CLASSES + _ending_class(data, ends)
    at = np.minimum(np.searchsorted(vocabulary.words, hashes), len(vocabulary.words) - 1)
    found = vocabulary.words[at] == hashes
    own = np.where(found, vocabulary.classes[at], 0)
    return np.where(found, vocabulary.counts[at], 0), np.where(own > 0, own, 1 + OWN_CLASSES + _ending_class(data, ends))


def _tokens(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's classes with an end token after them, as one sequence, and the
    classes of the tokens before each.  What precedes a text counts as ends."""
    texts = len(first) - 1
    ends = first[1:] + np.arange(texts)
    sequence = np.zeros(len(classes) + texts, dtype=np.int64)
    inside = np.ones(len(sequence), dtype=bool)
    inside[ends] = False
    sequence[inside] = classes
    begin = np.repeat(first[:-1] + np.arange(texts), np.diff(first) + 1)
    at = np.arange(len(sequence))
    back = [np.where(at - j >= begin, sequence[np.maximum(at - j, 0)], 0) for j in range(1, CONTEXT + 1)]
    return sequence, np.stack(back)


class LogBilinear:
    """Scores class c after the context v by context(v) . target[c] + bias[c];
    the context is the sum of the classes' vectors, each weighted by its place."""

    SHAPES = ((CLASSES, DIMENSIONS), (CONTEXT, DIMENSIONS), (CLASSES, DIMENSIONS), (CLASSES,))

    def __init__(self, frequency: np.ndarray, state: np.ndarray | None = None):
        """``state`` has the weights in its first row and the sums of their squared gradients in the second."""
        self.frequency = frequency
        if state is None:
            rng = np.random.default_rng(SEED)
            weights = np.concatenate([rng.normal(0, 0.3, CLASSES * DIMENSIONS), np.ones(CONTEXT * DIMENSIONS),
                                      rng.normal(0, 0.1, CLASSES * DIMENSIONS), np.log(frequency)])
            state = np.stack([weights, np.full(len(weights), 1e-2)])
        self.state = state.astype(np.float32)
        cuts = np.cumsum([int(np.prod(s)) for s in self.SHAPES])[:-1]
        weights, self.past = ([w.reshape(s) for w, s in zip(np.split(row, cuts), self.SHAPES, strict=True)] for row in self.state)
        self.source, self.place, self.target, self.bias = weights

    def context(self, before: np.ndarray) -> np.ndarray:
        return sum(self.source[c] * p for c, p in zip(before, self.place, strict=True))

    def _step(self, i: int, weights: np.ndarray, gradient: np.ndarray) -> None:
        self.past[i] += gradient * gradient
        weights -= RATE * gradient / np.sqrt(self.past[i])

    def train(self, classes: np.ndarray, before: np.ndarray, rng: np.random.Generator) -> None:
        """Noise-contrastive estimation: tell each token from ``NOISE`` classes
        drawn by frequency, which are shared by the tokens of a batch."""
        offset = np.log(NOISE * self.frequency).astype(np.float32)
        draws = np.cumsum(self.frequency)

        def summed(index: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(index, column, CLASSES) for column in rows.T], axis=1).astype(np.float32)

        for i in range(0, len(classes), BATCH):
            real, seen = classes[i:i + BATCH], before[:, i:i + BATCH]
            noise = np.minimum(np.searchsorted(draws, rng.random(NOISE)), CLASSES - 1)
            context = self.context(seen)
            up = np.einsum("ij,ij->i", context, self.target[real]) + self.bias[real] - offset[real]
            down = context @ self.target[noise].T + self.bias[noise] - offset[noise]
            wrong_real = -1 / (1 + np.exp(np.minimum(up, 60))) / len(real)
            wrong_noise = 1 / (1 + np.exp(np.minimum(-down, 60))) / len(real)
            to_context = wrong_real[:, None] * self.target[real] + wrong_noise @ self.target[noise]
            target = summed(real, wrong_real[:, None] * context)
            np.add.at(target, noise, wrong_noise.T @ context)
            bias = np.bincount(real, wrong_real, CLASSES).astype(np.float32)
            np.add.at(bias, noise, wrong_noise.sum(axis=0))
            source = sum(summed(c, to_context * p) for c, p in zip(seen, self.place, strict=True))
            place = np.stack([np.einsum("ij,ij->j", to_context, self.source[c]) for c in seen])
            for j, (w, g) in enumerate(((self.source, source), (self.place, place), (self.target, target), (self.bias, bias))):
                self._step(j, w, g)

    def log10(self, classes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The normalised log10 probability of each token's class."""
        out = np.empty(len(classes))
        for i in range(0, len(classes), SCORED):
            logits = self.context(before[:, i:i + SCORED]) @ self.target.T + self.bias
            logits -= logits.max(axis=1, keepdims=True)
            real = classes[i:i + SCORED]
            chosen = logits[np.arange(len(real)), real]
            out[i:i + SCORED] = chosen - np.log(np.exp(logits, out=logits).sum(axis=1))
        return out / np.log(10)


def _schedule(tokens: int) -> tuple[int, int]:
    """The number of rounds and of tasks in each.  Both grow with the corpus, and
    only the rounds once there are ``LEARNERS`` tasks."""
    portions = max(1, math.ceil(tokens / PORTION))
    learners = min(LEARNERS, math.ceil(math.sqrt(portions)))
    return math.ceil(portions / learners), learners


def _learner(model: LogBilinear, turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Trains a copy of ``model`` on the texts of one task in round ``turn``."""
    frequency, state = model.frequency, model.state

    def train(group: pd.DataFrame) -> pd.DataFrame:
        learner, group = int(group["learner"].iloc[0]), group.sort_values("key")
        trained, rng, seen = LogBilinear(frequency, state), np.random.default_rng([SEED, turn, learner]), 0
        for _, texts in group["classes"].groupby(group["classes"].map(len).cumsum().to_numpy() >> 17):
            first = np.concatenate([[0], np.cumsum(texts.map(len))])
            classes, before = _tokens(np.frombuffer(b"".join(texts), dtype=np.uint8), first)
            trained.train(classes, before, rng)
            seen += len(classes)
        return pd.DataFrame({"learner": [learner], "seen": [seen], "state": [trained.state.tobytes()]})

    return train


def _train(texts: DataFrame, vocabulary: Vocabulary, tokens: int) -> LogBilinear:
    """Train on ``texts`` (doc_id, text), which have ``tokens`` tokens."""
    rounds, learners = _schedule(tokens)
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, group in grouped(batch["text"]):
                hashes, first, data, ends = hash_words(group)
                classes = _look_up(shared.value, hashes, data, ends)[1].astype(np.uint8)
                key = batch["key"].iloc[at:at + len(group)].to_numpy()
                yield pd.DataFrame({"round": key % rounds, "learner": key // rounds % learners, "key": key,
                                    "classes": [c.tobytes() for c in np.split(classes, first[1:-1])]})

    key = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 63) - 1))
    dealt = stored(texts.select("text", key.alias("key")).mapInPandas(encode, "round int, learner int, key long, classes binary")
                   .repartition("round", "learner"), "training-classes", "round")
    model = LogBilinear(vocabulary.frequency)
    for i in range(rounds):
        # A few dozen small models at most, in a fixed order so that sums come out the same.
        found = sorted(dealt.where(F.col("round") == i).groupBy("learner").applyInPandas(
            _learner(model, i), "learner int, seen long, state binary").collect())
        if found:
            states = np.stack([np.frombuffer(r.state, dtype=np.float32) for r in found])
            model = LogBilinear(vocabulary.frequency, np.average(states, axis=0, weights=[r.seen for r in found]).reshape(2, -1))
    return model


def held_out(doc_id: Column) -> Column:
    """A seventh of the documents, from which nothing is learned."""
    return F.crc32(doc_id.cast("string")) % 7 == 2


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` (doc_id, text), learned from
    the rows for which ``training`` is true.

    A text is its words, with A-Z in lower case, and one end token.  Returns
    doc_id, n_tokens, n_known (tokens that occur in training), train_tokens (all
    of them), base_score (single tokens by their counts plus one) and score (the
    model's).  All unseen words together count as one in either score.  A null or
    empty text is its end token.  Repeated rows are learned and scored each;
    without training rows every token is unseen."""
    spark = docs.sparkSession
    learned = docs.where(training).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = learned.count()
    counts = stored(learned.select("text").mapInPandas(_count, "word long, ending int, n long")
                    .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    tokens, kinds = totals.n + texts, totals.kinds + (texts > 0)
    vocabulary = _vocabulary(counts, texts)
    model = _train(learned, vocabulary, tokens)
    shared = spark.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, model = shared.value
        for batch in batches:
            for at, group in grouped(batch["text"]):
                hashes, first, data, ends = hash_words(group)
                counts, classes = _look_up(vocabulary, hashes, data, ends)
                sequence, before = _tokens(classes, first)
                begin = first[:-1] + np.arange(len(group))
                logs, alone = np.log10(counts + 1.0), classes <= OWN_CLASSES
                within = np.where(alone, 0, logs - vocabulary.class_sizes[classes])
                total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
                rare = [w.view(np.int64) for w in np.split(np.where(counts == 0, hashes, 0), first[1:-1])]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[at:at + len(group)].to_numpy(), "row": batch["row"].iloc[at:at + len(group)].to_numpy(),
                    "n_tokens": np.diff(first) + 1, "known": total(counts > 0), "base": total(logs),
                    "model": np.add.reduceat(model.log10(sequence, before), begin) + total(within), "rare": [w[w != 0] for w in rare]})

    scored = stored(docs.withColumn("row", F.monotonically_increasing_id()).select("doc_id", "row", "text").mapInPandas(
        score, "doc_id long, row long, n_tokens long, known long, base double, model double, rare array<long>"), "scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("logs")))
    end = F.lit(float(np.log10(texts + 1.0)))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + zero("more") + int(texts > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero("logs") + end - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("model") + zero("logs")).alias("score"))


def score_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from those that aren't held out."""
    out = score_documents(read(spark, data_dir, "documents").select("doc_id", "text"), ~held_out(F.col("doc_id")))
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
