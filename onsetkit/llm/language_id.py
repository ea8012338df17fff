"""Language identification by inference of a multilingual mixture.

Each language is a distribution of letter trigrams.  A document is a mixture of
languages from which each of its words is drawn; expectation-maximisation finds
the shares.  A larger set of languages always fits better, so the set is chosen
by the likelihood less a penalty for each language in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onsetkit.llm.tables import read

#: Trigrams are counted in so many cells by their hash.
CELLS = 1 << 17
#: Labelled documents a language is learned from at most, chosen by a hash of doc_id.
LEARN_ROWS = 20_000
#: Weight of an unseen trigram in counts.
SMOOTHING = 0.1
#: Natural log of the likelihood, in units of the log of the word count, that one more language must gain.
PENALTY = 2.0
STEPS = 12
#: Characters that are worked on together.
GROUP_CHARS = 1 << 19

UNDETERMINED = "und"
_LETTERS = None


def _letters() -> np.ndarray:
    """For each code point its lower case if it is a letter, else 0."""
    global _LETTERS
    if _LETTERS is None:
        table = np.zeros(0x110000, dtype=np.uint32)
        for i in range(0x110000):
            if (c := chr(i)).isalpha():
                table[i] = ord(c.lower()[0])
        _LETTERS = table
    return _LETTERS


def trigram_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of the trigram around each letter, where each word begins among
    them, and where each text begins among the words (one more than texts)."""
    joined = "\n".join(["", *texts, ""])
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    at = np.flatnonzero(codes)
    h = codes[at - 1] * np.uint32(0x85EBCA6B) ^ codes[at] * np.uint32(0xC2B2AE35) ^ codes[(at + 1) % len(codes)] * np.uint32(0x27D4EB2F)
    cells = ((h ^ (h >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - CELLS.bit_length() + 1)
    words = np.flatnonzero(codes[at - 1] == 0)
    first = np.cumsum([1, *[len(t) + 1 for t in texts]])
    return cells, words, np.searchsorted(at[words], first)


def _groups(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    first, group, held = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if group and held + len(text) > GROUP_CHARS:
            yield first, group
            first, group, held = i, [], 0
        group.append(text)
        held += len(text)
    if group:
        yield first, group


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            total = counts.setdefault(lang, np.zeros(CELLS, dtype=np.int64))
            for _, group in _groups(rows["text"]):
                total += np.bincount(trigram_words(group)[0], minlength=CELLS)
    for lang, total in counts.items():
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "cell": cells, "n": total[cells]})


class LanguageModel:
    """Languages, their shares of the labelled documents, and the log-likelihood
    of each trigram cell in each of them and, last, in no language at all."""

    def __init__(self, languages: list[str], shares: np.ndarray, counts: np.ndarray):
        self.languages, self.shares = languages, shares
        seen = counts + SMOOTHING
        known = np.log(seen / seen.sum(axis=0, keepdims=True))
        self.logs = np.hstack([known, np.full((CELLS, 1), -np.log(CELLS))]).astype(np.float32)


def learn(labelled: DataFrame, rows: int = LEARN_ROWS) -> LanguageModel:
    """Learn the languages of ``labelled`` (doc_id, text, lang), each from at most
    about ``rows`` documents.  Null labels and texts are left out."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((CELLS, 0)))
    share = F.element_at(F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(rows / sizes[k]))]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select("lang", "text")
    counts = np.zeros((CELLS, len(languages)))
    found = chosen.mapInPandas(_count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    counts[found["cell"], [languages.index(x) for x in found["lang"]]] = found["n"]
    sized = np.array([sizes[k] for k in languages], dtype=float)
    return LanguageModel(languages, sized / sized.sum(), counts)


def _mixtures(words: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text and the text's log-likelihood.
    words: log-likelihoods, a row for each word; first: where each text begins."""
    sizes = np.diff(first, append=len(words))
    text = np.repeat(np.arange(len(first)), sizes)
    top = words.max(axis=1)
    likely = np.exp(words - top[:, None])
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for step in range(STEPS):
        parts = likely * shares[text]
        total = np.maximum(parts.sum(axis=1), 1e-30)
        if step < STEPS - 1:
            shares = np.add.reduceat(parts / total[:, None], first, axis=0) / sizes[:, None]
    return shares, np.add.reduceat(np.log(total) + top, first)


def mixture(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text whether it has a letter, the shares of the languages and, last,
    of none, and the probability of its best single language among all."""
    kinds = len(model.languages)
    cells, starts, begin = trigram_words(texts)
    has = np.diff(begin) > 0
    shares, sure = np.zeros((len(texts), kinds + 1), dtype=np.float32), np.zeros(len(texts))
    if not has.any() or not kinds:
        return has, shares, sure
    words = np.add.reduceat(model.logs[cells], starts, axis=0)
    first = begin[:-1][has]
    sizes = np.diff(first, append=len(words))
    alone = np.add.reduceat(words, first, axis=0, dtype=np.float64)
    alone[:, :kinds] += np.log(model.shares)
    best = alone.argmax(axis=1)
    chosen = np.eye(kinds + 1, dtype=np.float32)[best]
    known = alone[:, :kinds] - alone[:, :kinds].max(axis=1, keepdims=True)
    penalty = PENALTY * np.log(sizes + 1.0)
    reached = alone.max(axis=1)

    # Texts that the mixture of all explains better than one language, by more than a second one costs.
    everything, fit = _mixtures(words, first, np.ones_like(chosen))
    order = np.argsort(-everything, axis=1)
    open_texts = np.flatnonzero(fit - penalty > reached)
    for size in range(2, kinds + 2):
        if not len(open_texts):
            break
        allowed = np.zeros((len(open_texts), kinds + 1), dtype=np.float32)
        np.put_along_axis(allowed, order[open_texts, :size], 1, axis=1)
        rows = np.concatenate([np.arange(first[i], first[i] + sizes[i]) for i in open_texts])
        found, fit = _mixtures(words[rows], np.concatenate([[0], np.cumsum(sizes[open_texts])[:-1]]), allowed)
        worth = fit - (size - 1) * penalty[open_texts]
        better = worth > reached[open_texts]
        chosen[open_texts[better]], reached[open_texts[better]] = found[better], worth[better]
        open_texts = open_texts[better]
    shares[has] = chosen
    sure[has] = 1 / np.exp(known).sum(axis=1)
    return has, shares, sure


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score and lang_none.

    lang_pred is the language with the largest share of the text, or ``und`` if
    the text is null or has no letter, or if no language was learned.  score (0 to
    1) is its share; if it has the text to itself, the probability that it is this
    language and no other.  lang_none is the share of words that are more likely
    random letters than any language.  Only the text is looked at; columns of
    ``docs`` with these three names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, lang_none double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for series in texts:
            out = []
            for _, group in _groups(series):
                has, shares, sure = mixture(group, model)
                known = shares[:, :-1]
                found = has & (len(model.languages) > 0)
                top = known.argmax(axis=1) if known.shape[1] else np.zeros(len(group), dtype=int)
                share = known.max(axis=1, initial=0).astype(float)
                out.append(pd.DataFrame({
                    "lang_pred": names[np.where(found, top, len(names) - 1)],
                    "score": np.where(found, np.clip(np.where(share > 0.999, sure, share), 0, 1), 0.0), "lang_none": shares[:, -1].astype(float)}))
            yield pd.concat(out, ignore_index=True) if out else pd.DataFrame({"lang_pred": [], "score": [], "lang_none": []})

    return docs.withColumn("_found", predict("text")).withColumns(
        {c: F.col(f"_found.{c}") for c in ("lang_pred", "score", "lang_none")}).drop("_found")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, from which nothing is learned."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """``identify`` all of ``docs`` (doc_id, text, lang) after learning from the
    labels of those that aren't held out."""
    return identify(docs, learn(docs.where(~held_out(F.col("doc_id")))))


def identify_languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of all documents."""
    out = identify_languages(read(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_none")
