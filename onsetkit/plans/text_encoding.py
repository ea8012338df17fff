"""Vectors of clinical notes from a pretrained attention encoder.

The encoder is a small table: a vector for each word, one for all others
(``[unk]``), and the rows of a query, a key and a value matrix.  Every word of a note
attends to all of them; the note's vector is the mean of what they take in, at unit
length.  The encoder knows no word order, so equal words give equal results: the work for a note is done once
per distinct word, weighted by its count.  It so depends on the size of the encoder's vocabulary and not on
the length of the note, and no note is cut.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onsetkit.operators.broadcast import has_at_most
from onsetkit.sources.sink import as_table
from onsetkit.sources.tables import Tables

#: The ``model`` column of the vectors made here.
MODEL = "text-encoder"

#: An encoder is sent to every task, so it may have no more rows than this.
MOST_ROWS = 200_000

#: Words that attend at once.
BLOCK = 512

_WORD = re.compile(r"[^\W\d_]+")


class TextEncoder:
    """A word is a run of letters, in lower case."""

    def __init__(self, rows: dict[str, list[float]]):
        """``rows`` maps the names of an encoder table to their vectors."""
        width = len(rows["[unk]"])
        self.query, self.key, self.value = (np.array([rows[f"{part} {i}"] for i in range(width)], dtype=float) for part in ("query", "key", "value"))
        listed = sorted(name for name in rows if _WORD.fullmatch(name))
        self.places = {word: i for i, word in enumerate(listed, 1)}
        self.vectors = np.array([rows["[unk]"], *[rows[word] for word in listed]], dtype=float)

    def encode(self, text: str | None) -> list[float] | None:
        """The vector of a text, or None if it has no word."""
        counts = Counter(self.places.get(word, 0) for word in _WORD.findall((text or "").lower()))
        if not counts:
            return None
        words = self.vectors[list(counts)]
        times = np.array(list(counts.values()), dtype=float)
        query, key, value = (words @ part.T for part in (self.query, self.key, self.value))
        total = np.zeros(len(self.value))
        for i in range(0, len(words), BLOCK):
            scores = query[i:i + BLOCK] @ key.T / np.sqrt(len(self.key))
            weights = np.exp(scores - scores.max(axis=1, keepdims=True)) * times
            total += (times[i:i + BLOCK] / weights.sum(axis=1)) @ weights @ value
        length = np.linalg.norm(total)
        return (total / length if length else total).tolist()


def load_encoder(table: DataFrame) -> TextEncoder:
    """The encoder of a table (name, vector)."""
    if not has_at_most(table, MOST_ROWS):
        raise ValueError(f"an encoder has at most {MOST_ROWS} rows")
    return TextEncoder({r["name"]: r["vector"] for r in table.collect()})


def encoded_notes(notes: DataFrame, encoder: TextEncoder) -> DataFrame:
    """note_id, model and embedding of every row of ``notes``, as note windows read
    them.  A note without a letter has no vector: its embedding is null.  Words that the encoder doesn't list share a vector."""
    shared = notes.sparkSession.sparkContext.broadcast(encoder)

    @F.pandas_udf("array<float>")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.encode)

    return notes.select("note_id", F.lit(MODEL).alias("model"), encode("text").alias("embedding"))


def note_text_embedding_job(spark, data_dir):
    t = Tables(spark, data_dir)
    return as_table(encoded_notes(t.notes, load_encoder(t.text_encoder)), "note_text_embedding")
