"""Language identification from word frequencies with backoff to character n-grams.

A word that the training texts hold adds its log frequency in each language.  An unseen
word is scored by its longest known character n-grams, falling back from long ones to
single letters.  The mean over all words of a text decides.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinicflow.llm.common import small_batches, table, task_model, widened

#: Labelled documents per language that the model is fitted on, about, chosen by a hash of their id.
SAMPLE_DOCS = 1000

#: Most frequent words of each language that the model keeps.
LANGUAGE_WORDS = 40_000

LONGEST_GRAM = 5
UNDETERMINED = "und"

#: Words whose evidence counts in full towards the confidence.
CONFIDENT_WORDS = 20

MAX_WORDS = 300_000

# A letter, with any letters and combining marks after it.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
_WORD = regex.compile(_WORD_PATTERN)


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language, in the order of languages, by word and by n-gram."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of the word between two boundary marks."""
    marked = f"^{word}$"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _log_frequencies(counts: dict[str, Counter], languages: list[str], smoothing: float) -> dict[str, tuple[float, ...]]:
    keys = set().union(*counts.values()) if counts else set()
    totals = [sum(counts[x].values()) + smoothing * len(keys) for x in languages]
    return {
        k: tuple(math.log((counts[x][k] + smoothing) / total) for x, total in zip(languages, totals, strict=True)) for k in keys
    }


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, language_words: int = LANGUAGE_WORDS) -> LanguageModel:
    """Fit on the columns doc_id, text and lang; rows without text or lang take no part.

    About sample_docs documents per language are used, those whose ids hash lowest, so that
    the model does not depend on how the table is stored.
    """
    known = labelled.filter("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg((sample_docs / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    words = (
        known.join(F.broadcast(sizes), "lang")
        .filter(place < F.col("share"))
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), F.lit(0))).alias("word"))
    )
    place = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    counted = words.groupBy("lang", "word").count().withColumn("place", F.row_number().over(place))
    top = counted.where(F.col("place") <= language_words).select("lang", "word", "count").orderBy("lang", "word").collect()
    counts: dict[str, Counter] = defaultdict(Counter)
    parts: list[dict[str, Counter]] = [defaultdict(Counter) for _ in range(LONGEST_GRAM)]
    for lang, word, count in top:
        counts[lang][word] += count
        for size in range(1, LONGEST_GRAM + 1):
            for gram in grams(word, size):
                parts[size - 1][lang][gram] += 1
    languages = sorted(counts)
    pieces: dict[str, tuple[float, ...]] = {}
    for part in parts:
        pieces |= _log_frequencies(part, languages, 0.5)
    return LanguageModel(languages, _log_frequencies(counts, languages, 0.5), pieces)


class _Scores(dict):
    """Row of the score table by word; unseen words back off to n-grams."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model = model
        self.table = np.zeros((MAX_WORDS, len(model.languages)), "float32")

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.table[row] = self.score(word)
        return row

    def score(self, word: str) -> np.ndarray:
        known = self.model.words.get(word)
        if known is not None:
            return np.array(known)
        for size in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            found = [g for g in map(self.model.grams.get, grams(word, size)) if g is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.model.languages))

    def mean(self, words: list[str]) -> np.ndarray:
        """Mean score over all words, in blocks that the table can hold."""
        total = np.zeros(len(self.model.languages))
        block = MAX_WORDS // 4
        for start in range(0, len(words), block):
            if len(self) > MAX_WORDS - block:
                self.clear()
            part = words[start : start + block]
            total += self.table[np.fromiter(map(self.__getitem__, part), "int64", len(part))].sum(axis=0, dtype="float64")
        return total / len(words)


def identify(scores: _Scores, text: str | None) -> tuple[str, float]:
    """Language and its posterior probability; short texts count for less."""
    words = _WORD.findall((text or "").lower())
    if not words or not scores.model.languages:
        return UNDETERMINED, 0.0
    mean = scores.mean(words) * min(len(words), CONFIDENT_WORDS)
    odds = np.exp(mean - mean.max())
    best = int(odds.argmax())
    return scores.model.languages[best], float(odds[best] / odds.sum())


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score, read from the text column alone.

    Null texts and texts without letters give UNDETERMINED with score 0, as does a model
    without languages.  Ties go to the first language by name.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = task_model(("languages", shared.value), lambda: _Scores(pickle.loads(shared.value)))
        for batch in small_batches(batches):
            found = [identify(scores, t) for t in batch["text"].to_pylist()]
            columns = [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(label, widened(kept, "lang_pred string, score double"))


def held_out() -> F.Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    return fit(docs.filter(~held_out()).select("doc_id", "text", "lang"))


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text has a letter, with the predicted language in the column lang.

    Other columns stay as they are.  A model without languages leaves lang as it is.
    """
    lettered = docs.where(F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)))
    judged = predict(lettered.select(F.struct("*").alias("row"), "text"), model)
    known = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred")).otherwise(F.col("row.lang"))
    return judged.select(F.col("row").withField("lang", known).alias("row")).select("row.*")


def query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document of the documents table."""
    docs = table(spark, tables_dir, "documents")
    return predict(docs.select("doc_id", "text", held_out().alias("held_out")), fit_on_documents(docs)).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
