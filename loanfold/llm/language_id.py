"""Language identification using character language models, with calibrated rejection.

Each language has a Kneser-Ney model, and a text is assigned the language with the lowest
cross-entropy in bits per character. The text is rejected if that value is still too far above the
language's baseline. Rejection thresholds are calibrated on held-out labelled texts.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfold.files import FileSystem
from loanfold.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    split_batches,
    segment_sums,
)
from loanfold.llm.corpus import coalesce_empty
from loanfold.llm.kneser_ney import (
    CharacterModel,
    HashArray,
    extract_character_ngrams,
    compute_surprisals,
)
from loanfold.llm.workers import ship_library
from loanfold.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
CALIBRATION_MODULUS = 3

# Sampling noise averages out over a text's characters, but topic and style do not. Above roughly
# this length, they dominate the variance in bits per character.
MIN_STABLE_LENGTH = 200
# Excess bits per character always allowed for a long text, even if the calibration set is uniform.
MIN_REJECTION_MARGIN = 1.5

PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_char double, n_scored bigint, rejected boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one model and rejection threshold per language.

    ``usual_bits`` is the baseline bits per character and ``allowance`` the margin allowed above it.
    """

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    order: int
    usual_bits: np.ndarray
    allowance: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add prediction columns based only on each row's full ``text``, without a shuffle.

        ``lang_pred`` is the most likely language, even if the text is ``rejected``. ``score`` is
        its probability among the known languages, and ``bits_per_char`` is its cross-entropy over
        ``n_scored`` characters.

        A text that is null or has no letters is ``und``, scores 0 and is rejected. If no languages
        were fitted, all other texts are also ``und`` but are not rejected. Ties go to the language
        that sorts first. All rows are preserved, and existing prediction columns are overwritten.
        """
        prediction_cols = [field.split()[0] for field in PREDICTION_SCHEMA.split(",")]
        row = F.struct("*").dropFields(*prediction_cols).alias("row")
        predictions = docs.select(
            row, self._verdict(docs.sparkSession).alias("verdict")
        )
        return predictions.select("row.*", "verdict.*")

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, preserving the input schema."""
        return docs.where(~self._verdict(docs.sparkSession).rejected)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        ngrams, ngram_idx, offsets = extract_character_ngrams(texts, self.order)
        lengths = np.diff(offsets)
        scorable = (lengths > 0) & bool(self.models)
        lang_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        bits = np.zeros(len(texts))
        rejected = lengths == 0
        if scorable.any():
            total_bits = [
                segment_sums(surprisals.take(ngram_idx), offsets)
                for surprisals in compute_surprisals(self.models, ngrams)
            ]
            total_bits = np.array(total_bits)[:, scorable]
            min_bits = total_bits.min(axis=0)
            best_idx = total_bits.argmin(axis=0)
            lang_idx[scorable], bits[scorable] = best_idx, min_bits / lengths[scorable]
            score[scorable] = 1 / np.exp2(min_bits - total_bits).sum(axis=0)
            excess = _excess_bits(
                bits[scorable], self.usual_bits[best_idx], lengths[scorable]
            )
            rejected[scorable] = excess > self.allowance[best_idx]
        predictions = {
            "lang_pred": np.array([*self.languages, UNDETERMINED], object)[lang_idx],
            "score": score,
            "bits_per_char": pa.array(bits, mask=~scorable),
            "n_scored": lengths,
            "rejected": rejected,
        }
        return pa.record_batch(predictions).to_struct_array()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the identifier as a new NumPy archive."""
        tables = [table for model in self.models for table in (model.own, model.spare)]
        buffer = io.BytesIO()
        np.savez(
            buffer,
            *(array for table in tables for array in (table.keys, table.weights)),
            languages=np.array(self.languages, str),
            order=self.order,
            limits=[self.usual_bits, self.allowance],
        )
        FileSystem(spark, path).publish_bytes(path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        archive = np.load(io.BytesIO(FileSystem(spark, path).read_bytes(path)))
        languages = tuple(archive["languages"].tolist())
        arrays = [archive[f"arr_{i}"] for i in range(4 * len(languages))]
        tables = list(map(HashArray, arrays[::2], arrays[1::2]))
        models = tuple(map(CharacterModel, tables[::2], tables[1::2]))
        return cls(languages, models, int(archive["order"]), *archive["limits"])

    def _verdict(self, spark: SparkSession) -> Column:
        ship_library(spark)
        broadcast_identifier = spark.sparkContext.broadcast(self)

        @F.arrow_udf(PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [broadcast_identifier.value.judge(batch["text"]) for batch in batches]
            )

        return predict_language(coalesce_empty("text"))


def fit_language_identifier(
    labelled_docs: DataFrame,
    order: int = 4,
    texts_per_language: int = 3000,
    max_ngrams: int = 1_000_000,
    false_reject_rate: float = 0.002,
) -> LanguageIdentifier:
    """Fit an identifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples up to ``texts_per_language`` distinct, untruncated texts per language by hash, so
    duplicates count once and large languages do not outweigh small ones. A third of the sample is
    held out to calibrate each language's threshold to reject at most ``false_reject_rate`` of those
    texts. ``max_ngrams`` is split evenly across languages, keeping the most frequent n-grams, which
    bounds the broadcast size.
    """
    ship_library(labelled_docs.sparkSession)
    sample = materialize(
        _sample_per_language(labelled_docs, texts_per_language), "language-sample"
    )
    held_out = F.col("rank") % CALIBRATION_MODULUS == 0
    ngrams_per_language = max_ngrams // max(sample.where("rank = 1").count(), 1)
    ngram_counts = _count_ngrams(
        sample.where(~held_out), order, ngrams_per_language
    ).toArrow()

    languages = tuple(sorted(ngram_counts["lang"].unique().to_pylist()))
    models = []
    for language in languages:
        lang_counts = ngram_counts.filter(pc.field("lang") == language).sort_by("gram")
        ngrams = (
            flatten_bytes(lang_counts["gram"].combine_chunks())[0]
            .view("<u4")
            .reshape(-1, order)
        )
        models.append(CharacterModel.estimate(ngrams, lang_counts["count"].to_numpy()))
    initial_thresholds = np.zeros(len(models)), np.full(len(models), np.inf)
    identifier = LanguageIdentifier(
        languages, tuple(models), order, *initial_thresholds
    )
    return _calibrate_thresholds(identifier, sample.where(held_out), false_reject_rate)


def _excess_bits(
    bits: np.ndarray, baseline_bits: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return bits per character above baseline, scaled down for short texts, which are noisier."""
    return (bits - baseline_bits) / np.sqrt(1 + MIN_STABLE_LENGTH / lengths)


def _sample_per_language(labelled_docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts per ``lang``, each with a 1-based ``rank``."""
    docs = labelled_docs.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    lang_counts = materialize(docs.groupBy("lang").count(), "language-sizes")
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    bucket = F.pmod(F.xxhash64("text"), "count")
    has_letter = F.col("text").rlike(r"\p{L}")
    sample = (
        docs.join(F.broadcast(lang_counts), "lang")
        .where((bucket < limit) & has_letter)
        .drop("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    )
    return sample.distinct().withColumn("rank", rank).where(F.col("rank") <= limit)


def _count_ngrams(sample: DataFrame, order: int, ngrams_per_language: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                ngrams, ngram_idx, _ = extract_character_ngrams(texts, order)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": to_binary_array(
                            ngrams.ravel(), order * np.arange(len(ngrams) + 1)
                        ),
                        "count": np.bincount(ngram_idx),
                    }
                )

    partial_counts = sample.mapInArrow(
        count_partition, "lang string, gram binary, count bigint"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= ngrams_per_language)
        .drop("rank")
    )


def _calibrate_thresholds(
    identifier: LanguageIdentifier, held_out_docs: DataFrame, false_reject_rate: float
) -> LanguageIdentifier:
    """Calibrate thresholds on correctly classified texts. A language with none rejects nothing."""
    predictions = identifier.identify(held_out_docs.select("lang", "text"))
    predictions = predictions.select(
        "lang", "lang_pred", "bits_per_char", "n_scored"
    ).toArrow()
    correct = predictions.filter(pc.field("lang") == pc.field("lang_pred")).drop_null()
    baseline_bits = identifier.usual_bits.copy()
    margins = identifier.allowance.copy()
    for i, language in enumerate(identifier.languages):
        lang_rows = correct.filter(pc.field("lang") == language)
        if len(lang_rows):
            bits = lang_rows["bits_per_char"].to_numpy()
            lengths = lang_rows["n_scored"].to_numpy()
            baseline_bits[i] = np.median(bits)
            excess = _excess_bits(bits, baseline_bits[i], lengths)
            threshold = np.quantile(excess, 1 - false_reject_rate, method="higher")
            margins[i] = max(threshold, MIN_REJECTION_MARGIN)
    return replace(identifier, usual_bits=baseline_bits, allowance=margins)
