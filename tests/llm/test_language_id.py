"""Tests for the Kneser-Ney character models and for language identification on unseen text."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanfold.llm import kneser_ney
from loanfold.llm.jobs import document_languages
from loanfold.llm.language_id import LanguageIdentifier, fit_language_identifier
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents, with_clashing_columns, words

# Synthetic languages, each defined by its syllables.
SYLLABLES = {
    "aa": "ka lo mi ter sun bra",
    "bb": "ché vou lo ran tê pli",
    "cc": "ша ко ми ту ра ны",
}


def generate_text(syllables, seed, n_words=60):
    return " ".join(words(Random(seed), n_words, syllables))


def reference_probability(counts, ngram):
    if not ngram:
        return kneser_ney.UNSEEN_CHARACTER_PROBABILITY
    lower_order = reference_probability(Counter(seen[1:] for seen in counts), ngram[1:])
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order
    count_freqs = Counter(counts.values())
    discount = min(
        max(count_freqs[1] / max(count_freqs[1] + 2 * count_freqs[2], 1), 0.1), 0.9
    )
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * lower_order
    ) / sum(context_counts)


def test_surprisals_match_interpolated_kneser_ney():
    training_text = generate_text(SYLLABLES["aa"], 1) + " quiz"
    ngrams, indices, _ = kneser_ney.extract_character_ngrams(
        pa.array([training_text]), 3
    )
    model = kneser_ney.CharacterModel.estimate(ngrams, np.bincount(indices))
    counts = Counter(
        f"  {training_text} "[i : i + 3] for i in range(len(training_text) + 1)
    )

    ngrams, indices, _ = kneser_ney.extract_character_ngrams(
        pa.array(["7 KaLo,  quité!"]), 3
    )
    normalized = "  kalo quité "
    expected = [
        -math.log2(reference_probability(counts, normalized[i : i + 3]))
        for i in range(11)
    ]
    np.testing.assert_allclose(
        kneser_ney.compute_surprisals([model], ngrams)[0, indices], expected
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(syllables, seed))
        for lang, syllables in SYLLABLES.items()
        for seed in range(120)
    ]
    rows += [rows[0]] * 200 + [
        (None, "no label"),
        ("aa", None),
        ("dd", "123"),
        ("dd", ""),
    ]
    labelled = with_clashing_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )
    return fit_language_identifier(labelled, texts_per_language=90)


def verdicts(spark, identifier, texts):
    return (
        identifier.identify(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )


def test_unseen_texts_are_identified_and_accepted(spark, identifier):
    cases = [
        (lang, generate_text(syllables, 999, n))
        for lang, syllables in SYLLABLES.items()
        for n in (1, 9, 9000)
    ]
    predictions = verdicts(
        spark, identifier, [text.upper() + " 42!" for _, text in cases]
    )
    assert identifier.languages == ("aa", "bb", "cc")
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]


def test_prediction_uses_full_text(spark, identifier):
    text = f"{generate_text(SYLLABLES['aa'], 1, 20_000)} {generate_text(SYLLABLES['bb'], 1, 200_000)}"
    assert verdicts(spark, identifier, [text])[0].lang_pred == "bb"


def test_unknown_languages_are_rejected_but_get_nearest_label(spark, identifier):
    predictions = verdicts(
        spark,
        identifier,
        [generate_text("zyx qwu fgh joq", 1), generate_text("αβ γε δο", 1, 9)],
    )
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in predictions)


def test_every_edge_case_row_gets_a_prediction(spark, identifier):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (8, "12 + ́ 3"), (9, generate_text(SYLLABLES["aa"], 5))],
    )
    predictions = identifier.identify(docs).collect()
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [
        (r.doc_id, r.score, r.rejected) for r in predictions if r.lang_pred == "und"
    ]
    assert sorted(undetermined) == [(doc_id, 0, True) for doc_id in (1, 2, 3, 8)]
    assert_same_rows(identifier.drop_rejected(docs), docs.where("doc_id = 9"))


def test_ties_are_broken_alphabetically(spark):
    labelled = spark.createDataFrame(
        [("b", "same"), ("a", "same")], "lang string, text string"
    )
    (prediction,) = verdicts(spark, fit_language_identifier(labelled), ["same"])
    assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
        "a",
        0.5,
        False,
    )


def test_without_labels_predicts_und_and_rejects_only_letterless_texts(spark):
    unlabelled = documents(spark, []).withColumn("lang", F.lit(None))
    identifier = fit_language_identifier(unlabelled)
    predictions = verdicts(spark, identifier, ["words", "123"])
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
    assert identifier.identify(unlabelled).isEmpty()


def test_save_and_load_preserves_predictions(spark, identifier, tmp_path):
    identifier.save(spark, str(tmp_path / "languages.npz"))
    loaded = LanguageIdentifier.load(spark, str(tmp_path / "languages.npz"))
    texts = pa.array(
        [generate_text(syllables, 7) for syllables in [*SYLLABLES.values(), "zyx qwu"]]
    )
    assert loaded.judge(texts) == identifier.judge(texts)


def test_held_out_sample_documents_are_identified(spark, sample, sample_sql):
    labels = sample_sql("SELECT doc_id, lang FROM documents").to_pandas()
    predictions = (
        document_languages(spark, sample).where("held_out").toPandas().merge(labels)
    )
    assert (
        len(predictions) > 200
        and (predictions.lang == predictions.lang_pred).mean() > 0.98
    )
    assert predictions.rejected.mean() < 0.02
