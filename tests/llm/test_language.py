"""Tests for language identification on held-out documents and texts with known language proportions."""

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from reelkin.llm import language, queries
from reelkin.llm.documents import read_corpus_table
from tests.comparing import as_tuples, assert_rows_equal
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    generate_text,
)

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 300, lang), lang) for lang in SYLLABLES for n in range(10)
    ]
    rows += [
        (50, generate_text(1, 300), None),
        (51, None, "silent"),
        (52, "123", "silent"),
    ]
    return language.fit_languages(make_documents(spark, rows))


def test_model_trains_only_on_labelled_text(model):
    assert model.languages == sorted(SYLLABLES)


def test_estimated_proportions_match_grid_search():
    likelihoods = np.random.default_rng(0).random((2, 300)) ** [[3], [6]]
    proportions, log_likelihood = language.estimate_proportions(likelihoods)
    grid = np.linspace(0, 1, 1001)
    grid_scores = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(axis=1)
    assert (proportions[0], log_likelihood) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=0.01
    )


def test_identifies_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [
        {"north": 200},
        {"south": 140, "north": 60},
        {"east": 90, "north": 70, "south": 40},
    ]
    texts = [
        " ".join(generate_text(99, n, lang) for lang, n in mix.items())
        for mix in mixtures
    ]
    texts.append(f"{generate_text(7, 199)} cióneñe")
    predictions = language.identify_languages(
        make_documents(spark, [*enumerate(texts)]), model
    )
    for row, mix in zip(
        predictions.orderBy("doc_id").collect(), [*mixtures, mixtures[0]], strict=True
    ):
        assert dict(row.languages) == pytest.approx(
            {k: n / 200 for k, n in mix.items()}, abs=0.03
        )
        assert (row.lang_pred, row.score) == row.languages[0] and row.lang_pred == [
            *mix
        ][0]


def test_edge_case_rows_get_language_only_if_they_contain_letters(spark, model):
    rows = [*make_edge_case_rows(), (1, "γλώσσα που δεν ξέρουμε " * 9)]
    predictions = language.identify_languages(
        make_documents(spark, rows), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= (has_letter and row.doc_id != 1)


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert language.identify_languages(make_documents(spark, []), model).collect() == []
    empty_model = language.fit_languages(make_documents(spark, []))
    predictions = language.identify_languages(
        make_documents(spark, [(1, "some text")]), empty_model
    )
    assert_rows_equal(
        predictions.select("lang_pred", "score", "languages"), [("und", 0.0, [])]
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_data, tmp_path
):
    corpus = read_corpus_table(spark, larger_data)
    predictions = queries.document_languages(spark, larger_data).drop("languages")
    held_out_rows = predictions.filter("held_out").join(corpus, "doc_id").collect()
    assert (
        len(held_out_rows) > 250
        and np.mean([row.lang_pred == row.lang for row in held_out_rows]) >= 0.97
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    relabelled = corpus.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    relabelled_predictions = queries.document_languages(spark, str(tmp_path)).drop(
        "languages"
    )
    assert_rows_equal(relabelled_predictions, as_tuples(predictions))
