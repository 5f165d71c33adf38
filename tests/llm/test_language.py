"""Tests for language identification, using three synthetic languages."""

import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ledgerspark.llm import queries
from ledgerspark.llm.language import LanguageModel, identify_languages, select_mixtures
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    sample,
    table,
    texts,
    with_conflicting_columns,
)

SYLLABLES = {
    "ka": "ka ki ko tak mik run",
    "lu": "lu lé ous ein ber çà",
    "zo": "zo zy wol sch pf ü",
}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3))[:6]
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 400, seed), language)
        for language in SYLLABLES
        for seed in range(1, 4)
    ]
    rows += [(None, "xx"), ("12", "yy"), ("ka", None)]
    return LanguageModel.fit(table(spark, "text string, lang string", rows))


def test_language_proportions_reflect_full_text(spark, model):
    texts_by_id = {
        1: generate_text("ka", 300).upper(),
        2: f"{generate_text('ka', 300)}\n{generate_text('lu', 500)}\n{generate_text('zo', 200)}",
        3: f"{generate_text('zo', 20_000)} {generate_text('lu', 60_000)}",
        4: f"{generate_text('zo', 100)} {generate_text('lu', 1)} {generate_text('zo', 100)}",
        5: "совсем другое письмо " * 20,
        6: generate_text("lu", 1),
    }
    results = {
        row.doc_id: row
        for row in identify_languages(
            texts(spark, texts_by_id.items()), model
        ).collect()
    }
    expected = {
        1: {"ka": 1},
        2: {"ka": 0.3, "lu": 0.5, "zo": 0.2},
        3: {"zo": 0.25, "lu": 0.75},
    }
    expected |= {4: {"zo": 1}, 6: {"lu": 1}}
    for doc_id, proportions in expected.items():
        assert results[doc_id].proportions == pytest.approx(proportions, abs=0.03)
        assert results[doc_id].lang_pred == max(proportions, key=proportions.get)
        assert results[doc_id].score == max(results[doc_id].proportions.values())
    assert (results[5].proportions, results[5].score) == ({"und": 1}, 0)
    assert results[5].lang_pred in model.languages == ("ka", "lu", "zo")


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 ½ _ 😀\n")]
    results = identify_languages(
        with_conflicting_columns(texts(spark, rows)).withColumn("score", lit("old")),
        model,
    ).collect()
    assert [(row.lang_pred, row.score, row.proportions) for row in results] == [
        ("und", 0, {})
    ] * 4
    assert_conflicting_columns_preserved(results)


def test_selects_max_likelihood_mixture_unless_penalty_exceeds_gain():
    likelihoods = np.array([[1, 0.05, 0.01]] * 14 + [[0.05, 1, 0.01]] * 6)
    weights = np.linspace(0, 1, 1001)
    best_weight = weights[
        np.log(likelihoods[:, :2] @ [weights, 1 - weights]).sum(axis=0).argmax()
    ]
    mixtures = select_mixtures(
        np.log(np.tile(likelihoods, (2, 1))),
        np.ones(40),
        np.array([20, 20]),
        np.array([1.0, 9.0]),
    )
    assert mixtures.ravel() == pytest.approx(
        [best_weight, 1 - best_weight, 0, 1, 0, 0], abs=1e-3
    )


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = table(spark, "text string, lang string", [("same", "b"), ("same", "a")])
    assert {
        row.lang_pred
        for row in identify_languages(docs_df, LanguageModel.fit(docs_df)).collect()
    } == {"a"}


def test_held_out_documents_are_classified_but_excluded_from_training(
    spark, medium_data
):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in sample(medium_data)}
    results = queries.document_languages(spark, medium_data).collect()
    assert len(results) == len(true_labels) and all(
        0 <= row.score <= 1 for row in results
    )
    assert (
        fmean(
            row.lang_pred == true_labels[row.doc_id] for row in results if row.held_out
        )
        > 0.97
    )

    split_label = when(
        col("doc_id").isin([row.doc_id for row in results if row.held_out]), "held"
    ).otherwise("seen")
    assert queries.train_language_model(
        queries.read(spark, medium_data).withColumn("lang", split_label)
    ).languages == ("seen",)


def test_empty_input_fits_empty_model_and_returns_no_rows(spark):
    empty_df = table(spark, "text string, lang string", [])
    empty_model = LanguageModel.fit(empty_df)
    assert identify_languages(empty_df, empty_model).collect() == []
    assert (
        identify_languages(texts(spark, [(1, "word")]), empty_model).first().lang_pred
        == "und"
    )
