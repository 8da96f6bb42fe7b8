import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shortlist.llm import quality_rules, queries
from shortlist.llm.quality_classifier import RIDGE, fit_quality, text_features
from shortlist.llm.quality_rules import apply_rules, jensen_shannon, language_references
from tests.llm import brute_force
from tests.llm.prose import generate_prose, words

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality test document."""
    sampled_words = words(seed, 120)
    return [
        "$$$ ".join(sampled_words),
        "!! ".join(sampled_words).upper(),
        " ".join(sampled_words[:3] * 40),
    ][seed % 3]


def test_learns_prior_and_classes_without_negative_labels(table):
    docs = [
        (k, generate_prose(k) if k < 700 else generate_corrupted_text(k))
        for k in range(1_000)
    ]
    edge_cases = [
        (1_001, None),
        (1_002, " \n"),
        (None, generate_prose(-1)),
        (3, generate_prose(3)),
        (1_003, generate_prose(-2, 100_000)),
    ]
    docs_df = table(docs + edge_cases)
    model = fit_quality(
        docs_df, table([(k, None) for k in [*range(0, 700, 2), 0, None, 5_000]])
    )
    assert model.prior == pytest.approx(0.7, abs=0.06)

    scored_df = model.score(docs_df)
    assert scored_df.columns == docs_df.columns
    scores = {
        row.doc_id: row.score for row in scored_df.select("doc_id", "score").collect()
    }
    assert (
        min(scores[k] for k in [*range(700), None])
        > 0.7
        > max(scores[k] for k in range(700, 1_000))
    )
    assert scores[1_001] == scores[1_002] == 0 <= scores[1_003] <= 1
    assert model.accepted(docs_df).filter("doc_id < 1000").count() == 701


def test_fitted_risk_matches_reference_gradient_descent(table):
    texts = [
        generate_prose(k) if k < 210 else generate_corrupted_text(k) for k in range(300)
    ]
    prior = 0.7
    model = fit_quality(
        table(list(enumerate(texts))), table([(k, None) for k in range(100)]), prior
    )
    features = text_features(pa.array([text.encode() for text in texts])).astype(float)
    penalty = np.append(1e-3, features.var(axis=0)[1:] + 1e-2) * RIDGE / 100

    def compute_risk_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ weights
        negative_losses = np.logaddexp(0, margins)
        loss_gradients = features / (1 + np.exp(-margins))[:, None]
        negative_risk = negative_losses.mean() - prior * negative_losses[:100].mean()
        risk = (
            prior * (negative_losses - margins)[:100].mean()
            + max(negative_risk, 0)
            + penalty @ weights**2 / 2
        )
        gradient = (
            prior * (loss_gradients - features)[:100].mean(axis=0) + penalty * weights
        )
        return risk, gradient + (negative_risk > 0) * (
            loss_gradients.mean(axis=0) - prior * loss_gradients[:100].mean(axis=0)
        )

    weights, min_risk = np.zeros(features.shape[1]), np.inf
    for step in range(20_000):
        risk, gradient = compute_risk_and_gradient(weights)
        weights, min_risk = weights - gradient * 2 / (1 + step / 2_000), min(
            min_risk, risk
        )
    assert compute_risk_and_gradient(model.weights)[0] == pytest.approx(
        min_risk, abs=2e-3
    )


def test_accepts_all_nonblank_text_without_trusted_documents(table):
    docs_df = table([(1, generate_corrupted_text(1)), (2, "")])
    assert [
        row.doc_id
        for row in fit_quality(docs_df, table([])).accepted(docs_df).collect()
    ] == [1]
    assert fit_quality(table([]), docs_df).score(table([])).count() == 0


def test_held_out_accuracy_on_generated_documents(spark, generated_dir, quality):
    rows = queries.quality_scores(spark, generated_dir).collect()
    is_correct = [
        row.predicted == quality[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in quality
    ]
    assert len(rows) == 1_000 and sum(is_correct) >= 0.95 * len(is_correct) > 50
    assert not {
        row.doc_id for row in queries.trusted_documents(spark, generated_dir).collect()
    } & {row.doc_id for row in rows if row.held_out}


def test_jensen_shannon_distance(spark):
    cases = [
        ([3, 1], [0.75, 0.25]),
        ([2, 0], [0.0, 1.0]),
        ([1, 1], [1.0, 0.0]),
        ([0, 0], [0.5, 0.5]),
    ]
    columns = [
        jensen_shannon(lit(counts), lit(reference_probs))
        for counts, reference_probs in cases
    ]
    assert list(spark.range(1).select(columns).first()) == pytest.approx(
        [0, 1, math.sqrt(0.311278), None], abs=1e-6
    )


def test_rules_handle_edge_case_rows(table):
    ngram = "a b c d e f g h"
    filler = " ".join(f"w{k}" for k in range(56))
    texts = [
        None,
        "",
        "\x0b\n\n",
        "x\nx\n \n \nx\r\nx",
        "😀<#> é |",
        "a " * 8,
        "a " * 9,
        generate_prose(0, 19),
        generate_prose(0, 20),
    ]
    # Boundary case: 24 repeated words out of 80 pass the threshold, but 24 out of 79 fail.
    texts += [
        f"{ngram} {ngram} {ngram} {filler}",
        f"{ngram} {ngram} {ngram} {filler[3:]}",
        generate_prose(1, 30_000) * 2,
    ]
    docs = [(k, text, None, "xx") for k, text in enumerate(texts)]
    docs += [(100 + k, generate_prose(k, 300), None, "xx") for k in range(30)]
    docs += [
        (200, generate_corrupted_text(0), None, "xx"),
        (201, generate_corrupted_text(1), None, None),
        (202, generate_prose(50, 300), None, "unknown"),
    ]
    docs += [
        (203, " ".join(word for word in words(7, 600) if len(word) > 4), None, "xx")
    ]
    docs += [(None, generate_prose(51), None, None)]
    docs_df = table([*docs, docs[-2]])
    references_df = language_references(docs_df)
    common_words = dict(references_df.select("lang", "words").collect())
    assert set(common_words) == {None, "xx", "unknown"} and {"the", "of"} < set(
        common_words["xx"]
    )

    rows = apply_rules(docs_df, references_df).collect()
    assert len(rows) == len(docs) + 1 and rows[0]["words"] == "extra"
    rows_by_id = {row.doc_id: row for row in rows}
    for doc_id, text, *_ in docs:
        assert tuple(
            rows_by_id[doc_id][name] for name in METRIC_COLUMNS
        ) == brute_force.compute_text_metrics(text)
    assert [k for k in range(len(texts)) if not rows_by_id[k].base_failed] == [8, 9]
    assert all(rows_by_id[k].kept for k in [*range(100, 130), 202, None])
    assert not any(
        rows_by_id[k].kept or rows_by_id[k].base_failed for k in (200, 201, 203)
    )
    assert apply_rules(table([]), language_references(table([]))).count() == 0


@pytest.mark.parametrize("most_broadcast", [1_000, 10])
def test_rules_match_brute_force_for_many_low_resource_languages(
    table, monkeypatch, most_broadcast
):
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_REFERENCES", most_broadcast)
    rare_word_text = " ".join(word for word in words(7, 300) if len(word) > 4)
    texts = [
        (f"l{k}", generate_prose(40 * k + n, 60))
        for k in range(320)
        for n in range(1 + k % 4 + 25 * (k % 40 == 0))
    ]
    texts += [
        (f"l{k}", text)
        for k in range(0, 320, 5)
        for text in (rare_word_text, generate_corrupted_text(k))
    ] + [(None, generate_corrupted_text(0))]
    docs_df = table([(k, text, None, lang) for k, (lang, text) in enumerate(texts)])
    result_df = apply_rules(docs_df, language_references(docs_df)).sort("doc_id")
    expected = brute_force.evaluate_divergence(texts)
    actual = result_df.select("character_distance", "word_distance", "kept").collect()
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert tuple(actual_row) == pytest.approx(expected_row, abs=1e-4)
    assert {
        row[2] for (_, text), row in zip(texts, expected) if text == rare_word_text
    } == {True, False}


def test_rules_on_generated_documents(spark, generated_dir, generated, quality):
    result_df = queries.rule_verdicts(spark, generated_dir)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert all(
        tuple(rows_by_id[k][name] for name in METRIC_COLUMNS)
        == brute_force.compute_text_metrics(text)
        for k, text in generated
    )
    outcomes = [
        (label, rows_by_id[k].kept)
        for k, label in quality.items()
        if not rows_by_id[k].base_failed
    ]
    assert (1, False) not in outcomes and outcomes.count(
        (0, False)
    ) > 3 * outcomes.count((0, True))
