"""Tests that raked sampling probabilities and the resulting sample match the target margins."""

import random

import pytest

from cardfolio.llm import mixing
from cardfolio.llm.mixing import Margin, Mixture, calibrate, rake, sample_mixture
from cardfolio.llm.queries import mixing_probabilities
from cardfolio.sources.tables import literal_rows
from tests.llm.support import EDGE_CASE_TEXTS, write_documents
from tests.support import assert_same_rows, collect_sorted_rows

CELLS_SCHEMA = "cell array<string>, tokens long"


def compute_token_shares(pdf, group_key, weight_col="probability"):
    tokens = (pdf.n_tokens * pdf[weight_col]).groupby(group_key).sum()
    return (tokens / tokens.sum()).to_dict()


def test_probabilities_and_sample_match_correlated_margins(spark, tmp_path, native):
    rng = random.Random(0)
    cells = [("en", "web")] * 12 + [
        ("de", "web"),
        ("en", "books"),
        (None, "books"),
        ("en", "spam"),
    ]
    cells += [("de", "books")] * 3
    rows = [(n, "word " * rng.randint(1, 40), *rng.choice(cells)) for n in range(8000)]
    rows += [
        *((None, text, "en", "web") for text in EDGE_CASE_TEXTS),
        rows[0],
        (-1, "word " * 20_000, "en", "spam"),
    ]
    source_targets = {"web": 3, "books": 2, "absent": 9}
    language_targets = {"en": 0.6, "de": 0.3, "": 0.1}
    mixture = Mixture(
        [Margin("source", source_targets), Margin("lang", language_targets)],
        fraction=0.3,
    )
    docs_df = write_documents(spark, tmp_path, rows)

    calibrated_df = calibrate(docs_df, mixture)
    pdf = calibrated_df.toPandas()
    source = pdf.cell.str[0]
    language = pdf.cell.str[1]
    assert len(pdf) == len(rows) and pdf.probability.between(0, 1).all()
    assert not pdf.selected[pdf.n_tokens == 0].any()
    assert (pdf.n_tokens * pdf.probability).sum() == pytest.approx(
        0.3 * pdf.n_tokens.sum(), rel=1e-3
    )
    assert compute_token_shares(pdf, source) == pytest.approx(
        {"web": 0.6, "books": 0.4, "spam": 0}, abs=1e-3
    )
    assert compute_token_shares(pdf, language) == pytest.approx(
        language_targets, abs=1e-3
    )
    assert compute_token_shares(pdf, language, "selected") == pytest.approx(
        language_targets, abs=0.03
    )

    sample_df = sample_mixture(docs_df.repartition(4), mixture)
    assert sample_df.columns == docs_df.columns
    assert collect_sorted_rows(sample_df, "doc_id") == collect_sorted_rows(
        calibrated_df.where("selected"), "doc_id"
    )


def test_rare_level_is_fully_sampled_and_caps_other_levels(spark):
    cells_df = literal_rows(spark, CELLS_SCHEMA, [(["big"], 900), (["small"], 100)])
    raked_df = rake(cells_df, Mixture([Margin("source", {"big": 1, "small": 1})]))
    assert_same_rows(raked_df.collect(), [(["big"], 1 / 9), (["small"], 1.0)])


def test_join_based_raking_matches_single_task_raking(spark, monkeypatch, caplog):
    cells_df = literal_rows(
        spark,
        CELLS_SCHEMA,
        [(["a", "x"], 700), (["a", "y"], 100), (["b", "x"], 50), (["b", "y"], 150)],
    )
    mixture = Mixture([Margin("source"), Margin("lang")], max_sweeps=1)
    single_task_rows = rake(cells_df, mixture).collect()
    monkeypatch.setattr(mixing, "_ONE_TASK_CELLS", 0)
    assert_same_rows(rake(cells_df, mixture).collect(), single_task_rows)
    assert "not all met" in caplog.text


def test_empty_input_returns_empty_sample(spark, tmp_path):
    assert calibrate(
        write_documents(spark, tmp_path, []), Mixture([Margin("source")])
    ).isEmpty()


def test_query_upweights_rare_levels_in_all_three_margins(spark, medium):
    pdf = mixing_probabilities(spark, medium).toPandas()
    for margin in ("source", "lang", "topic"):
        tokens = pdf.groupby(margin).n_tokens.sum()
        target_tokens = tokens * ((tokens.max() / tokens) ** 0.3).clip(upper=2)
        assert compute_token_shares(pdf, pdf[margin]) == pytest.approx(
            (target_tokens / target_tokens.sum()).to_dict(), rel=1e-3
        )
