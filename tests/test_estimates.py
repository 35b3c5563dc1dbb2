"""Check that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from instep.queries import analysis
from tests.helpers import collect_row_counts, run_reference_sql


@pytest.fixture(params=["sf0.1", "odd"])
def data_dir(request, data_root):
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
        return request.getfixturevalue("odd_dir")
    return str(data_root / request.param)


def test_drifting_person_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in run_reference_sql("exact_drifting_persons", data_dir)[1]
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_row_counts(analysis.approx_drifting_persons(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_lag_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = dict(run_reference_sql("exact_comment_lags", data_dir)[1])
    estimated = collect_row_counts(
        analysis.approx_comment_lag_quantiles(spark, data_dir)
    )
    assert {row[:2] for row in estimated} == {
        (term, len(lags)) for term, lags in exact.items()
    }
    for term, count, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(exact[term], value) + 1,
                bisect_right(exact[term], value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_frequent_texts_include_all_heavy_hitters_and_exclude_rare_texts(
    spark, data_dir
):
    exact = dict(run_reference_sql("exact_stale_text_counts", data_dir)[1])
    total = sum(exact.values())
    estimated = dict(analysis.approx_frequent_stale_texts(spark, data_dir).collect())
    assert {
        text for text, count in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for text, count in estimated.items():
        assert exact[text] >= 0.004 * total
        assert abs(count - exact[text]) <= 0.001 * total


def test_missing_screen_has_no_false_positives_and_few_false_negatives(spark, data_dir):
    missing = set(run_reference_sql("missing_rows", data_dir)[1])
    flagged = collect_row_counts(analysis.approx_missing_screen(spark, data_dir))
    assert flagged.keys() <= missing
    assert set(flagged.values()) == {1}
    assert len(missing) - len(flagged) <= max(0.01 * len(missing), 3)
