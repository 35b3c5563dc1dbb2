"""Evaluate the models on held-out data."""

from collections import Counter
from itertools import product

import pandas as pd
import pytest
from instep.models.comment_classifier import classify_comments
from instep.models.revision_risk import predict_revisions
from instep.queries import analysis
from instep.queries.common import read_full_tables
from instep.sources.schemas import (
    COMMENT_LABELS,
    COMMENTS,
    DUPLICATE_REVIEWS,
    IDENTITIES,
    LEVELS,
    PERSON_PAIR,
    TERM_CODES,
    TIMED_WITHDRAWALS,
    WITHDRAWALS,
)
from tests.helpers import MARCH, SAYS_MARCH, collect_row_counts, comment, make_df
from tests.odd_tables import generate_edge_case_rows


def test_classifier_is_accurate_on_held_out_texts(spark, data_root, tmp_path):
    labels_df, comments_df = read_full_tables(
        spark, str(data_root / "sf0.1"), COMMENT_LABELS, COMMENTS
    )
    result = classify_comments(labels_df, comments_df, str(tmp_path))

    vote_margin, held_out_texts = Counter(), set()
    for review_id, text, label in labels_df.dropna().collect():
        vote_margin[text] += 1 if label else -1
        if review_id % 5 == 0:
            held_out_texts.add(text)
    scores = result.scores.collect()
    assert all(row.held_out == (row.comment_text in held_out_texts) for row in scores)
    is_correct = [
        row.predicted == (vote_margin[row.comment_text] > 0)
        for row in scores
        if row.held_out and vote_margin[row.comment_text]
    ]
    assert len(is_correct) >= 1_000
    assert sum(is_correct) / len(is_correct) >= 0.9
    assert tuple(result.quality.first()) == pytest.approx(
        (len(is_correct), sum(is_correct) / len(is_correct))
    )


def test_held_out_text_labels_do_not_leak_into_training(spark, tmp_path):
    train_rows = [(1, "left the course", True), (2, "paid the fee", False)]
    held_out_rows = [
        (5, "unheard of", True),
        *((n * 5 + 1, "unheard of", True) for n in range(1, 30)),
    ]
    comments_df = make_df(
        spark, COMMENTS, map(comment, ["unheard of", "never seen", None])
    )
    labels_df = make_df(spark, COMMENT_LABELS, train_rows + held_out_rows)
    score_counts = collect_row_counts(
        classify_comments(labels_df, comments_df, str(tmp_path)).scores, "score"
    )
    assert list(score_counts.values()) == [2]


def test_revision_model_meets_auc_threshold_and_is_calibrated(
    spark, data_root, tmp_path
):
    withdrawals_df, terms_df = read_full_tables(
        spark, str(data_root / "sf0.01"), TIMED_WITHDRAWALS, TERM_CODES
    )
    result = predict_revisions(withdrawals_df, terms_df, "202110", str(tmp_path))
    scores = pd.DataFrame(result.scores.collect(), columns=result.scores.columns)

    n_positive = scores.revised.sum()
    n_negative = (~scores.revised).sum()
    rank_sum = scores.score.rank()[scores.revised].sum()
    auc = (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
    assert scores.term_code.min() == "202110"
    assert auc >= 0.72
    assert scores.score.mean() == pytest.approx(scores.revised.mean(), abs=0.05)
    assert result.quality.first().area_under_roc == pytest.approx(auc, abs=1e-3)


def test_all_edge_case_rows_are_scored(spark, odd_dir, as_if_large):
    rows = generate_edge_case_rows()
    comment_scores_df = analysis.classify_withdrawal_comments(spark, odd_dir)
    assert collect_row_counts(comment_scores_df, "comment_text") == {
        c[3:4]: 1 for c in rows["transcript_comments"] if c[3]
    }
    revision_scores_df = analysis.predict_withdrawal_revision(spark, odd_dir)
    assert collect_row_counts(revision_scores_df, "person_id") == {
        w[:1]: 1 for w in rows["withdrawals"] if w[1] == "202110"
    }
    for scores_df in (comment_scores_df, revision_scores_df):
        assert all(
            0 <= score <= 1 for (score,) in collect_row_counts(scores_df, "score")
        )


def make_same_name_records(spark):
    """Build synthetic records that share a name.

    Includes 14 with distinct histories, two groups with identical histories, and one misspelling.
    """
    identities = [(n, None, "Smith", "Jo", None) for n in range(34)] + [
        (34, None, "Smyth", "Jo", None)
    ]
    levels = [(n, f"{2000 + n}10", "UG") for n in range(14)]
    levels += [
        (n, term, "UG") for n in range(14, 34, 2) for term in ("200310", "200410")
    ]
    return (
        make_df(spark, IDENTITIES, identities),
        make_df(spark, LEVELS, levels),
        make_df(spark, WITHDRAWALS, [(n, "201510", 1, MARCH) for n in range(1, 14)]),
        make_df(spark, COMMENTS, [comment(SAYS_MARCH, 0)]),
    )


def expand_scored_pairs(scores_df):
    """Expand equivalence classes and return the evidence and score for every record pair."""
    rows = [row.asDict() for row in scores_df.collect()]
    classes = {}
    pairs = {}
    for row in rows:
        if row.pop("same_class", False):
            left_id = row["person_id"]
            right_id = row["other_person_id"]
            classes[right_id] = classes.setdefault(left_id, [left_id])
            classes[left_id].append(right_id)
    for row in rows:
        class_members = [
            classes.get(person_id, [person_id])
            for person_id in map(row.pop, PERSON_PAIR)
        ]
        pairs.update(
            {(min(a, b), max(a, b)): row for a, b in product(*class_members) if a != b}
        )
    return pairs


def make_skewed_name_records(spark):
    """Build synthetic records skewed toward one name.

    Includes 120 distinct records with the same name, two misspellings, and one with 40 names.
    """
    identities = [(n, None, "Smith", "Jo", None) for n in (*range(120), 122)]
    identities += [(120, None, "Smyth", "Jo", None), (121, None, "Smith", "Joe", None)]
    identities += [(122, None, chr(0x4E00 + n) * 3, "Jo", "N") for n in range(39)]
    levels = [(n, f"{1900 + n}10", "UG") for n in range(120) if n not in (50, 70)]
    # These level histories match pairwise, although no two shared entries are consecutive in both.
    levels += [(n, term, "GR") for n in (50, 70, 120) for term in ("203010", "203210")]
    levels += [(50, "203110", "GR"), (120, "203120", "GR")]
    return (
        make_df(spark, IDENTITIES, identities),
        make_df(spark, LEVELS, levels),
        make_df(spark, WITHDRAWALS, [(90, "201510", 1, MARCH)]),
        make_df(spark, COMMENTS, [comment(SAYS_MARCH, 80)]),
    )
