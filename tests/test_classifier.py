"""The form-letter classifier on its held-out split (ids ending in an even digit)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from docketframe.plans.entities import submitter_entities
from docketframe.plans.tags import FORM_LETTER, consensus_of, form_letter_classifier, is_test_id, votes_of
from docketframe.sources.tables import read_table


def held_out(spark, folder):
    out = form_letter_classifier(spark, folder)
    labels = consensus_of(votes_of(read_table(spark, folder, "comment_tags"))).select(
        F.col("comment_id").alias("id"), (F.col("tag") == FORM_LETTER).alias("y")
    )
    rows = out.join(labels, "id").where(is_test_id()).select("is_form_letter", "y", "score").collect()
    n = len(rows)
    accuracy = sum(r.is_form_letter == r.y for r in rows) / n
    positives = sum(r.y for r in rows) / n
    return out, rows, accuracy, max(positives, 1 - positives)


def test_held_out_accuracy_beats_the_majority_label(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(folder):
        pytest.skip("no sf0.1 tables")
    out, rows, accuracy, majority = held_out(spark, folder)
    assert len(rows) >= 50
    assert accuracy >= 0.85 and accuracy >= majority + 0.1
    assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_few_one_sided_labels_still_give_a_sensible_model(spark, data_root):
    # The small sample's training split holds two labels, both form letters.
    folder = os.path.join(data_root, "sf0.01")
    out, rows, accuracy, majority = held_out(spark, folder)
    assert accuracy >= majority
    assert out.count() == out.select("id").distinct().count()


def test_scoring_works_after_other_jobs_of_the_session(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert submitter_entities(spark, folder).count() > 0
    spark.range(3).observe(Observation(), F.count("*").alias("n")).count()
    assert form_letter_classifier(spark, folder).count() > 0
