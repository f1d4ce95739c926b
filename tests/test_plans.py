"""Plan checks: corpus-sized work stays in the JVM and top-k selections limit per task."""

import pytest

from glossa.plans import evaluation, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [features.token_counts, features.split_leakage, features.clean_text_job,
                                 evaluation.evaluate, evaluation.metrics_by_source, evaluation.sample_errors])
def test_no_python_in_corpus_jobs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("job", [evaluation.sample_errors, evaluation.first_errors, evaluation.confident_errors,
                                 features.top_tokens_per_class])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_vocabulary_counts_use_hash_aggregation(spark, sf001):
    plan = _plan(features.fitted_vocab(spark, sf001))
    assert "SortAggregate" not in plan.split("TakeOrderedAndProject")[1]


@pytest.mark.parametrize("job", [evaluation.error_report, evaluation.error_examples_per_cell])
def test_report_texts_are_filtered_by_the_sample_first(spark, sf001, job):
    """The articles meet the sample below their de-duplication, so other texts aren't shuffled."""
    assert "LeftSemi" in _plan(job(spark, sf001)).split("first(description")[-1]


def test_accuracy_by_length_joins_no_text(spark, sf001):
    plan = _plan(evaluation.accuracy_by_length(spark, sf001))
    assert "first(bucket" in plan and "first(description" not in plan


def test_split_cutoffs_read_no_text(spark, sf001):
    plan = _plan(features.split_corpus(spark, sf001, columns=["description"]))
    assert sum("description" in scan for scan in plan.split("ReadSchema")[1:] if "split" in scan) == 1
