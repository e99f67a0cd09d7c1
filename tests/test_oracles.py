"""Each job against its SQL statement, on the small and the odd table sets."""

from __future__ import annotations

import pytest

from cellarmatch.plans import allocation, profile, submissions, text_job
from tests.oracle import assert_same

CASES = [
    (profile.clean_requests, profile.CLEAN_REQUESTS_SQL),
    (profile.null_id_rows, profile.NULL_ID_ROWS_SQL),
    (profile.redelivered_requests, profile.REDELIVERED_REQUESTS_SQL),
    (profile.item_demand, profile.ITEM_DEMAND_SQL),
    (profile.contested_items, profile.CONTESTED_ITEMS_SQL),
    (profile.contested_requests, profile.CONTESTED_REQUESTS_SQL),
    (profile.person_list_length, profile.PERSON_LIST_LENGTH_SQL),
    (profile.mark_repeats, profile.MARK_REPEATS_SQL),
    (profile.repeated_pairs, profile.REPEATED_PAIRS_SQL),
    (profile.long_lists, profile.LONG_LISTS_SQL),
    (profile.request_counts_by_item, profile.REQUEST_COUNTS_BY_ITEM_SQL),
    (profile.request_counts_by_person, profile.REQUEST_COUNTS_BY_PERSON_SQL),
    (profile.demand_histogram, profile.DEMAND_HISTOGRAM_SQL),
    (profile.list_length_histogram, profile.LIST_LENGTH_HISTOGRAM_SQL),
    (profile.top_demanded_items, profile.TOP_DEMANDED_ITEMS_SQL),
    (allocation.award_items, allocation.AWARD_ITEMS_SQL),
    (allocation.award_fewest, allocation.AWARD_FEWEST_SQL),
    (allocation.allocate_requests_table, allocation.ALLOCATE_REQUESTS_TABLE_SQL),
    (allocation.allocate_fewest, allocation.ALLOCATE_FEWEST_SQL),
    (allocation.cap_ranks, allocation.CAP_RANKS_SQL),
    (allocation.over_cap_persons, allocation.OVER_CAP_PERSONS_SQL),
    (allocation.over_cap_awards, allocation.OVER_CAP_AWARDS_SQL),
    (allocation.rejected_requests, allocation.REJECTED_REQUESTS_SQL),
    (allocation.sorted_allocation, allocation.SORTED_ALLOCATION_SQL),
    (allocation.allocation_report_lines, allocation.ALLOCATION_REPORT_LINES_SQL),
    (allocation.explain_lost_items, allocation.EXPLAIN_LOST_ITEMS_SQL),
    (allocation.unsold_items, allocation.UNSOLD_ITEMS_SQL),
    (allocation.waiting_lists, allocation.WAITING_LISTS_SQL),
    (allocation.item_outcomes, allocation.ITEM_OUTCOMES_SQL),
    (allocation.person_outcomes, allocation.PERSON_OUTCOMES_SQL),
    (allocation.persons_by_items_received, allocation.PERSONS_BY_ITEMS_RECEIVED_SQL),
    (allocation.cap_sweep, allocation.CAP_SWEEP_SQL),
    (allocation.rule_diff, allocation.RULE_DIFF_SQL),
    (allocation.allocation_run_summary, allocation.ALLOCATION_RUN_SUMMARY_SQL),
    (allocation.allocate_and_verify, allocation.ALLOCATE_AND_VERIFY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


TEXT_CASES = [
    (text_job.ingest_request_lines, text_job.INGEST_REQUEST_LINES_SQL),
    (text_job.dropped_lines, text_job.DROPPED_LINES_SQL),
    (text_job.arrival_order, text_job.ARRIVAL_ORDER_SQL),
    (text_job.line_quality_by_file, text_job.LINE_QUALITY_BY_FILE_SQL),
    (text_job.text_allocation_table, text_job.TEXT_ALLOCATION_TABLE_SQL),
    (text_job.allocate_text_to_report, text_job.ALLOCATE_TEXT_TO_REPORT_SQL),
    (text_job.text_run_summary, text_job.TEXT_RUN_SUMMARY_SQL),
    (text_job.empty_id_requests, text_job.EMPTY_ID_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", TEXT_CASES, ids=[c[0].__name__ for c in TEXT_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_text_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


SUBMISSION_CASES = [
    (submissions.submission_rows, submissions.SUBMISSION_ROWS_SQL),
    (submissions.validate_submissions, submissions.VALIDATE_SUBMISSIONS_SQL),
    (submissions.submission_violation_rows, submissions.SUBMISSION_VIOLATION_ROWS_SQL),
    (submissions.submission_leaderboard, submissions.SUBMISSION_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", SUBMISSION_CASES, ids=[c[0].__name__ for c in SUBMISSION_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_submission_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)
