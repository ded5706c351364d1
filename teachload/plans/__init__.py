"""Whole jobs: validation runs, curation, reports and issue-log maintenance."""
