"""Ordering and validation rules for staff insert and delete requests."""

from __future__ import annotations

from instep.operators.checks import DELETE, INSERT, Check

REQUEST_ORDER = ("requested_ts", "request_id")

REQUEST_CHECKS = (
    Check("bad_action", "action", allowed=(INSERT, DELETE)),
    Check("null_person", "person_id"),
    Check("null_level", "level_code"),
    Check("null_term", "term_code"),
)
