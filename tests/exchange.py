"""Factories for a small synthetic claims exchange dataset with full referential integrity."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

START = datetime(2021, 1, 1)


def make_rows(columns: str, *values: tuple) -> list[dict]:
    """Build rows from tuples and space-separated ``columns``; omitted trailing values become null."""
    return [dict(zip(columns.split(), row, strict=False)) for row in values]


def make_clinician(version: int, key: int, licence: str, name: str = "Ada") -> dict:
    """Build one version of a clinician record; a higher ``version`` is more recent."""
    return {
        "version_id": version,
        "clinician_key": key,
        "clinician_licence": licence,
        "clinician_name": name,
        "updated_at": START + timedelta(days=version),
    }


def make_decision(decision_id: int, request: int) -> dict:
    """Build a decision record for a request's only activity."""
    return {
        "auth_activity_id": decision_id,
        "auth_key": request,
        "activity_reference": "1",
        "activity_code": "D1",
        "payment_amt": Decimal(0),
    }


def make_exchange_tables(channel: str, num_requests: int) -> dict[str, list[dict]]:
    """Build tables of denied requests 1, 2, ..., a day apart; request ``n`` has clinician ``Cn``."""
    request_ids = range(1, num_requests + 1)
    common_fields = {"provider_licence": "P1", "payer_licence": "Y1", "client_key": 4}
    return {
        "requests": [
            {
                "request_id": n,
                "channel": channel,
                "auth_ref": f"R{n}",
                "clinician_licence": f"C{n}",
                "created_on": START + timedelta(days=n),
                **common_fields,
            }
            for n in request_ids
        ],
        "request_activities": [
            {
                "activity_id": n,
                "request_id": n,
                "activity_reference": "1",
                "activity_code": "D1",
            }
            for n in request_ids
        ],
        "request_diagnoses": [
            {"request_id": n, "diagnosis_code": "A05", "diagnosis_type": "Principal"}
            for n in request_ids
        ],
        "authorizations": [
            {
                "auth_key": n,
                "channel": channel,
                "auth_ref": f"R{n}",
                "denial_code": "N1",
            }
            for n in request_ids
        ],
        "authorization_activities": [make_decision(n, n) for n in request_ids],
        "clinicians": [make_clinician(n, n, f"C{n}") for n in request_ids],
        "providers": [
            {"provider_key": 1, "provider_licence": "P1", "updated_at": START}
        ],
        "drugs": [{"drug_key": 1, "drug_code": "D1", "updated_at": START}],
        "lookups": [
            {"lookup_key": 1, "kind": "payer", "code": "Y1"},
            {"lookup_key": 2, "kind": "denial_reason", "code": "N1"},
            {
                "lookup_key": 3,
                "kind": "diagnosis_range",
                "code": "A00",
                "code_end": "A09",
            },
            {"lookup_key": 4, "kind": "client", "parent_key": 5},
            {"lookup_key": 5, "kind": "client_type"},
        ],
    }
