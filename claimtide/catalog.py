"""Every job that needs only a session and a source, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from claimtide.documents import export, history, masters, publish, requests
from claimtide.documents.members import member_episode_docs
from claimtide.documents.prescriptions import erx_request_docs
from claimtide.documents.prior_requests import prior_request_docs
from claimtide.documents.providers import provider_activity_docs
from claimtide.estimates import summaries
from claimtide.estimates.members import approx_members_per_drug
from claimtide.models import (
    anomalies,
    demand,
    denial_risk,
    diagnosis_category,
    expected_payment,
    segments,
)
from claimtide.networks import patient_flow, providers
from claimtide.plans import cycle, master_data
from claimtide.quality import dropped_requests, keys, marks, timing, validation
from claimtide.reports import (
    answers,
    claims,
    consumption,
    drug_usage,
    exposure,
    prescribing,
    regimens,
    sheets,
    spending,
)

_DOCUMENT_JOBS = (
    cycle.scheduled_cycle,
    master_data.master_data_load,
    masters.payer_profiles,
    masters.provider_profiles,
    masters.clinician_profiles,
    history.clinician_history,
    prior_request_docs,
    erx_request_docs,
    member_episode_docs,
    provider_activity_docs,
    publish.search_index_publish,
    export.document_export_readback,
    requests.request_diagnosis_sets,
    requests.diagnosis_range_match,
    requests.latest_answer_per_request,
    requests.prior_activity_status,
    requests.erx_enriched_lines,
)
_REPORT_JOBS = (
    consumption.consumption_report,
    consumption.source_priority_union,
    sheets.consumption_report_sheets,
    spending.line_units_and_value,
    spending.monthly_drug_consumption,
    spending.consumption_by_region,
    drug_usage.generic_usage,
    drug_usage.brand_share_in_class,
    drug_usage.top_prescribers,
    drug_usage.diagnosis_category_drug_mix,
    regimens.co_prescribed_drugs,
    regimens.frequent_drug_sets,
    prescribing.early_refills,
    prescribing.requested_amount_outliers,
    prescribing.speciality_mismatch,
    claims.unauthorized_claims,
    claims.source_reconciliation,
    answers.payer_approval_rates,
    answers.denial_reason_ranking,
    answers.answer_turnaround,
    answers.revised_answer_outcomes,
    exposure.pending_request_aging,
    exposure.open_authorizations_daily,
    exposure.policy_limit_usage,
    providers.provider_networks,
    providers.provider_group_owners,
    providers.related_area_catchments,
    patient_flow.patient_flow_rank,
)
_QUALITY_JOBS = (
    validation.request_validation,
    dropped_requests.erx_dropped_requests,
    keys.broken_references,
    keys.ambiguous_business_keys,
    keys.diagnosis_range_coverage,
    keys.provider_match_ignoring_case,
    timing.late_request_audit,
    timing.duplicate_submissions,
    timing.inactive_clinician_requests,
    marks.tracking_time_fitness,
    marks.request_overlap_sizing,
    marks.missed_prior_answers,
    marks.profile_drift,
)
_ESTIMATE_JOBS = (
    approx_members_per_drug,
    summaries.approx_payment_quantiles,
    summaries.approx_heavy_drug_diagnoses,
    summaries.payer_audit_sample,
    denial_risk.denial_risk_model,
    expected_payment.expected_payment_model,
    diagnosis_category.diagnosis_category_model,
    demand.drug_demand_forecast,
    segments.prescriber_segments,
    anomalies.provider_anomaly_scores,
)

CATALOG: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in _DOCUMENT_JOBS + _REPORT_JOBS + _QUALITY_JOBS + _ESTIMATE_JOBS
}
