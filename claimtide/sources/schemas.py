"""Declared schemas of the exchange's source tables."""

SCHEMAS = {
    "requests": """
        request_id bigint, channel string, auth_ref string, provider_licence string,
        receiver_licence string, payer_licence string, clinician_licence string,
        client_key bigint, member_id bigint, policy_key bigint, request_type string,
        disposition_flag string, transaction_date timestamp_ntz, created_on timestamp_ntz,
        remarks string
    """,
    "request_activities": """
        activity_id bigint, request_id bigint, activity_reference string, activity_code string,
        activity_type string, requested_qty decimal(12,2), requested_amt decimal(12,2)
    """,
    "request_diagnoses": """
        request_id bigint, diagnosis_code string, diagnosis_type string
    """,
    "authorizations": """
        auth_key bigint, channel string, auth_ref string, auth_sender string,
        auth_receiver string, auth_result string, denial_code string, answered_on timestamp_ntz,
        valid_from timestamp_ntz, valid_to timestamp_ntz
    """,
    "authorization_activities": """
        auth_activity_id bigint, auth_key bigint, activity_reference string,
        activity_code string, quantity decimal(12,2), net_amt decimal(12,2),
        list_amt decimal(12,2), patient_share decimal(12,2), payment_amt decimal(12,2),
        line_denial_code string
    """,
    "report_lines": """
        auth_ref string, line_source string, line_date timestamp_ntz, sender_licence string,
        receiver_licence string, provider_licence string, client_key bigint,
        clinician_licence string, diagnosis_code string, drug_code string, quantity decimal(12,2)
    """,
    "clinicians": """
        version_id bigint, clinician_key bigint, clinician_licence string, clinician_name string,
        gender string, speciality_key bigint, category_key bigint, department_key bigint,
        facility_licence string, licence_status string, active_from date, active_to date,
        created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "providers": """
        provider_key bigint, provider_licence string, provider_name string,
        facility_category string, authority_key bigint, parent_group_key bigint, city_key bigint,
        area_key bigint, phone string, email string, address string, website string,
        created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "policies": """
        policy_key bigint, payer_key bigint, policy_code string, policy_name string,
        start_date date, end_date date, currency_key bigint, premium decimal(12,2),
        annual_limit decimal(12,2)
    """,
    "mappings": """
        from_key bigint, kind string, to_key bigint, is_covered boolean
    """,
    "drugs": """
        drug_key bigint, drug_code string, trade_name string, dose_form string,
        granular_unit int, unit_price decimal(12,2), scientific_codes array<string>,
        updated_at timestamp_ntz
    """,
    "lookups": """
        lookup_key bigint, kind string, code string, code_end string, lookup_name string,
        parent_key bigint, related_codes array<string>, email string, address string,
        website string, created_at timestamp_ntz, updated_at timestamp_ntz
    """,
}
