-- Where nothing has been stored, every row is missing.
SELECT DISTINCT load_name, row_key, 'missing' AS finding
FROM (SELECT 'clinicians' AS load_name, clinician_key AS row_key FROM clinicians
      UNION ALL SELECT 'providers', provider_key FROM providers
      UNION ALL SELECT 'drugs', drug_key FROM drugs
      UNION ALL SELECT kind, lookup_key FROM lookups
      WHERE kind IN ('diagnosis', 'diagnosis_range', 'denial_reason', 'payer'))
