WITH best_lines AS (
    ${claimtide.reports.source_priority_union}
), current_clinicians AS (
    ${claimtide.domain.current_clinicians}
), links AS (
    SELECT kind, code, unnest(related_codes) AS related FROM lookups
), paths AS (
    SELECT d.drug_key, d.drug_code, g.code AS generic_code, g.lookup_name AS generic_name,
           a.code AS atc_code, a.lookup_name AS atc_name
    FROM (SELECT drug_key, drug_code, unnest(scientific_codes) AS scientific FROM drugs) d
    JOIN links s ON s.kind = 'scientific' AND s.code = d.scientific
    JOIN lookups g ON g.kind = 'generic' AND g.code = s.related
    LEFT JOIN links ga ON ga.kind = 'generic' AND ga.code = g.code
    LEFT JOIN lookups a ON a.kind = 'atc' AND a.code = ga.related
), grouped AS (
    SELECT line_source, line_date, sender_licence,
           coalesce(provider_name, sender_licence) AS hospital_clinic,
           city.lookup_name AS city_name, area.lookup_name AS area_name, receiver_licence,
           client.lookup_name AS client_name, c.clinician_licence, clinician_name, gender,
           facility_licence, licence_status, active_from, active_to,
           p.provider_licence, provider_name, facility_category, phone,
           diagnosis_code, g.lookup_name AS diagnosis_name, l.drug_code, trade_name, dose_form,
           quantity, max(atc_code) AS atc_code, max(atc_name) AS atc_name,
           max(generic_name) AS generic_name,
           board.lookup_name AS authority, granular_unit, unit_price
    FROM best_lines l
    LEFT JOIN current_clinicians c ON c.clinician_licence = l.clinician_licence
    LEFT JOIN providers p ON p.provider_licence = l.provider_licence
    LEFT JOIN lookups city ON city.kind = 'city' AND city.lookup_key = city_key
    LEFT JOIN lookups area ON area.kind = 'area' AND area.lookup_key = area_key
    LEFT JOIN lookups board ON board.kind = 'authority' AND board.lookup_key = authority_key
    LEFT JOIN lookups client ON client.kind = 'client' AND client.lookup_key = client_key
    LEFT JOIN lookups g ON g.kind = 'diagnosis' AND g.code = diagnosis_code
    LEFT JOIN drugs d ON d.drug_code = l.drug_code
    LEFT JOIN paths ON paths.drug_key = d.drug_key
    WHERE line_date BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2021-03-31'
      AND l.drug_code IN (SELECT code FROM lookups WHERE kind = 'report_drug')
    GROUP BY ALL
)
SELECT * EXCLUDE (authority, granular_unit, unit_price),
       CASE authority
           WHEN 'DHA' THEN coalesce(quantity, 1)::DOUBLE / nullif(coalesce(granular_unit, 1), 0)
           WHEN 'HAAD' THEN coalesce(quantity, 1)::DOUBLE
           ELSE quantity::DOUBLE END AS units,
       unit_price * if(authority IN ('DHA', 'HAAD'), ceil(units), coalesce(quantity, 1))
           AS line_value
FROM grouped
