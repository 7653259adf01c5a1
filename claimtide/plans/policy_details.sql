SELECT policy_key, payer_key, start_date, end_date, currency_key, premium, annual_limit,
       policy_code, policy_name, c.lookup_name AS currency_name, c.code AS currency_code,
       to_key AS benefit_key, b.code AS benefit_code, b.lookup_name AS benefit_name, is_covered
FROM policies
JOIN mappings m ON m.kind = 'policy_benefit' AND from_key = policy_key
JOIN lookups c ON c.kind = 'currency' AND c.lookup_key = currency_key
JOIN lookups b ON b.kind = 'benefit' AND b.lookup_key = to_key
