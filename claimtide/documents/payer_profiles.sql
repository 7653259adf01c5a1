SELECT p.lookup_key AS payer_key, p.lookup_name AS payer_name, p.parent_key AS payer_type_key,
       p.email, p.address, p.website, p.created_at, p.updated_at, t.lookup_name AS payer_type,
       list({'benefit_key': b.lookup_key, 'benefit_code': b.code} ORDER BY b.lookup_key) AS benefits
FROM lookups p
JOIN lookups t ON t.kind = 'payer_type' AND t.lookup_key = p.parent_key
JOIN lookups b ON b.kind = 'benefit' AND b.parent_key = p.lookup_key
WHERE p.kind = 'payer'
GROUP BY ALL
