-- A byte is written as two hexadecimal digits.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS bytes FROM documents
), windows AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place
                                         ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS content
    FROM (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts)
), judged AS (
    SELECT doc_id, place, byte,
           length(content) = 200
           AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (own ROWS 99 PRECEDING) AS gone,
           bool_or(is_repeat) OVER (own ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS gone_before
    FROM judged WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (gone AND gone_before IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
