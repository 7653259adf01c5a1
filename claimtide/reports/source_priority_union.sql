SELECT * FROM report_lines WHERE line_source = 'eRx'
UNION
SELECT * FROM report_lines l
WHERE line_source IN ('Prior', 'Claim') AND NOT EXISTS (
    SELECT 1 FROM report_lines better
    WHERE better.auth_ref = l.auth_ref
      AND better.line_source IN ('eRx', 'Prior') AND better.line_source <> l.line_source)
