-- uses: log_entries
WITH shown AS (
    SELECT * FROM (
        SELECT 'all' AS severity, * FROM log_entries
        UNION ALL
        SELECT 'ERROR', * FROM log_entries WHERE contains(line_text, '- ERROR -')
        UNION ALL
        SELECT '!INFO', * FROM log_entries WHERE NOT contains(line_text, '- INFO -'))
    QUALIFY row_number() OVER (
        PARTITION BY severity, log_day, log_stage ORDER BY logged_at DESC NULLS LAST, line_id DESC) <= 10
)
SELECT severity, log_day, log_stage,
       (row_number() OVER (PARTITION BY severity, log_day, log_stage ORDER BY logged_at NULLS FIRST, line_id))::INT
           AS tail_no,
       line_id, line_text[12:] AS shown_text
FROM shown
