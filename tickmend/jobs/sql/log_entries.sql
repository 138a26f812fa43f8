SELECT *,
       try_strptime(regexp_extract(line_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), '%Y-%m-%d %H:%M:%S') AS logged_at,
       if(logged_at IS NULL, NULL, nullif(regexp_extract(line_text[20:], '^ - ([A-Z]+) - ', 1), '')) AS level
FROM log_lines
