-- Each file's text after the header, ending in a line end, and whether all its records have 21 well-quoted fields.
SELECT file_id, content, body,
    regexp_full_match(body, '((("([^"]|"")*"|[^",\r\n]*),){20}("([^"]|"")*"|[^",\r\n]*)\r?\n)*')
        AND NOT ends_with(rest, chr(13)) AS is_good
FROM (
    SELECT *, regexp_replace(content, '^[^\n]*\n?', '') AS rest,
        if(rest = '' OR ends_with(rest, chr(10)), rest, rest || chr(10)) AS body
    FROM extract_files
)
