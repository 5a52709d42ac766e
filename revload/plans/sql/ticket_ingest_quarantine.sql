-- uses: csv_lines
SELECT source_file, line_no, CASE WHEN header_ok THEN fault ELSE 'bad_header' END AS reason,
    line_text
FROM csv_lines
WHERE feed = 'tickets_csv' AND content <> ''
    AND (NOT header_ok OR (is_record AND fault IS NOT NULL))
