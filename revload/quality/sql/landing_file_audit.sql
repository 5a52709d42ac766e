-- uses: csv_lines
SELECT feed, source_file, header_ok,
    count(*) FILTER (is_record) AS records,
    count(fault) FILTER (is_record) AS bad_records,
    min(line_no) FILTER (is_record AND fault IS NOT NULL) AS first_bad_line,
    header_ok AND bad_records = 0 AS loadable
FROM csv_lines
GROUP BY feed, source_file, header_ok
