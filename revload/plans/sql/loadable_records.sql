-- uses: csv_lines, landing_file_audit
SELECT feed, source_file, f
FROM csv_lines
JOIN landing_file_audit USING (feed, source_file)
WHERE loadable AND is_record
