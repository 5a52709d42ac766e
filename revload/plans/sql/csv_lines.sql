-- Every line of the three CSV feeds with its fields and the first thing wrong with them.
WITH feeds (feed, header) AS (
    VALUES
        ('companies_csv', 'company_id,company_name,created_at,industry'),
        ('subscriptions_csv',
         'subscription_id,company_id,plan_name,monthly_amount,status,start_date,end_date'),
        ('tickets_csv',
         'ticket_id,company_id,created_at,resolution_time_hours,status,telemetry_metadata')
),
lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS content
    FROM (
        SELECT 'companies_csv' AS feed, * FROM companies_csv
        UNION ALL SELECT 'subscriptions_csv', * FROM subscriptions_csv
        UNION ALL SELECT 'tickets_csv', * FROM tickets_csv
    )
    JOIN feeds USING (feed)
),
split AS (
    SELECT *, [
        nullif(CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
        FOR part IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM lines
),
judged AS (
    SELECT *,
        [x IS NULL OR coalesce(try_cast(x AS TIMESTAMP)::VARCHAR = x AND length(x) = 19, false)
         FOR x IN f] AS is_time,
        [x IS NULL OR coalesce(try_cast(x AS DATE)::VARCHAR = x AND length(x) = 10, false)
         FOR x IN f] AS is_date,
        [x IS NULL OR regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,4})?')
            AND try_cast(x AS DECIMAL(10, 2)) IS NOT NULL
         FOR x IN f] AS is_number
    FROM split
)
SELECT feed, source_file, line_no, line_text, content, f,
    line_no <> 1 AND content <> '' AS is_record,
    bool_or(line_no = 1 AND content = header) OVER (PARTITION BY feed, source_file) AS header_ok,
    CASE
        WHEN len(f) <> len(string_split(header, ',')) THEN 'field_count'
        WHEN feed <> 'subscriptions_csv' AND NOT is_time[3] THEN 'bad_timestamp'
        WHEN feed = 'tickets_csv' AND NOT is_number[4] THEN 'bad_hours'
        WHEN feed = 'subscriptions_csv' AND NOT is_number[4] THEN 'bad_amount'
        WHEN feed = 'subscriptions_csv' AND NOT (is_date[6] AND is_date[7]) THEN 'bad_date'
    END AS fault
FROM judged
