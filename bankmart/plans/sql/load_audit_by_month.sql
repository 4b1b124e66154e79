SELECT strftime(CAST(strptime(date, '%Y-%m-%d') AS DATE), '%Y-%m') AS month,
       count(*) AS raw_rows,
       count(*) FILTER (WHERE status IS NOT DISTINCT FROM 'Failed') AS failed_rows,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'Failed') AS kept_rows,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'Failed'
           AND lower(regexp_replace(status, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'failed')
           AS failed_lookalike_rows
FROM bank_transactions GROUP BY 1
