SELECT
    file_name,
    line_no,
    if(regexp_full_match(trimmed[1], '[0-9]{1,18}'), TRY_CAST(trimmed[1] AS BIGINT), NULL) AS txn_id,
    CASE WHEN strftime(TRY_CAST(trimmed[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = trimmed[2]
            AND length(trimmed[2]) = 19 AND trimmed[2] >= '0001'
        THEN TRY_CAST(trimmed[2] AS TIMESTAMP)
    END AS txn_time,
    if(regexp_full_match(trimmed[3], '[0-9]{1,18}'), TRY_CAST(trimmed[3] AS BIGINT), NULL) AS client_id,
    dollars AS amount,
    nullif(fields[6], '') AS use_chip,
    nullif(fields[8], '') AS merchant_city,
    nullif(fields[9], '') AS merchant_state,
    nullif(fields[11], '') AS mcc
FROM csv_lines
WHERE width >= 11 AND cents IS NOT NULL
