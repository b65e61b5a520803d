WITH messages AS (
    SELECT
        transaction_type,
        unnest(list_distinct(list_transform(
            string_split_regex(regexp_replace(error_text, '[0-9]+', '#', 'g'), '[,;]'),
            lambda text: regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        ))) AS message
    FROM txns
)
SELECT transaction_type, message, count(*) AS transaction_count, count(*) / any_value(uses) AS share
FROM messages
JOIN (SELECT transaction_type, count(*) AS uses FROM txns GROUP BY ALL) USING (transaction_type)
WHERE message <> ''
GROUP BY transaction_type, message
