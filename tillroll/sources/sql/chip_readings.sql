-- Every use_chip text with its transaction type.
WITH texts AS (
    SELECT use_chip FROM card_transactions UNION SELECT fields[6] FROM csv_fields
),
cleaned AS (
    SELECT
        use_chip,
        upper(replace(
            regexp_replace(coalesce(use_chip, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', ''
        )) AS text,
        CASE WHEN contains(text, 'TRANSACTION') THEN text ELSE text || ' TRANSACTION' END AS phrase
    FROM texts
)
SELECT
    use_chip,
    CASE
        WHEN text IN ('Y', 'YES', 'TRUE', '1') THEN 'Chip Transaction'
        WHEN text IN ('N', 'NO', 'FALSE', '0') THEN 'Swipe Transaction'
        WHEN text IN ('', 'NULL', 'N/A') THEN 'Unknown Transaction'
        ELSE array_to_string(list_transform(
            string_split(rtrim(regexp_replace(lower(phrase), '[\x09-\x0d ]+', ' ', 'g'), ' '), ' '),
            lambda word: upper(word[1]) || word[2:]
        ), ' ')
    END AS transaction_type
FROM cleaned
