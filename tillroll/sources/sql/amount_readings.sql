-- Every amount text with its lenient value in whole cents and its exact strict value.
WITH texts AS (
    SELECT amount FROM card_transactions
    UNION SELECT amount FROM transaction_corrections
    UNION SELECT fields[5] FROM csv_fields
    UNION SELECT line.fields[list_position(header.fields, 'amount')]
    FROM csv_fields AS line
    JOIN csv_fields AS header ON header.file_name = line.file_name AND header.line_no = 1
),
cleaned AS (
    SELECT
        amount,
        regexp_replace(translate(amount, '$", ', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lenient,
        regexp_replace(replace(amount, '$', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS strict
    FROM texts
),
counted AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(lenient, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(lenient AS DECIMAL(30, 2)) * 100 AS BIGINT)
        END AS cents
    FROM cleaned
)
SELECT
    amount,
    cents,
    CAST(CAST(cents AS DECIMAL(19, 0)) * 0.01 AS DECIMAL(19, 2)) AS dollars,
    CASE WHEN cents IS NOT NULL AND strict = lenient
        THEN TRY_CAST(strict AS DECIMAL(38, 16))
    END AS strict_dollars
FROM counted
