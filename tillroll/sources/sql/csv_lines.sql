-- The export lines that are no header, with their amounts read and their keys normalised.
SELECT
    csv_fields.*,
    len(fields) AS width,
    cents,
    dollars,
    strict_dollars,
    list_transform(
        fields, lambda field: regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    ) AS trimmed,
    upper(trimmed[8]) AS city,
    upper(trimmed[9]) AS place,
    trimmed[11] AS code
FROM csv_fields
LEFT JOIN amount_readings ON amount = fields[5]
WHERE NOT is_header
