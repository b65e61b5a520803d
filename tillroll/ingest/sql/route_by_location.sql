SELECT
    txn_id,
    CASE
        WHEN mcc IS NULL THEN 'no_mcc'
        WHEN location IS NULL THEN 'no_location'
        WHEN is_domestic THEN 'domestic'
        ELSE 'international'
    END AS route,
    location,
    mcc
FROM txns
