SELECT transaction_type, count(*) AS transaction_count
FROM csv_lines JOIN chip_readings ON use_chip = fields[6]
GROUP BY ALL
