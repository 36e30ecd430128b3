-- Lines that landed more than 90 days after their quarter closed.
SELECT source_file, line_no, Ano, Trimestre, loaded_at,
    CAST(floor((epoch_us(loaded_at) - end_us) / 86400000000) AS INTEGER) AS days_late
FROM (
    SELECT *, epoch_us(make_timestamptz(
        CASE WHEN left(Trimestre, 1) = '4' THEN Ano + 1 ELSE Ano END,
        CASE left(Trimestre, 1) WHEN '1' THEN 4 WHEN '2' THEN 7 WHEN '3' THEN 10 WHEN '4' THEN 1 END,
        1, 0, 0, 0, 'UTC')) - 1 AS end_us
    FROM ledger_files WHERE Ano IS NOT NULL AND Trimestre IS NOT NULL
) WHERE end_us IS NOT NULL AND epoch_us(loaded_at) - end_us > 90 * 86400000000
