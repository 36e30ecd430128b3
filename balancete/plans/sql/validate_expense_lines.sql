-- Enriched lines with amount, tax-id and name flags; same row count.
SELECT * FROM validated
