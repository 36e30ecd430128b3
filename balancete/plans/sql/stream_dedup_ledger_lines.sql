-- standalone
-- One row per distinct whole ledger row.
SELECT DISTINCT * FROM ledger_lines
