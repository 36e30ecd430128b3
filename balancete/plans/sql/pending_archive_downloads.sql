-- standalone
-- Manifest entries whose destination has no landed archive row, listed once.
SELECT url, ano, trimestre, destino, MIN(listed_at) AS first_listed_at
FROM archive_manifest m WHERE NOT EXISTS (SELECT 1 FROM ledger_archives a WHERE a.path = m.destino)
GROUP BY url, ano, trimestre, destino
