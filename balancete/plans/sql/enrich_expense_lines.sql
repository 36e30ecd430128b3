-- Consolidated lines left-joined to the registry, with registration flags.
SELECT * FROM enriched
