-- Landed documents that cannot be loaded, with the reason.
SELECT seq, landed_at, reason, doc FROM docs_classified WHERE reason IS NOT NULL
