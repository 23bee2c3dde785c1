-- Health signals counted by entity type and risk band.
WITH s AS {{include:risk_signal_nodes}}
SELECT entity_type, risk_band, count(*) AS signal_count FROM s GROUP BY entity_type, risk_band
