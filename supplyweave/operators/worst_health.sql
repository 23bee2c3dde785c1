-- The twenty entities with the lowest health scores.
WITH s AS {{include:risk_signal_nodes}}
SELECT entity_type, entity_id, health_score, risk_band, risk_reason
FROM s ORDER BY health_score ASC NULLS FIRST, entity_type, entity_id LIMIT 20
