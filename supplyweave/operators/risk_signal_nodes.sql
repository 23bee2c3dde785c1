-- Risk signal nodes: one per entity health row, keyed by type and entity id.
WITH h AS {{include:entity_health}}
SELECT 'entity_health_risk|' || lower(entity_type) || '|' || entity_id AS risk_signal_id,
       'entity_health_risk' AS risk_type, entity_type, entity_id, health_score, risk_band,
       main_risk_reason AS risk_reason, CAST(NULL AS VARCHAR) AS recommended_action,
       'entity_health' AS source_gold_view, CAST(now() AS TIMESTAMP) AS updated_at
FROM h WHERE entity_type IS NOT NULL AND entity_id IS NOT NULL
