-- Map-layer rows with each zone's rank when in its metric's top 15.
SELECT l.metric, l.zone_id, l.label, l.value, t.rank AS top_rank
FROM ({{zone_metric_layers}}) l LEFT JOIN ({{top_metric_zones}}) t ON l.metric = t.metric AND l.zone_id = t.zone_id
