-- The 15 highest zones of each displayed metric, nulls last, ties by zone id.
SELECT metric, rank::INT AS rank, zone_id, label, value FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, zone_id) AS rank
  FROM ({{zone_metric_layers}}))
WHERE rank <= 15
