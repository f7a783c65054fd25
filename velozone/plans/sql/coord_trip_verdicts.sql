-- Each coordinate-era trip with the first validation rule it fails.
WITH t AS (SELECT DISTINCT source_file, line_no, pickup_longitude AS plon, pickup_latitude AS plat,
                  dropoff_longitude AS dlon, dropoff_latitude AS dlat FROM taxi_point_rows)
SELECT source_file, line_no,
  CASE WHEN regexp_extract(source_file, 'tripdata_(\d{4}-\d{2})\.csv', 1) = '' THEN 'no_month'
       WHEN (plon IS NULL OR plat IS NULL) AND (dlon IS NULL OR dlat IS NULL) THEN 'no_end'
       WHEN NOT coalesce(plon BETWEEN -74.2555913631521 AND -73.7000090639354 AND plat BETWEEN 40.4961153951704 AND 40.9155327770026, false)
        AND NOT coalesce(dlon BETWEEN -74.2555913631521 AND -73.7000090639354 AND dlat BETWEEN 40.4961153951704 AND 40.9155327770026, false)
       THEN 'outside' END AS reason
FROM t
