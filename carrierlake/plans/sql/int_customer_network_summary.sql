SELECT customer_id,
       CASE WHEN count(signal_strength) = 0 THEN NULL ELSE CAST(CAST(sign(sum(signal_strength)) * ((2 * abs(CAST(sum(signal_strength) * 100 AS HUGEINT)) + count(signal_strength)) // (2 * count(signal_strength))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(8,2)) END AS avg_signal_strength,
       CASE WHEN count(data_speed_mbps) = 0 THEN NULL ELSE CAST(CAST(sign(sum(data_speed_mbps)) * ((2 * abs(CAST(sum(data_speed_mbps) * 100 AS HUGEINT)) + count(data_speed_mbps)) // (2 * count(data_speed_mbps))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_data_speed_mbps,
       coalesce(sum(outage_minutes), 0) AS total_outage_minutes,
       coalesce(sum(dropped_calls), 0) AS total_dropped_calls,
       count(*) FILTER (WHERE is_poor_quality) AS poor_quality_readings,
       CAST(CAST((2 * 10000 * count(*) FILTER (WHERE is_poor_quality) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) AS poor_quality_pct
FROM stg_network_quality
GROUP BY customer_id
