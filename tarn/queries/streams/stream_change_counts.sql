SELECT date_trunc('hour', committed_at) AS hour_start, source_table, change_type, count(*) AS change_count,
       count(*) FILTER (change_type <> 'delete' AND modifieddate IS NULL) AS undated_count,
       count(*) FILTER (change_type <> 'delete' AND modifieddate < committed_at - INTERVAL 24 HOURS) AS backdated_count
FROM (SELECT DISTINCT * FROM source_changes)
GROUP BY ALL
