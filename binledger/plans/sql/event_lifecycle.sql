SELECT e.event_id, e.event_name, e.is_active,
       CAST(COUNT(*) FILTER (WHERE l.status = 'active') AS BIGINT) AS active_bins,
       CAST(COUNT(*) FILTER (WHERE l.status = 'depleted') AS BIGINT) AS depleted_bins,
       CAST(COUNT(*) FILTER (WHERE l.status = 'deleted') AS BIGINT) AS deleted_bins,
       CAST(COUNT(*) FILTER (WHERE l.status NOT IN ('active', 'depleted', 'deleted')) AS BIGINT) AS other_bins,
       MIN(l.date_added) AS first_added, MAX(l.updated_at) AS last_updated
FROM store_events e LEFT JOIN inventory_lots l ON l.event_id = e.event_id
GROUP BY e.event_id, e.event_name, e.is_active
