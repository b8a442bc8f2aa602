SELECT CAST(COUNT(*) FILTER (WHERE e.is_active) AS BIGINT) AS active_events,
       CAST(COUNT(*) FILTER (WHERE l.status = 'active') AS BIGINT) AS total_event_bins,
       CAST((SELECT COUNT(*) FROM store_events WHERE is_active) AS BIGINT) AS distinct_active_events
FROM store_events e LEFT JOIN inventory_lots l ON l.event_id = e.event_id
