-- Sorted distinct agencies per offer from its events at any time.
SELECT o._id.offer_id AS offer_id, o._id.widget_type AS widget_type, o._id.target_country AS target_country,
       coalesce((SELECT list(DISTINCT e.agency_id ORDER BY e.agency_id) FROM offer_events e
                 WHERE e._id.offer_id = o._id.offer_id AND e._id.widget_type = o._id.widget_type
                   AND e._id.target_country = o._id.target_country AND e.agency_id IS NOT NULL), []) AS agencies,
       CAST((SELECT count(DISTINCT e.agency_id) FROM offer_events e
             WHERE e._id.offer_id = o._id.offer_id AND e._id.widget_type = o._id.widget_type
               AND e._id.target_country = o._id.target_country) AS INTEGER) AS agency_count
FROM offers o
