-- Events joined to their offer on three keys and range_from <= event_time < 2024-06-06.
SELECT e._id.offer_id AS offer_id, e._id.widget_type AS widget_type, e._id.target_country AS target_country,
       e._id.ifa AS ifa, e.event_time, e.weight, e.agency_id, o.range_from, o.range_to
FROM offer_events e JOIN offers o
  ON e._id.offer_id = o._id.offer_id AND e._id.widget_type = o._id.widget_type
 AND e._id.target_country = o._id.target_country
 AND e.event_time >= o.range_from AND e.event_time < TIMESTAMPTZ '2024-06-06 00:00:00+00'
