-- Per offer and device: joined events, time range and mean weight.
SELECT e._id.offer_id AS offer_id, e._id.widget_type AS widget_type, e._id.target_country AS target_country,
       e._id.ifa AS ifa, count(*) AS events, min(e.event_time) AS min_time, max(e.event_time) AS max_time,
       avg(e.weight) AS weight
FROM offer_events e JOIN offers o
  ON e._id.offer_id = o._id.offer_id AND e._id.widget_type = o._id.widget_type
 AND e._id.target_country = o._id.target_country
 AND e.event_time >= o.range_from AND e.event_time < TIMESTAMPTZ '2024-06-06 00:00:00+00'
GROUP BY 1, 2, 3, 4
