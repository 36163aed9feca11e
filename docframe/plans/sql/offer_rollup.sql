-- Two-level offer rollup up to 2024-06-06: device means, then reach, mean and maximum per offer.
WITH j AS (
  SELECT o._id AS oid, o.range_from, o.range_to, e._id.ifa AS ifa, e.weight, e.event_time,
         e.offer_group_id, e.agency_id, e.advertiser_id, e.demand_deal_id
  FROM offer_events e JOIN offers o
    ON e._id.offer_id = o._id.offer_id AND e._id.widget_type = o._id.widget_type
   AND e._id.target_country = o._id.target_country
   AND e.event_time >= o.range_from AND e.event_time < TIMESTAMPTZ '2024-06-06 00:00:00+00'),
d AS (
  SELECT oid, any_value(range_from) AS range_from, any_value(range_to) AS range_to, ifa,
         avg(weight) AS w, min(event_time) AS mn, max(event_time) AS mx,
         min(offer_group_id) AS g, min(agency_id) AS ag, min(advertiser_id) AS ad, min(demand_deal_id) AS dd
  FROM j GROUP BY oid, ifa)
SELECT oid.offer_id AS offer_id, oid.widget_type AS widget_type, oid.target_country AS target_country,
       TIMESTAMPTZ '2024-06-05 00:00:00+00' AS agg_date, any_value(range_from) AS range_from,
       any_value(range_to) AS range_to, min(mn) AS min_time, max(mx) AS max_time, sum(w) AS reach,
       avg(w) AS avg_event_weight, max(w) AS max_event_weight, min(g) AS offer_group_id,
       min(ag) AS agency_id, min(ad) AS advertiser_id, min(dd) AS demand_deal_id
FROM d GROUP BY oid
