-- Problem pieces of each facility's plant list.
WITH f AS (
  SELECT _id AS facility_id, string_split(meta.hierarchy.parents.loc_plants, ',') AS pieces FROM facilities),
pc AS (
  SELECT facility_id, unnest(pieces) AS piece, unnest(generate_series(0, len(pieces) - 1)) AS position
  FROM f WHERE pieces IS NOT NULL),
c AS (
  SELECT pc.*, row_number() OVER (PARTITION BY facility_id, lower(piece) ORDER BY position) AS occ,
         EXISTS (SELECT 1 FROM plants pl WHERE pl._id = lower(pc.piece)) AS known
  FROM pc),
r AS (
  SELECT facility_id, CAST(position AS INTEGER) AS position, piece,
         CASE WHEN NOT regexp_full_match(piece, '[0-9a-fA-F]{24}') THEN 'malformed'
              WHEN occ > 1 THEN 'repeated'
              WHEN NOT known THEN 'unknown' END AS reason
  FROM c)
SELECT * FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT facility_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), 'missing' FROM f WHERE pieces IS NULL
