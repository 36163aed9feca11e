-- One row per facility with the plant named earliest in its list.
WITH f AS (
  SELECT _id AS facility_id, facility_name AS facility, meta.mapping.atlas AS facility_atlas,
         string_split(meta.hierarchy.parents.loc_plants, ',') AS pieces
  FROM facilities),
pc AS (
  SELECT facility_id, unnest(pieces) AS piece, unnest(generate_series(1, len(pieces))) AS pos
  FROM f WHERE pieces IS NOT NULL),
m AS (
  SELECT pc.facility_id, arg_min(struct_pack(plant_id := p._id, plant := p.plant_name,
                                             plant_atlas := p.meta.mapping.atlas, plant_sap := p.meta.mapping.sap), pc.pos) AS best
  FROM pc JOIN plants p ON regexp_full_match(pc.piece, '[0-9a-fA-F]{24}') AND lower(pc.piece) = p._id
  GROUP BY 1)
SELECT f.facility_id, f.facility, f.facility_atlas, m.best.plant_id AS plant_id, m.best.plant AS plant,
       m.best.plant_atlas AS plant_atlas, m.best.plant_sap AS plant_sap
FROM f LEFT JOIN m ON m.facility_id = f.facility_id
