SELECT try_cast(region_id[2:] AS BIGINT) AS region_key,
       nullif(region_id, '') AS region_id,
       nullif(region_name, '') AS region_name,
       nullif(country, '') AS country,
       nullif(state, '') AS state,
       nullif(territory, '') AS territory
FROM erp_regions
