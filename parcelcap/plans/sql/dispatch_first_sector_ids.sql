-- First sector id of each dispatch's JSON sector list.
SELECT id, TRY_CAST(CASE WHEN json_valid(sector_list) THEN json_extract_string(sector_list, '$[0]') END AS BIGINT) AS first_sector_id
FROM dispatch
