WITH
-- include: snapshot_entries
, landed AS (
    SELECT extract_date, country_code, flatten(list([video.video_id FOR video IN videos])) AS ids
    FROM snapshots WHERE extract_date IS NOT NULL GROUP BY ALL
), loaded AS (
    SELECT extract_date, country_code, list(video_id) AS ids FROM chart_facts GROUP BY ALL
), compared AS (
    SELECT extract_date, country_code, len(landed.ids) AS snapshot_rows,
           coalesce(len(loaded.ids), 0) AS fact_rows,
           list_distinct(coalesce(landed.ids, [])) AS landed_ids,
           list_distinct(coalesce(loaded.ids, [])) AS loaded_ids
    FROM landed FULL JOIN loaded USING (extract_date, country_code)
)
SELECT extract_date, country_code, snapshot_rows, fact_rows,
       len([id FOR id IN landed_ids IF NOT list_contains(loaded_ids, id)]) AS only_in_snapshot,
       len([id FOR id IN loaded_ids IF NOT list_contains(landed_ids, id)]) AS only_in_facts,
       CASE WHEN snapshot_rows IS NULL THEN 'no_snapshot'
            WHEN snapshot_rows = 0 AND fact_rows = 0 THEN 'empty'
            WHEN fact_rows = 0 THEN 'not_loaded'
            WHEN only_in_snapshot > 0 OR only_in_facts > 0 THEN 'videos_differ'
            WHEN snapshot_rows <> fact_rows THEN 'counts_differ'
            ELSE 'match' END AS status
FROM compared
