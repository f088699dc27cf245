WITH RECURSIVE uses AS (
    SELECT DISTINCT channel_id, channel_name FROM chart_facts WHERE channel_id IS NOT NULL
), reachable AS (
    SELECT channel_id, channel_id AS other FROM uses
    UNION
    SELECT r.channel_id, b.channel_id
    FROM reachable r JOIN uses a ON a.channel_id = r.other JOIN uses b ON b.channel_name = a.channel_name
), members AS (
    SELECT channel_id, min(other) AS group_id FROM reachable GROUP BY channel_id
), sizes AS (
    SELECT group_id, count(DISTINCT channel_id) AS group_channels, count(DISTINCT channel_name) AS group_names
    FROM members JOIN uses USING (channel_id) GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
