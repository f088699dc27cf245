WITH
-- include: snapshot_entries
SELECT video.duration, label, seconds, count(*) AS occurrences FROM entries GROUP BY ALL
