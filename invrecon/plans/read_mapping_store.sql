-- Standing match per (feed, label): the lowest-seq entry, entry count and conflict flag.
SELECT feed, label,
       first(matched_value ORDER BY seq) AS matched_value,
       first(device_type_id ORDER BY seq) AS device_type_id,
       count(*) AS n_entries,
       count(DISTINCT device_type_id) > 1 AS conflicting
FROM model_mappings GROUP BY feed, label
