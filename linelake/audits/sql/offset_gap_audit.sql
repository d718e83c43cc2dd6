SELECT source_topic, source_partition,
       lag(source_offset) OVER (PARTITION BY source_topic, source_partition ORDER BY source_offset) + 1 AS gap_start,
       source_offset - 1 AS gap_end, gap_end - gap_start + 1 AS missing
FROM bronze_odds
WHERE source_topic IS NOT NULL AND source_partition IS NOT NULL AND source_offset IS NOT NULL
QUALIFY missing > 0
