-- uses: all_records
SELECT $position,
       CASE WHEN topic LIKE 'odds.updates.internal._%' AND topic <> 'odds.updates.internal.dlq'
            THEN 'odds.updates.public.' || substr(topic, len('odds.updates.internal.') + 1) ELSE topic END AS out_topic
FROM all_records
