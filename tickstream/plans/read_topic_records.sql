-- Every topic position once, with its record time, key and value unchanged.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", "key", "value"
FROM topic_records
