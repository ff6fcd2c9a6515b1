-- Every message with its JSON object, the time it names, and the reason why it can't be loaded, if any.
WITH topics(topic, texts, numbers) AS (
    VALUES ('energy_data_1min', ['timestamp', 'river_name', 'ges_name'],
            ['water_level_m', 'flow_rate_m3_s', 'power_output_mw']),
           ('energy_data_5min', ['timestamp', 'trading_zone'], ['price_eur_mwh', 'volume_mwh']),
           ('sensor_data', ['timestamp', 'sensor_id', 'location'], ['temperature', 'humidity', 'pressure'])
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS body
    FROM topic_messages LEFT JOIN topics USING (topic)
), split AS (
    SELECT *, body ->> '$.timestamp' AS time_text,
           regexp_extract(time_text, '^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|([+-])(\d\d:\d\d))?$',
                          ['day', 'clock', 'sign', 'shift']) AS part
    FROM parsed
), timed AS (
    SELECT *, CASE
               WHEN regexp_full_match(time_text, '\d{10}') THEN make_timestamp(time_text::BIGINT * 1000000)
               ELSE try_strptime(part.day || part.clock, '%Y-%m-%d%H:%M:%S') - CASE part.sign
                   WHEN '+' THEN try_cast(part.shift AS INTERVAL) WHEN '-' THEN -try_cast(part.shift AS INTERVAL)
                   ELSE INTERVAL 0 HOUR END
           END AS timestamp
    FROM split
)
SELECT topic, partition_no, message_offset, received_at, payload, body, timestamp,
       CASE
           WHEN texts IS NULL THEN 'unknown_topic'
           WHEN body IS NULL THEN 'not_json_object'
           WHEN len([f FOR f IN texts IF json_type(body, '$.' || f) NOT IN ('VARCHAR', 'NULL')])
              + len([f FOR f IN numbers
                     IF json_type(body, '$.' || f) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')]) > 0
               THEN 'wrong_type'
           WHEN coalesce(time_text, '') = '' THEN 'missing_timestamp'
           WHEN timestamp IS NULL THEN 'bad_timestamp'
       END AS reason
FROM timed
