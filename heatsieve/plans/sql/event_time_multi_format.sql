-- uses: judged_records
WITH split AS (
    SELECT *, regexp_extract(event_time,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d)(?:(\.\d{1,6})\d{0,3})?'
        || '(?:Z|(?:\+|(-))((?:0\d|1[0-7]):[0-5]\d|18:00))?$',
        ['clock', 'fraction', 'sign', 'shift']) AS iso
    FROM judged_records
    WHERE time_status <> 'missing'
), tried AS (
    SELECT msg_partition, msg_offset, event_timestamp AS standard,
           CASE WHEN event_time NOT LIKE '0000%'
                THEN try_cast(iso.clock || coalesce(iso.fraction, '') AS TIMESTAMP)
                     - coalesce(try_cast(concat(iso.sign, iso.shift, ':00') AS INTERVAL),
                                INTERVAL 0 DAY)
           END AS iso_time,
           CASE WHEN regexp_full_match(event_time, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
                     AND event_time NOT LIKE '%/0000 %'
                THEN try_strptime(event_time, '%d/%m/%Y %H:%M:%S') END AS day_first,
           CASE WHEN regexp_full_match(event_time, '\d{10}')
                THEN epoch_ms(event_time::BIGINT * 1000) END AS epoch_seconds,
           CASE WHEN regexp_full_match(event_time, '\d{13}')
                THEN epoch_ms(event_time::BIGINT) END AS epoch_millis
    FROM split
)
SELECT msg_partition, msg_offset,
       CASE WHEN standard IS NOT NULL THEN 'standard' WHEN iso_time IS NOT NULL THEN 'iso'
            WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN epoch_seconds IS NOT NULL THEN 'epoch_seconds'
            WHEN epoch_millis IS NOT NULL THEN 'epoch_millis' ELSE 'unparsed' END AS time_format,
       coalesce(standard, iso_time, day_first, epoch_seconds, epoch_millis) AS event_timestamp
FROM tried
