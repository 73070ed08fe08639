-- uses: judged_records
WITH records AS (
    SELECT coalesce(sender, '') AS sender, msg_value, strict_reason,
           count(*) OVER (PARTITION BY coalesce(sender, ''), strict_reason) AS reason_count
    FROM judged_records
)
SELECT sender, count(*) AS record_count,
       count(*) FILTER (strict_reason <> 'valid') AS invalid_count,
       invalid_count / record_count AS invalid_share,
       first(strict_reason ORDER BY reason_count DESC, strict_reason)
           FILTER (strict_reason <> 'valid') AS top_reason,
       count(msg_value) - count(DISTINCT msg_value) AS repeat_count
FROM records
GROUP BY sender
