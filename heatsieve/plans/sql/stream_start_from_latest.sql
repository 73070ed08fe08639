-- uses: judged_records
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS record_count, count(*) FILTER (basic_reason = 'valid') AS valid_count,
       count(*) FILTER (basic_reason <> 'valid') AS invalid_count
FROM judged_records
WHERE arrived_at::DATE > (SELECT min(arrived_at)::DATE FROM judged_records)
GROUP BY ALL
