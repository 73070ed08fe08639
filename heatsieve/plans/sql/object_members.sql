-- uses: opening_objects
-- The last top-level member of each name, and how often the name occurs.
SELECT raw_message, member.key AS name, member.value ->> '$' AS text,
       CASE member.type
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) OVER same_name AS occurrences
FROM opening_objects, json_each(try_cast(object AS JSON)) AS member
WINDOW same_name AS (PARTITION BY raw_message, member.key)
QUALIFY member.id = max(member.id) OVER same_name
