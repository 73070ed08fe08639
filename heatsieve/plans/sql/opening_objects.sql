-- uses: decoded_records, stripped_lines
-- For each distinct message that opens with a complete object: that object as standard JSON.
WITH messages AS (
    SELECT raw_message FROM decoded_records UNION SELECT raw_message FROM stripped_lines
), tokenized AS (
    SELECT raw_message, regexp_extract_all(raw_message,
        '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[-+.\w]+|[^ \t\r\n]') AS tokens
    FROM messages
), nested AS (
    SELECT *, list_transform(tokens,
        lambda token: (token IN ('{', '['))::INT - (token IN ('}', ']'))::INT) AS steps
    FROM tokenized
    WHERE tokens[1] = '{'
), closed AS (
    SELECT *, tokens[:list_position(
        list_transform(steps, lambda step, i: list_sum(steps[:i])), 0)] AS own
    FROM nested
), rebuilt AS (
    SELECT *, array_to_string(list_transform(own, lambda token: CASE
        WHEN token[1] IN ('"', '''') THEN '"' || array_to_string(list_transform(
            regexp_extract_all(token[2:-2], '(?s)\\.|"|[^"\\]+'),
            lambda piece: CASE piece WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE piece END),
            '') || '"'
        WHEN token IN ('+INF', '+Infinity') THEN 'Infinity'
        WHEN token = '-INF' THEN '-Infinity'
        ELSE token END), ' ') AS object,
        list_has_any(own, ['NaN', 'Infinity', '+Infinity', '-Infinity', '+INF', '-INF'])
            AS has_non_finite
    FROM closed
    WHERE list_bool_and(list_transform(own, lambda token, i:
        regexp_full_match(token, '(?s)[]{}:,[]|".*"|''.*''|true|false|null|-?\d.*'
                                 || '|NaN|[-+]?Infinity|[-+]INF')
        AND NOT (token = ',' AND own[i + 1] IN ('}', ']'))))
)
SELECT raw_message, object, has_non_finite,
       json_valid(raw_message) AND own = tokens AND NOT has_non_finite AS is_strict
FROM rebuilt
WHERE json_valid(object)
