-- Keys and messages as text. Where the bytes are not UTF-8, they are cut into characters,
-- truncated sequences and stray bytes, and each piece that cannot be decoded becomes U+FFFD.
WITH decoded AS (
    SELECT *, list_transform([msg_key, msg_value], lambda bytes: coalesce(
        try(decode(bytes)),
        array_to_string(list_transform(
            regexp_extract_all(hex(bytes),
                '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F48.|F[123][89AB].)(?:[89AB].){0,2}'
                || '|..'),
            lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''))) AS texts
    FROM raw_events
)
SELECT msg_partition, msg_offset, msg_value, texts[1] AS sender, texts[2] AS raw_message,
       make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM decoded
