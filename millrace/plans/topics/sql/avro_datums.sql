-- Every flow and person message with its fields as a list of text. The recursion takes one field at a time off the
-- payload's hexadecimal form; a null or corrupt payload never reaches the last field and gets a null list.
WITH RECURSIVE messages AS (
    SELECT 'flow' AS source, * FROM flow_messages UNION ALL SELECT 'person', * FROM person_messages
), steps AS (
    SELECT source, msg_partition, msg_offset, hex(msg_value) AS rest, []::VARCHAR[] AS raw_fields,
           if(source = 'person', ['int', 'string'],
              ['string', 'string', 'string', 'string', 'long', 'long', 'long', 'string', 'string', 'string', 'string',
               'long', 'long', 'long', 'long', 'long', 'string']) AS kinds
    FROM messages
    UNION ALL
    SELECT source, msg_partition, msg_offset, body[size + 1:],
           list_append(raw_fields, CASE WHEN is_null THEN NULL WHEN kinds[1] = 'string' THEN body[1:size]
                                        ELSE hex(number::VARCHAR) END),
           kinds[2:]
    FROM (
        SELECT *,
               if(source = 'person', nullif(regexp_extract(rest, '^(0[02]|8[02](80){0,3}00)'), ''), '') AS branch,
               branch[2] = '2' AS is_null,
               if(is_null, '', nullif(regexp_extract(rest[len(branch) + 1:], '^([89A-F].){0,9}[0-7].'), '')) AS digits,
               list_sum([(('0x' || digit)::INTEGER & 127)::HUGEINT << (7 * (place - 1))
                         FOR digit, place IN regexp_extract_all(digits, '..')])
                   % (1::HUGEINT << if(kinds[1] = 'int', 32, 64)) AS zigzag,
               if(zigzag % 2 = 0, zigzag // 2, -(zigzag // 2) - 1) AS number,
               rest[len(branch || digits) + 1:] AS body,
               if(kinds[1] = 'string' AND NOT is_null, TRY_CAST(2 * number AS INTEGER), 0) AS size
        FROM steps
        WHERE len(kinds) > 0
    )
    WHERE size BETWEEN 0 AND len(body) AND len(digits) <= if(kinds[1] = 'int', 10, 20)
)
SELECT messages.*, (len(rest) // 2)::INTEGER AS extra_bytes,
       [
           decode(unhex(array_to_string([
               coalesce(nullif(run, ''), 'EFBFBD')
               FOR run IN regexp_extract_all(
                   raw,
                   '((?:[0-7].|(?:C[2-9A-F]|D.|E0[AB].|ED[89].|E[1-9ABCEF][89AB].'
                   || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].)[89AB].)+)'
                   || '|E0[AB].|ED[89].|E[1-9ABCEF][89AB].|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].)?|..',
                   1)
           ], '')))
           FOR raw IN raw_fields
       ] AS fields
FROM messages LEFT JOIN (FROM steps WHERE len(kinds) = 0) USING (source, msg_partition, msg_offset)
