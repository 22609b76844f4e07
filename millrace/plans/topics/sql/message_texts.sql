-- Keys and values as text. The pattern runs over their hexadecimal form and matches either a run of valid UTF-8,
-- which it captures, or one invalid sequence, which leaves the capture empty and becomes U+FFFD.
SELECT topic, msg_partition, msg_offset, msg_key,
       decode(unhex(array_to_string([
           coalesce(nullif(run, ''), 'EFBFBD')
           FOR run IN regexp_extract_all(
               hex(COLUMNS('^msg_(key|value)$')),
               '((?:[0-7].|(?:C[2-9A-F]|D.|E0[AB].|ED[89].|E[1-9ABCEF][89AB].|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].)'
               || '[89AB].)+)|E0[AB].|ED[89].|E[1-9ABCEF][89AB].|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].)?|..',
               1)
       ], ''))) AS "\1_text"
FROM text_messages
