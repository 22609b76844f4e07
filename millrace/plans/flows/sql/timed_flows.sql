-- Every flow record with its protocol in lower case and its valid times as timestamps.
SELECT * RENAME (valid_start AS started, valid_end AS ended, valid_arrival AS arrived)
FROM (
    SELECT *,
           translate(ip_proto, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS protocol,
           TRY_CAST(regexp_extract(COLUMNS('^timestamp_(.*)'),
                                   '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?$') AS TIMESTAMP)
               AS "valid_\1"
    FROM flow_records
)
