-- The messages of the three Avro-publishing jobs. A field is an optional union branch, an optional variable-length
-- number (a value or a length) and optional raw bytes.
-- uses: invoice_flatten_to_json
WITH records AS (
    SELECT 'netflow' AS topic, NULL AS key_text, false AS in_unions,
           [strlen(event_type), strlen(peer_ip_src), strlen(ip_src), strlen(ip_dst), port_src, port_dst, tcp_flags,
            strlen(ip_proto), strlen(timestamp_start), strlen(timestamp_end), strlen(timestamp_arrival),
            export_proto_seqno, export_proto_version, packets, flows, bytes, strlen(writer_id)] AS numbers,
           [hex(event_type), hex(peer_ip_src), hex(ip_src), hex(ip_dst), NULL, NULL, NULL,
            hex(ip_proto), hex(timestamp_start), hex(timestamp_end), hex(timestamp_arrival),
            NULL, NULL, NULL, NULL, NULL, hex(writer_id)] AS raws
    FROM flow_records
    WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'avro_topic', NULL, true, [person_id, strlen(firstname)], [NULL, hex(firstname)]
    FROM person_records
    WHERE person_id IS NULL OR person_id BETWEEN -2147483648 AND 2147483647
    UNION ALL
    SELECT 'invoice_lines', InvoiceNumber, true,
           [strlen(InvoiceNumber), CreatedTime, strlen(StoreID), strlen(ItemCode), ItemQty, NULL],
           [hex(InvoiceNumber), NULL, hex(StoreID), hex(ItemCode), NULL,
            array_to_string(list_reverse(regexp_extract_all(hex(TotalValue::BIT::BLOB), '..')), '')]
    FROM invoice_flatten_to_json
), zigzagged AS (
    SELECT *, [if(n < 0, -2 * n::HUGEINT - 1, 2 * n::HUGEINT) FOR n IN numbers] AS zigzags FROM records
)
SELECT topic, key_text,
       array_to_string([
           concat(CASE WHEN in_unions THEN if(z IS NULL AND raws[place] IS NULL, '02', '00') END,
                  array_to_string([printf('%02X', ((z >> shift) & 127)::INTEGER + if((z >> shift) > 127, 128, 0))
                                   FOR shift IN range(0, 64, 7) IF (z >> shift) >= sign(shift)], ''),
                  raws[place])
           FOR z, place IN zigzags
       ], '') AS value_hex
FROM zigzagged
