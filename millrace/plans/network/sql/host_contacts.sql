SELECT DISTINCT ip_src AS src, ip_dst AS dst, port_dst FROM flow_records WHERE ip_src <> '' AND ip_dst <> ''
