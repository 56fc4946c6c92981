SELECT ca_address_sk, ca_address_id, ca_street_number, ca_street_name, ca_street_type, ca_suite_number, ca_city, ca_county, ca_state, ca_zip, ca_country, ca_gmt_offset, ca_location_type FROM address_snapshots WHERE taken_at = TIMESTAMPTZ '2024-02-29 23:00:00+00'
