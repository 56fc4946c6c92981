WITH instants AS (SELECT DISTINCT taken_at FROM address_snapshots),
pairs AS (SELECT lag(taken_at) OVER (ORDER BY taken_at) AS old_at, taken_at AS new_at FROM instants),
o AS (SELECT p.new_at, s.* FROM address_snapshots s JOIN pairs p ON s.taken_at = p.old_at),
n AS (SELECT p.new_at, s.* FROM address_snapshots s JOIN pairs p ON s.taken_at = p.new_at WHERE p.old_at IS NOT NULL)
SELECT 'retail.customer_address' AS "table",
       CASE WHEN o.ca_address_sk IS NULL THEN 'I' WHEN n.ca_address_sk IS NULL THEN 'D' ELSE 'U' END AS op_type,
       coalesce(n.new_at, o.new_at) AS op_ts,
       coalesce(n.ca_address_sk, o.ca_address_sk) AS ca_address_sk,
       CASE WHEN o.ca_address_sk IS NOT NULL THEN to_json(struct_pack(ca_address_sk := o.ca_address_sk, ca_address_id := o.ca_address_id, ca_street_number := o.ca_street_number, ca_street_name := o.ca_street_name, ca_street_type := o.ca_street_type, ca_suite_number := o.ca_suite_number, ca_city := o.ca_city, ca_county := o.ca_county, ca_state := o.ca_state, ca_zip := o.ca_zip, ca_country := o.ca_country, ca_gmt_offset := o.ca_gmt_offset, ca_location_type := o.ca_location_type))::VARCHAR END AS before,
       CASE WHEN n.ca_address_sk IS NOT NULL THEN to_json(struct_pack(ca_address_sk := n.ca_address_sk, ca_address_id := n.ca_address_id, ca_street_number := n.ca_street_number, ca_street_name := n.ca_street_name, ca_street_type := n.ca_street_type, ca_suite_number := n.ca_suite_number, ca_city := n.ca_city, ca_county := n.ca_county, ca_state := n.ca_state, ca_zip := n.ca_zip, ca_country := n.ca_country, ca_gmt_offset := n.ca_gmt_offset, ca_location_type := n.ca_location_type))::VARCHAR END AS after
FROM o FULL OUTER JOIN n ON o.new_at = n.new_at AND o.ca_address_sk = n.ca_address_sk
WHERE o.ca_address_sk IS NULL OR n.ca_address_sk IS NULL
   OR NOT (o.ca_address_sk IS NOT DISTINCT FROM n.ca_address_sk AND o.ca_address_id IS NOT DISTINCT FROM n.ca_address_id AND o.ca_street_number IS NOT DISTINCT FROM n.ca_street_number AND o.ca_street_name IS NOT DISTINCT FROM n.ca_street_name AND o.ca_street_type IS NOT DISTINCT FROM n.ca_street_type AND o.ca_suite_number IS NOT DISTINCT FROM n.ca_suite_number AND o.ca_city IS NOT DISTINCT FROM n.ca_city AND o.ca_county IS NOT DISTINCT FROM n.ca_county AND o.ca_state IS NOT DISTINCT FROM n.ca_state AND o.ca_zip IS NOT DISTINCT FROM n.ca_zip AND o.ca_country IS NOT DISTINCT FROM n.ca_country AND o.ca_gmt_offset IS NOT DISTINCT FROM n.ca_gmt_offset AND o.ca_location_type IS NOT DISTINCT FROM n.ca_location_type)
