WITH parsed AS (
    SELECT key, value, feed_partition, feed_offset, arrival_ts,
           CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS v
    FROM image_feed
),
checked AS (
    SELECT *,
           coalesce(v IS NOT NULL AND json_type(v) = 'OBJECT'
                    AND len(json_keys(v)) = len(list_distinct(json_keys(v))), false) AS is_obj
    FROM parsed
),
fields AS (
    SELECT *,
           CASE WHEN is_obj THEN json_extract_string(v, '$.table') END AS t_table,
           CASE WHEN is_obj THEN json_extract_string(v, '$.op_type') END AS t_op_type,
           CASE WHEN is_obj THEN json_extract_string(v, '$.op_ts') END AS t_op_ts,
           CASE WHEN is_obj THEN json_extract_string(v, '$.current_ts') END AS t_current_ts,
           CASE WHEN is_obj THEN json_extract_string(v, '$.pos') END AS t_pos,
           CASE WHEN is_obj THEN json_type(v, '$.before') END AS k_before,
           CASE WHEN is_obj THEN json_type(v, '$.after') END AS k_after
    FROM checked
),
judged AS (
    SELECT *,
           is_obj AND t_table IS NOT NULL AND t_op_type IS NOT NULL AND t_pos IS NOT NULL
           AND coalesce(regexp_full_match(t_op_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}')
                        AND try_strptime(t_op_ts, '%Y-%m-%d %H:%M:%S.%f') IS NOT NULL, false)
           AND coalesce(regexp_full_match(t_current_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}')
                        AND try_strptime(t_current_ts, '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL, false)
           AND coalesce(k_before, 'NULL') IN ('OBJECT', 'NULL')
           AND coalesce(k_after, 'NULL') IN ('OBJECT', 'NULL') AS accepted
    FROM fields
),
log AS (
    SELECT key,
           strptime(t_op_ts, '%Y-%m-%d %H:%M:%S.%f') AS op_ts,
           strptime(t_current_ts, '%Y-%m-%dT%H:%M:%S.%f') AS current_ts,
           t_pos AS pos,
           CASE WHEN k_before = 'OBJECT' THEN json_extract(v, '$.before')::VARCHAR END AS before,
           t_table AS "table",
           t_op_type AS op_type,
           CASE WHEN k_after = 'OBJECT' THEN json_extract(v, '$.after')::VARCHAR END AS after,
           feed_partition, feed_offset, arrival_ts
    FROM judged
    WHERE accepted
)
SELECT key, value, 'rejected' AS error FROM judged WHERE NOT accepted
