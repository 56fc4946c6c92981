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
),
changes AS (
    SELECT CAST(NULL AS VARCHAR) AS "ERROR",
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_SOLD_DATE_SK') THEN json_extract_string(after, '$.SS_SOLD_DATE_SK')
                         ELSE json_extract_string(before, '$.SS_SOLD_DATE_SK') END AS BIGINT) AS SS_SOLD_DATE_SK,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_SOLD_TIME_SK') THEN json_extract_string(after, '$.SS_SOLD_TIME_SK')
                         ELSE json_extract_string(before, '$.SS_SOLD_TIME_SK') END AS BIGINT) AS SS_SOLD_TIME_SK,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_ITEM_SK') THEN json_extract_string(after, '$.SS_ITEM_SK')
                         ELSE json_extract_string(before, '$.SS_ITEM_SK') END AS BIGINT) AS SS_ITEM_SK,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_CUSTOMER_SK') THEN json_extract_string(after, '$.SS_CUSTOMER_SK')
                         ELSE json_extract_string(before, '$.SS_CUSTOMER_SK') END AS BIGINT) AS SS_CUSTOMER_SK,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_CDEMO_SK') THEN json_extract_string(after, '$.SS_CDEMO_SK')
                         ELSE json_extract_string(before, '$.SS_CDEMO_SK') END AS BIGINT) AS SS_CDEMO_SK,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_HDEMO_SK') THEN json_extract_string(after, '$.SS_HDEMO_SK')
                         ELSE json_extract_string(before, '$.SS_HDEMO_SK') END AS BIGINT) AS SS_HDEMO_SK,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_ADDR_SK') THEN json_extract_string(after, '$.SS_ADDR_SK')
                         ELSE json_extract_string(before, '$.SS_ADDR_SK') END AS BIGINT) AS SS_ADDR_SK,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_STORE_SK') THEN json_extract_string(after, '$.SS_STORE_SK')
                         ELSE json_extract_string(before, '$.SS_STORE_SK') END AS BIGINT) AS SS_STORE_SK,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_PROMO_SK') THEN json_extract_string(after, '$.SS_PROMO_SK')
                         ELSE json_extract_string(before, '$.SS_PROMO_SK') END AS BIGINT) AS SS_PROMO_SK,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_TICKET_NUMBER') THEN json_extract_string(after, '$.SS_TICKET_NUMBER')
                         ELSE json_extract_string(before, '$.SS_TICKET_NUMBER') END AS BIGINT) AS SS_TICKET_NUMBER,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_QUANTITY') THEN json_extract_string(after, '$.SS_QUANTITY')
                         ELSE json_extract_string(before, '$.SS_QUANTITY') END AS BIGINT) AS SS_QUANTITY,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_WHOLESALE_COST') THEN json_extract_string(after, '$.SS_WHOLESALE_COST')
                         ELSE json_extract_string(before, '$.SS_WHOLESALE_COST') END AS DECIMAL(38,9)) AS SS_WHOLESALE_COST,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_LIST_PRICE') THEN json_extract_string(after, '$.SS_LIST_PRICE')
                         ELSE json_extract_string(before, '$.SS_LIST_PRICE') END AS DECIMAL(38,9)) AS SS_LIST_PRICE,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_SALES_PRICE') THEN json_extract_string(after, '$.SS_SALES_PRICE')
                         ELSE json_extract_string(before, '$.SS_SALES_PRICE') END AS DECIMAL(38,9)) AS SS_SALES_PRICE,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_EXT_DISCOUNT_AMT') THEN json_extract_string(after, '$.SS_EXT_DISCOUNT_AMT')
                         ELSE json_extract_string(before, '$.SS_EXT_DISCOUNT_AMT') END AS DECIMAL(38,9)) AS SS_EXT_DISCOUNT_AMT,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_EXT_SALES_PRICE') THEN json_extract_string(after, '$.SS_EXT_SALES_PRICE')
                         ELSE json_extract_string(before, '$.SS_EXT_SALES_PRICE') END AS DECIMAL(38,9)) AS SS_EXT_SALES_PRICE,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_EXT_WHOLESALE_COST') THEN json_extract_string(after, '$.SS_EXT_WHOLESALE_COST')
                         ELSE json_extract_string(before, '$.SS_EXT_WHOLESALE_COST') END AS DECIMAL(38,9)) AS SS_EXT_WHOLESALE_COST,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_EXT_LIST_PRICE') THEN json_extract_string(after, '$.SS_EXT_LIST_PRICE')
                         ELSE json_extract_string(before, '$.SS_EXT_LIST_PRICE') END AS DECIMAL(38,9)) AS SS_EXT_LIST_PRICE,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_EXT_TAX') THEN json_extract_string(after, '$.SS_EXT_TAX')
                         ELSE json_extract_string(before, '$.SS_EXT_TAX') END AS DECIMAL(38,9)) AS SS_EXT_TAX,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_COUPON_AMT') THEN json_extract_string(after, '$.SS_COUPON_AMT')
                         ELSE json_extract_string(before, '$.SS_COUPON_AMT') END AS DECIMAL(38,9)) AS SS_COUPON_AMT,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_NET_PAID') THEN json_extract_string(after, '$.SS_NET_PAID')
                         ELSE json_extract_string(before, '$.SS_NET_PAID') END AS DECIMAL(38,9)) AS SS_NET_PAID,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_NET_PAID_INC_TAX') THEN json_extract_string(after, '$.SS_NET_PAID_INC_TAX')
                         ELSE json_extract_string(before, '$.SS_NET_PAID_INC_TAX') END AS DECIMAL(38,9)) AS SS_NET_PAID_INC_TAX,
           TRY_CAST(CASE WHEN json_exists(after, '$.SS_NET_PROFIT') THEN json_extract_string(after, '$.SS_NET_PROFIT')
                         ELSE json_extract_string(before, '$.SS_NET_PROFIT') END AS DECIMAL(38,9)) AS SS_NET_PROFIT,
           key AS MD_key, op_ts AS MD_op_ts, current_ts AS MD_current_ts, pos AS MD_pos, op_type AS MD_op_type
    FROM log
    WHERE "table" = 'CDC.STORE_SALES'
),
baseline AS (
    SELECT
           CAST(ss_sold_date_sk AS BIGINT) AS SS_SOLD_DATE_SK,
           CAST(ss_sold_time_sk AS BIGINT) AS SS_SOLD_TIME_SK,
           CAST(ss_item_sk AS BIGINT) AS SS_ITEM_SK,
           CAST(ss_customer_sk AS BIGINT) AS SS_CUSTOMER_SK,
           CAST(ss_cdemo_sk AS BIGINT) AS SS_CDEMO_SK,
           CAST(ss_hdemo_sk AS BIGINT) AS SS_HDEMO_SK,
           CAST(ss_addr_sk AS BIGINT) AS SS_ADDR_SK,
           CAST(ss_store_sk AS BIGINT) AS SS_STORE_SK,
           CAST(ss_promo_sk AS BIGINT) AS SS_PROMO_SK,
           CAST(ss_ticket_number AS BIGINT) AS SS_TICKET_NUMBER,
           CAST(ss_quantity AS BIGINT) AS SS_QUANTITY,
           CAST(ss_wholesale_cost AS DECIMAL(38,9)) AS SS_WHOLESALE_COST,
           CAST(ss_list_price AS DECIMAL(38,9)) AS SS_LIST_PRICE,
           CAST(ss_sales_price AS DECIMAL(38,9)) AS SS_SALES_PRICE,
           CAST(ss_ext_discount_amt AS DECIMAL(38,9)) AS SS_EXT_DISCOUNT_AMT,
           CAST(ss_ext_sales_price AS DECIMAL(38,9)) AS SS_EXT_SALES_PRICE,
           CAST(ss_ext_wholesale_cost AS DECIMAL(38,9)) AS SS_EXT_WHOLESALE_COST,
           CAST(ss_ext_list_price AS DECIMAL(38,9)) AS SS_EXT_LIST_PRICE,
           CAST(ss_ext_tax AS DECIMAL(38,9)) AS SS_EXT_TAX,
           CAST(ss_coupon_amt AS DECIMAL(38,9)) AS SS_COUPON_AMT,
           CAST(ss_net_paid AS DECIMAL(38,9)) AS SS_NET_PAID,
           CAST(ss_net_paid_inc_tax AS DECIMAL(38,9)) AS SS_NET_PAID_INC_TAX,
           CAST(ss_net_profit AS DECIMAL(38,9)) AS SS_NET_PROFIT,
           CAST(NULL AS VARCHAR) AS MD_key,
           TIMESTAMP '1900-01-01 00:00:00' AS MD_op_ts,
           TIMESTAMP '1900-01-01 00:00:00' AS MD_current_ts,
           '' AS MD_pos,
           'I' AS MD_op_type
    FROM store_sales
),
merged AS (
    SELECT * EXCLUDE ("ERROR") FROM changes WHERE "ERROR" IS NULL
    UNION ALL
    SELECT * FROM baseline
)
SELECT * EXCLUDE ("ERROR") FROM changes
WHERE "ERROR" IS NULL AND MD_op_ts > TIMESTAMP '2024-03-01 00:00:00' AND MD_op_ts <= TIMESTAMP '2024-03-08 00:00:00'
