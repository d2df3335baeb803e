WITH rec AS (
    SELECT "partition", "offset", "timestamp" AS append_ts, "key", "value", try(decode("value")) AS txt
    FROM transaction_log
),
obj AS (
    SELECT *, coalesce(CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS ok FROM rec
),
payload AS (
    SELECT "partition", "offset", append_ts, "key", "value", txt, ok,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(txt, '$.transaction_id') END END AS transaction_id,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.timestamp') = 'VARCHAR' THEN json_extract_string(txt, '$.timestamp') END END AS timestamp,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.user_id') = 'VARCHAR' THEN json_extract_string(txt, '$.user_id') END END AS user_id,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.user_name') = 'VARCHAR' THEN json_extract_string(txt, '$.user_name') END END AS user_name,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.product_id') = 'VARCHAR' THEN json_extract_string(txt, '$.product_id') END END AS product_id,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(txt, '$.amount') AS DOUBLE) END END AS amount,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.currency') = 'VARCHAR' THEN json_extract_string(txt, '$.currency') END END AS currency,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.transaction_type') = 'VARCHAR' THEN json_extract_string(txt, '$.transaction_type') END END AS transaction_type,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.status') = 'VARCHAR' THEN json_extract_string(txt, '$.status') END END AS status,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.location') = 'OBJECT' THEN struct_pack(city := CASE WHEN ok THEN CASE WHEN json_type(txt, '$.location.city') = 'VARCHAR' THEN json_extract_string(txt, '$.location.city') END END, country := CASE WHEN ok THEN CASE WHEN json_type(txt, '$.location.country') = 'VARCHAR' THEN json_extract_string(txt, '$.location.country') END END) END END AS location,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.payment_method') = 'VARCHAR' THEN json_extract_string(txt, '$.payment_method') END END AS payment_method,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.product_category') = 'VARCHAR' THEN json_extract_string(txt, '$.product_category') END END AS product_category,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(txt, '$.quantity') AS INTEGER) END END AS quantity,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.shipping_address') = 'OBJECT' THEN struct_pack(street := CASE WHEN ok THEN CASE WHEN json_type(txt, '$.shipping_address.street') = 'VARCHAR' THEN json_extract_string(txt, '$.shipping_address.street') END END, zip := CASE WHEN ok THEN CASE WHEN json_type(txt, '$.shipping_address.zip') = 'VARCHAR' THEN json_extract_string(txt, '$.shipping_address.zip') END END, city := CASE WHEN ok THEN CASE WHEN json_type(txt, '$.shipping_address.city') = 'VARCHAR' THEN json_extract_string(txt, '$.shipping_address.city') END END, country := CASE WHEN ok THEN CASE WHEN json_type(txt, '$.shipping_address.country') = 'VARCHAR' THEN json_extract_string(txt, '$.shipping_address.country') END END) END END AS shipping_address,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.device_info') = 'OBJECT' THEN struct_pack(os := CASE WHEN ok THEN CASE WHEN json_type(txt, '$.device_info.os') = 'VARCHAR' THEN json_extract_string(txt, '$.device_info.os') END END, browser := CASE WHEN ok THEN CASE WHEN json_type(txt, '$.device_info.browser') = 'VARCHAR' THEN json_extract_string(txt, '$.device_info.browser') END END, ip_address := CASE WHEN ok THEN CASE WHEN json_type(txt, '$.device_info.ip_address') = 'VARCHAR' THEN json_extract_string(txt, '$.device_info.ip_address') END END) END END AS device_info,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.customer_rating') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(txt, '$.customer_rating') AS INTEGER) END END AS customer_rating,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.discount_code') = 'VARCHAR' THEN json_extract_string(txt, '$.discount_code') END END AS discount_code,
           CASE WHEN ok THEN CASE WHEN json_type(txt, '$.tax_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(txt, '$.tax_amount') AS DOUBLE) END END AS tax_amount
    FROM obj
),
decoded AS (
    SELECT *, year(timezone('UTC', ts)) AS annee, CASE WHEN year(timezone('UTC', ts)) >= 1920 AND year(timezone('UTC', ts)) < 1950 THEN '1920-1950' WHEN year(timezone('UTC', ts)) >= 1950 AND year(timezone('UTC', ts)) < 1980 THEN '1950-1980' WHEN year(timezone('UTC', ts)) >= 1980 AND year(timezone('UTC', ts)) < 2010 THEN '1980-2010' WHEN year(timezone('UTC', ts)) >= 2010 AND year(timezone('UTC', ts)) < 2040 THEN '2010-2040' ELSE 'inconnue' END AS periode_30_ans
    FROM (SELECT *, CASE WHEN regexp_matches("timestamp", '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$', 1) || 'T' || CASE WHEN regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$', 2) = '' THEN '00:00' ELSE regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$', 2) END || CASE WHEN regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$', 3) = '' THEN ':00' ELSE regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$', 3) END || CASE WHEN regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$', 4) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$', 4) END AS TIMESTAMPTZ) END AS ts FROM payload) p
)
SELECT transaction_id, ts AS "timestamp", user_id, user_name, product_id, amount, currency, transaction_type, status, location, payment_method, product_category, quantity, shipping_address, device_info, customer_rating, discount_code, tax_amount, annee, periode_30_ans FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY append_ts, "partition", "offset") AS rn
    FROM decoded WHERE transaction_id IS NOT NULL
) x WHERE rn = 1
