-- Header-Incoterms model table: kept entries of every level plus the default row.
WITH stripped AS (
  SELECT * REPLACE (
    regexp_replace(SALESDOCUMENT, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS SALESDOCUMENT,
    regexp_replace(SALESDOCUMENTITEM, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS SALESDOCUMENTITEM,
    regexp_replace(SOLDTOPARTY, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS SOLDTOPARTY,
    regexp_replace(SHIPTOPARTY, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS SHIPTOPARTY,
    regexp_replace(SALESDOCUMENTTYPE, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS SALESDOCUMENTTYPE,
    regexp_replace(SALESORGANIZATION, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS SALESORGANIZATION,
    regexp_replace(DISTRIBUTIONCHANNEL, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DISTRIBUTIONCHANNEL,
    regexp_replace(ORGANIZATIONDIVISION, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS ORGANIZATIONDIVISION,
    regexp_replace(CUSTOMERPAYMENTTERMS, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS CUSTOMERPAYMENTTERMS,
    regexp_replace(SALESGROUP, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS SALESGROUP,
    regexp_replace(HEADERINCOTERMSCLASSIFICATION, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS HEADERINCOTERMSCLASSIFICATION,
    regexp_replace(ITEMINCOTERMSCLASSIFICATION, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS ITEMINCOTERMSCLASSIFICATION,
    regexp_replace(SHIPPINGCONDITION, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS SHIPPINGCONDITION,
    regexp_replace(SHIPPINGPOINT, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS SHIPPINGPOINT,
    regexp_replace(PLANT, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS PLANT,
    regexp_replace(SALESOFFICE, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS SALESOFFICE,
    regexp_replace(COUNTRY, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS COUNTRY,
    regexp_replace(CUSTOMERGROUP, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS CUSTOMERGROUP,
    regexp_replace(ADDITIONALCUSTOMERGROUP1, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS ADDITIONALCUSTOMERGROUP1,
    regexp_replace(TOTALCREDITCHECKSTATUS, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS TOTALCREDITCHECKSTATUS,
    regexp_replace(TRANSACTIONCURRENCY, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS TRANSACTIONCURRENCY)
  FROM order_items
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY SALESDOCUMENT, SALESDOCUMENTITEM ORDER BY LOADED_AT DESC) AS rn
    FROM stripped)
  WHERE rn = 1
),
train AS (SELECT * FROM clean WHERE CREATIONTIMESTAMP < TIMESTAMP '2022-01-01'),
test AS (SELECT * FROM clean WHERE CREATIONTIMESTAMP >= TIMESTAMP '2022-01-01'),
fit AS (SELECT * FROM train WHERE TRUE),
lv AS (
  SELECT 1 AS level, [coalesce(SOLDTOPARTY, ''), coalesce(SALESDOCUMENTTYPE, ''), coalesce(SALESORGANIZATION, ''), coalesce(SHIPPINGCONDITION, '')]::VARCHAR[] AS k, HEADERINCOTERMSCLASSIFICATION AS v FROM fit WHERE TRUE
  UNION ALL SELECT 2 AS level, [coalesce(SOLDTOPARTY, ''), coalesce(SALESDOCUMENTTYPE, ''), coalesce(SALESORGANIZATION, '')]::VARCHAR[] AS k, HEADERINCOTERMSCLASSIFICATION AS v FROM fit WHERE TRUE
  UNION ALL SELECT 3 AS level, [coalesce(SHIPTOPARTY, ''), coalesce(SALESDOCUMENTTYPE, ''), coalesce(SALESORGANIZATION, '')]::VARCHAR[] AS k, HEADERINCOTERMSCLASSIFICATION AS v FROM fit WHERE TRUE
  UNION ALL SELECT 4 AS level, [coalesce(SOLDTOPARTY, ''), coalesce(SHIPPINGCONDITION, '')]::VARCHAR[] AS k, HEADERINCOTERMSCLASSIFICATION AS v FROM fit WHERE TRUE
  UNION ALL SELECT 5 AS level, [coalesce(SOLDTOPARTY, '')]::VARCHAR[] AS k, HEADERINCOTERMSCLASSIFICATION AS v FROM fit WHERE TRUE
  UNION ALL SELECT 6 AS level, [coalesce(SHIPTOPARTY, '')]::VARCHAR[] AS k, HEADERINCOTERMSCLASSIFICATION AS v FROM fit WHERE TRUE
  UNION ALL SELECT 7 AS level, [coalesce(SALESDOCUMENTTYPE, ''), coalesce(SALESORGANIZATION, ''), coalesce(SHIPPINGCONDITION, '')]::VARCHAR[] AS k, HEADERINCOTERMSCLASSIFICATION AS v FROM fit WHERE TRUE
  UNION ALL SELECT 8 AS level, [coalesce(SALESDOCUMENTTYPE, ''), coalesce(SALESORGANIZATION, '')]::VARCHAR[] AS k, HEADERINCOTERMSCLASSIFICATION AS v FROM fit WHERE TRUE
  UNION ALL SELECT 9 AS level, [coalesce(SALESORGANIZATION, '')]::VARCHAR[] AS k, HEADERINCOTERMSCLASSIFICATION AS v FROM fit WHERE TRUE
  UNION ALL SELECT 10 AS level, []::VARCHAR[] AS k, HEADERINCOTERMSCLASSIFICATION AS v FROM fit
),
cnt AS (SELECT level, k, v, count(*) AS n FROM lv GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY level, k ORDER BY n DESC, v ASC NULLS LAST) AS rn,
         sum(n) OVER (PARTITION BY level, k) AS total
  FROM cnt
),
model AS (SELECT level, k, v, n AS support, total FROM ranked WHERE rn = 1 AND n >= CASE level WHEN 1 THEN 5 WHEN 2 THEN 3 WHEN 3 THEN 3 WHEN 4 THEN 3 WHEN 5 THEN 2 WHEN 6 THEN 2 WHEN 7 THEN 1 WHEN 8 THEN 1 WHEN 9 THEN 1 ELSE 1 END)
SELECT CAST(level AS INTEGER) AS level, k AS key, v AS value, support, CAST(total AS BIGINT) AS total FROM model
