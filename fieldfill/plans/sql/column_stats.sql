-- Rows, distinct values, NULLs and most frequent value of each text column.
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
long AS (
  SELECT 'all' AS period, 'SALESDOCUMENT' AS field, SALESDOCUMENT AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'SALESDOCUMENTITEM' AS field, SALESDOCUMENTITEM AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'SOLDTOPARTY' AS field, SOLDTOPARTY AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'SHIPTOPARTY' AS field, SHIPTOPARTY AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'SALESDOCUMENTTYPE' AS field, SALESDOCUMENTTYPE AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'SALESORGANIZATION' AS field, SALESORGANIZATION AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'DISTRIBUTIONCHANNEL' AS field, DISTRIBUTIONCHANNEL AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'ORGANIZATIONDIVISION' AS field, ORGANIZATIONDIVISION AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'CUSTOMERPAYMENTTERMS' AS field, CUSTOMERPAYMENTTERMS AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'SALESGROUP' AS field, SALESGROUP AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'HEADERINCOTERMSCLASSIFICATION' AS field, HEADERINCOTERMSCLASSIFICATION AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'ITEMINCOTERMSCLASSIFICATION' AS field, ITEMINCOTERMSCLASSIFICATION AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'SHIPPINGCONDITION' AS field, SHIPPINGCONDITION AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'SHIPPINGPOINT' AS field, SHIPPINGPOINT AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'PLANT' AS field, PLANT AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'SALESOFFICE' AS field, SALESOFFICE AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'COUNTRY' AS field, COUNTRY AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'CUSTOMERGROUP' AS field, CUSTOMERGROUP AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'ADDITIONALCUSTOMERGROUP1' AS field, ADDITIONALCUSTOMERGROUP1 AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'TOTALCREDITCHECKSTATUS' AS field, TOTALCREDITCHECKSTATUS AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'TRANSACTIONCURRENCY' AS field, TRANSACTIONCURRENCY AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'NETAMOUNT' AS field, NETAMOUNT AS v FROM clean
  UNION ALL SELECT 'all' AS period, 'ITEMDESCRIPTION' AS field, ITEMDESCRIPTION AS v FROM clean
),
cnt AS (SELECT field, v, count(*) AS n FROM long GROUP BY ALL),
best AS (SELECT field, v FROM (SELECT *, row_number() OVER (PARTITION BY field ORDER BY n DESC, v ASC) AS rn
                               FROM cnt WHERE v IS NOT NULL) WHERE rn = 1)
SELECT c.field AS column_name, CAST(sum(n) AS BIGINT) AS total, count(v) AS unique_values,
       CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_count,
       (SELECT b.v FROM best b WHERE b.field = c.field) AS mode_value
FROM cnt c GROUP BY c.field
