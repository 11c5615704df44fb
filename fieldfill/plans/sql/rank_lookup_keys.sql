-- In-sample accuracy of single-column payment-terms lookups.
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
  SELECT 'SOLDTOPARTY' AS col, SOLDTOPARTY AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE SOLDTOPARTY IS NOT NULL
  UNION ALL SELECT 'SHIPTOPARTY' AS col, SHIPTOPARTY AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE SHIPTOPARTY IS NOT NULL
  UNION ALL SELECT 'SALESDOCUMENTTYPE' AS col, SALESDOCUMENTTYPE AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE SALESDOCUMENTTYPE IS NOT NULL
  UNION ALL SELECT 'SALESORGANIZATION' AS col, SALESORGANIZATION AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE SALESORGANIZATION IS NOT NULL
  UNION ALL SELECT 'DISTRIBUTIONCHANNEL' AS col, DISTRIBUTIONCHANNEL AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE DISTRIBUTIONCHANNEL IS NOT NULL
  UNION ALL SELECT 'ORGANIZATIONDIVISION' AS col, ORGANIZATIONDIVISION AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE ORGANIZATIONDIVISION IS NOT NULL
  UNION ALL SELECT 'SHIPPINGCONDITION' AS col, SHIPPINGCONDITION AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE SHIPPINGCONDITION IS NOT NULL
  UNION ALL SELECT 'SHIPPINGPOINT' AS col, SHIPPINGPOINT AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE SHIPPINGPOINT IS NOT NULL
  UNION ALL SELECT 'PLANT' AS col, PLANT AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE PLANT IS NOT NULL
  UNION ALL SELECT 'SALESOFFICE' AS col, SALESOFFICE AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE SALESOFFICE IS NOT NULL
  UNION ALL SELECT 'COUNTRY' AS col, COUNTRY AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE COUNTRY IS NOT NULL
  UNION ALL SELECT 'CUSTOMERGROUP' AS col, CUSTOMERGROUP AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE CUSTOMERGROUP IS NOT NULL
  UNION ALL SELECT 'TOTALCREDITCHECKSTATUS' AS col, TOTALCREDITCHECKSTATUS AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE TOTALCREDITCHECKSTATUS IS NOT NULL
  UNION ALL SELECT 'TRANSACTIONCURRENCY' AS col, TRANSACTIONCURRENCY AS k, CUSTOMERPAYMENTTERMS AS t FROM train WHERE TRANSACTIONCURRENCY IS NOT NULL
),
cnt AS (SELECT col, k, t, count(*) AS n FROM long GROUP BY ALL),
per AS (SELECT col, k, max(n) AS best, sum(n) AS rows FROM cnt GROUP BY ALL),
agg AS (SELECT col, count(*) AS unique_keys, CAST(sum(best) AS BIGINT) AS correct, CAST(sum(rows) AS BIGINT) AS total FROM per GROUP BY col),
names AS (SELECT unnest(['SOLDTOPARTY', 'SHIPTOPARTY', 'SALESDOCUMENTTYPE', 'SALESORGANIZATION', 'DISTRIBUTIONCHANNEL', 'ORGANIZATIONDIVISION', 'SHIPPINGCONDITION', 'SHIPPINGPOINT', 'PLANT', 'SALESOFFICE', 'COUNTRY', 'CUSTOMERGROUP', 'TOTALCREDITCHECKSTATUS', 'TRANSACTIONCURRENCY']) AS col)
SELECT n.col AS lookup_column, coalesce(unique_keys, 0) AS unique_keys, coalesce(correct, 0) AS correct_predictions,
       coalesce(total, 0) AS total_rows, 100.0 * correct / total AS accuracy_pct
FROM names n LEFT JOIN agg USING (col)
