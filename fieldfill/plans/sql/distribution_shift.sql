-- L1 distance between the periods' value shares of each field.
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
  SELECT 'train' AS period, 'CUSTOMERPAYMENTTERMS' AS field, CUSTOMERPAYMENTTERMS AS v FROM train
  UNION ALL SELECT 'train' AS period, 'SALESGROUP' AS field, SALESGROUP AS v FROM train
  UNION ALL SELECT 'train' AS period, 'HEADERINCOTERMSCLASSIFICATION' AS field, HEADERINCOTERMSCLASSIFICATION AS v FROM train
  UNION ALL SELECT 'train' AS period, 'ITEMINCOTERMSCLASSIFICATION' AS field, ITEMINCOTERMSCLASSIFICATION AS v FROM train
  UNION ALL SELECT 'train' AS period, 'SHIPPINGCONDITION' AS field, SHIPPINGCONDITION AS v FROM train
  UNION ALL SELECT 'train' AS period, 'SHIPPINGPOINT' AS field, SHIPPINGPOINT AS v FROM train
  UNION ALL SELECT 'train' AS period, 'PLANT' AS field, PLANT AS v FROM train
  UNION ALL SELECT 'train' AS period, 'SALESOFFICE' AS field, SALESOFFICE AS v FROM train
  UNION ALL SELECT 'test' AS period, 'CUSTOMERPAYMENTTERMS' AS field, CUSTOMERPAYMENTTERMS AS v FROM test
  UNION ALL SELECT 'test' AS period, 'SALESGROUP' AS field, SALESGROUP AS v FROM test
  UNION ALL SELECT 'test' AS period, 'HEADERINCOTERMSCLASSIFICATION' AS field, HEADERINCOTERMSCLASSIFICATION AS v FROM test
  UNION ALL SELECT 'test' AS period, 'ITEMINCOTERMSCLASSIFICATION' AS field, ITEMINCOTERMSCLASSIFICATION AS v FROM test
  UNION ALL SELECT 'test' AS period, 'SHIPPINGCONDITION' AS field, SHIPPINGCONDITION AS v FROM test
  UNION ALL SELECT 'test' AS period, 'SHIPPINGPOINT' AS field, SHIPPINGPOINT AS v FROM test
  UNION ALL SELECT 'test' AS period, 'PLANT' AS field, PLANT AS v FROM test
  UNION ALL SELECT 'test' AS period, 'SALESOFFICE' AS field, SALESOFFICE AS v FROM test
),
cnt AS (SELECT period, field, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL),
sh AS (SELECT *, n / sum(n) OVER (PARTITION BY period, field) AS s FROM cnt),
a AS (SELECT * FROM sh WHERE period = 'train'),
b AS (SELECT * FROM sh WHERE period = 'test'),
j AS (SELECT coalesce(a.field, b.field) AS field, coalesce(a.v, b.v) AS v, a.n AS n_train, b.n AS n_test,
             coalesce(a.s, 0) AS s_train, coalesce(b.s, 0) AS s_test
      FROM a FULL OUTER JOIN b ON a.field = b.field AND a.v = b.v)
SELECT field, sum(abs(s_train - s_test)) AS l1, sum(abs(s_train - s_test)) / 2 AS half_l1 FROM j GROUP BY field
