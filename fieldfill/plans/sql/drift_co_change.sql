-- Among customers that drifted on sales group, how many also changed each other field.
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
  SELECT 'train' AS period, SOLDTOPARTY AS e, 'CUSTOMERPAYMENTTERMS' AS field, CUSTOMERPAYMENTTERMS AS v FROM train
  UNION ALL SELECT 'train' AS period, SOLDTOPARTY AS e, 'SALESGROUP' AS field, SALESGROUP AS v FROM train
  UNION ALL SELECT 'train' AS period, SOLDTOPARTY AS e, 'HEADERINCOTERMSCLASSIFICATION' AS field, HEADERINCOTERMSCLASSIFICATION AS v FROM train
  UNION ALL SELECT 'train' AS period, SOLDTOPARTY AS e, 'ITEMINCOTERMSCLASSIFICATION' AS field, ITEMINCOTERMSCLASSIFICATION AS v FROM train
  UNION ALL SELECT 'train' AS period, SOLDTOPARTY AS e, 'SHIPPINGCONDITION' AS field, SHIPPINGCONDITION AS v FROM train
  UNION ALL SELECT 'train' AS period, SOLDTOPARTY AS e, 'SHIPPINGPOINT' AS field, SHIPPINGPOINT AS v FROM train
  UNION ALL SELECT 'train' AS period, SOLDTOPARTY AS e, 'PLANT' AS field, PLANT AS v FROM train
  UNION ALL SELECT 'train' AS period, SOLDTOPARTY AS e, 'SALESOFFICE' AS field, SALESOFFICE AS v FROM train
  UNION ALL SELECT 'test' AS period, SOLDTOPARTY AS e, 'CUSTOMERPAYMENTTERMS' AS field, CUSTOMERPAYMENTTERMS AS v FROM test
  UNION ALL SELECT 'test' AS period, SOLDTOPARTY AS e, 'SALESGROUP' AS field, SALESGROUP AS v FROM test
  UNION ALL SELECT 'test' AS period, SOLDTOPARTY AS e, 'HEADERINCOTERMSCLASSIFICATION' AS field, HEADERINCOTERMSCLASSIFICATION AS v FROM test
  UNION ALL SELECT 'test' AS period, SOLDTOPARTY AS e, 'ITEMINCOTERMSCLASSIFICATION' AS field, ITEMINCOTERMSCLASSIFICATION AS v FROM test
  UNION ALL SELECT 'test' AS period, SOLDTOPARTY AS e, 'SHIPPINGCONDITION' AS field, SHIPPINGCONDITION AS v FROM test
  UNION ALL SELECT 'test' AS period, SOLDTOPARTY AS e, 'SHIPPINGPOINT' AS field, SHIPPINGPOINT AS v FROM test
  UNION ALL SELECT 'test' AS period, SOLDTOPARTY AS e, 'PLANT' AS field, PLANT AS v FROM test
  UNION ALL SELECT 'test' AS period, SOLDTOPARTY AS e, 'SALESOFFICE' AS field, SALESOFFICE AS v FROM test
  UNION ALL SELECT 'train' AS period, SOLDTOPARTY AS e, 'SALESORGANIZATION' AS field, SALESORGANIZATION AS v FROM train
  UNION ALL SELECT 'train' AS period, SOLDTOPARTY AS e, 'SALESDOCUMENTTYPE' AS field, SALESDOCUMENTTYPE AS v FROM train
  UNION ALL SELECT 'train' AS period, SOLDTOPARTY AS e, 'DISTRIBUTIONCHANNEL' AS field, DISTRIBUTIONCHANNEL AS v FROM train
  UNION ALL SELECT 'train' AS period, SOLDTOPARTY AS e, 'ORGANIZATIONDIVISION' AS field, ORGANIZATIONDIVISION AS v FROM train
  UNION ALL SELECT 'test' AS period, SOLDTOPARTY AS e, 'SALESORGANIZATION' AS field, SALESORGANIZATION AS v FROM test
  UNION ALL SELECT 'test' AS period, SOLDTOPARTY AS e, 'SALESDOCUMENTTYPE' AS field, SALESDOCUMENTTYPE AS v FROM test
  UNION ALL SELECT 'test' AS period, SOLDTOPARTY AS e, 'DISTRIBUTIONCHANNEL' AS field, DISTRIBUTIONCHANNEL AS v FROM test
  UNION ALL SELECT 'test' AS period, SOLDTOPARTY AS e, 'ORGANIZATIONDIVISION' AS field, ORGANIZATIONDIVISION AS v FROM test
),
ent AS (SELECT DISTINCT period, e FROM long),
cnt AS (SELECT period, e, field, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL),
md AS (SELECT period, e, field, v FROM (
         SELECT *, row_number() OVER (PARTITION BY period, e, field ORDER BY n DESC, v ASC) AS rn FROM cnt) WHERE rn = 1),
both_e AS (SELECT e FROM ent WHERE period = 'train' INTERSECT SELECT e FROM ent WHERE period = 'test'),
flags AS (
  SELECT f.field, b.e, o.v AS old_mode, n.v AS new_mode
  FROM both_e b CROSS JOIN (SELECT DISTINCT field FROM long) f
  LEFT JOIN md o ON o.period = 'train' AND o.e = b.e AND o.field = f.field
  LEFT JOIN md n ON n.period = 'test' AND n.e = b.e AND n.field = f.field
),
drifted AS (
  SELECT e FROM flags
  WHERE field = 'SALESGROUP' AND old_mode IS NOT NULL AND new_mode IS NOT NULL AND old_mode <> new_mode
),
per AS (
  SELECT n.field,
         count(d.e) FILTER (WHERE f.old_mode IS NOT NULL AND f.new_mode IS NOT NULL AND f.old_mode <> f.new_mode) AS changed,
         count(d.e) FILTER (WHERE f.old_mode IS NOT NULL AND f.new_mode IS NOT NULL AND f.old_mode = f.new_mode) AS stayed
  FROM (SELECT DISTINCT field FROM long WHERE field <> 'SALESGROUP') n
  LEFT JOIN flags f ON f.field = n.field
  LEFT JOIN drifted d ON d.e = f.e
  GROUP BY n.field
)
SELECT field, (SELECT count(*) FROM drifted) AS drifted_entities, changed, stayed,
       CASE WHEN changed + stayed = 0 THEN NULL ELSE changed::DOUBLE / (changed + stayed) END AS changed_share
FROM per
