-- One current, stripped row per document item.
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
test AS (SELECT * FROM clean WHERE CREATIONTIMESTAMP >= TIMESTAMP '2022-01-01')
SELECT * FROM clean
