-- The payment-terms cascade against the hand-written payment rule on the same later items.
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
  SELECT 1 AS level, [coalesce(SOLDTOPARTY, ''), coalesce(SALESDOCUMENTTYPE, '')]::VARCHAR[] AS k, CUSTOMERPAYMENTTERMS AS v FROM fit WHERE TRUE
  UNION ALL SELECT 2 AS level, [coalesce(SOLDTOPARTY, '')]::VARCHAR[] AS k, CUSTOMERPAYMENTTERMS AS v FROM fit WHERE TRUE
  UNION ALL SELECT 3 AS level, [coalesce(SALESDOCUMENTTYPE, ''), coalesce(SALESORGANIZATION, '')]::VARCHAR[] AS k, CUSTOMERPAYMENTTERMS AS v FROM fit WHERE TRUE
  UNION ALL SELECT 4 AS level, [coalesce(SALESORGANIZATION, '')]::VARCHAR[] AS k, CUSTOMERPAYMENTTERMS AS v FROM fit WHERE TRUE
  UNION ALL SELECT 5 AS level, []::VARCHAR[] AS k, CUSTOMERPAYMENTTERMS AS v FROM fit
),
cnt AS (SELECT level, k, v, count(*) AS n FROM lv GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY level, k ORDER BY n DESC, v ASC NULLS LAST) AS rn,
         sum(n) OVER (PARTITION BY level, k) AS total
  FROM cnt
),
model AS (SELECT level, k, v, n AS support, total FROM ranked WHERE rn = 1 AND n >= CASE level WHEN 1 THEN 3 WHEN 2 THEN 2 WHEN 3 THEN 1 WHEN 4 THEN 1 ELSE 1 END),
probes AS (
  SELECT SALESDOCUMENT, SALESDOCUMENTITEM, 1 AS probe_level, 1 AS level, [coalesce(SOLDTOPARTY, ''), coalesce(SALESDOCUMENTTYPE, '')]::VARCHAR[] AS k, FALSE AS skip_empty FROM test WHERE TRUE
  UNION ALL SELECT SALESDOCUMENT, SALESDOCUMENTITEM, 2 AS probe_level, 2 AS level, [coalesce(SOLDTOPARTY, '')]::VARCHAR[] AS k, FALSE AS skip_empty FROM test WHERE TRUE
  UNION ALL SELECT SALESDOCUMENT, SALESDOCUMENTITEM, 3 AS probe_level, 3 AS level, [coalesce(SALESDOCUMENTTYPE, ''), coalesce(SALESORGANIZATION, '')]::VARCHAR[] AS k, FALSE AS skip_empty FROM test WHERE TRUE
  UNION ALL SELECT SALESDOCUMENT, SALESDOCUMENTITEM, 4 AS probe_level, 4 AS level, [coalesce(SALESORGANIZATION, '')]::VARCHAR[] AS k, FALSE AS skip_empty FROM test WHERE TRUE
  UNION ALL SELECT SALESDOCUMENT, SALESDOCUMENTITEM, 5 AS probe_level, 5 AS level, []::VARCHAR[] AS k, FALSE AS skip_empty FROM test
),
hits AS (
  SELECT p.SALESDOCUMENT, p.SALESDOCUMENTITEM, min(p.probe_level) AS hit_level
  FROM probes p JOIN model m ON m.level = p.level AND m.k = p.k
  WHERE NOT (p.skip_empty AND m.v IS NOT DISTINCT FROM '')
  GROUP BY ALL
),
first_pred AS (
  SELECT t.SALESDOCUMENT, t.SALESDOCUMENTITEM, t.CUSTOMERPAYMENTTERMS AS actual, m.v AS prediction,
         CAST(h.hit_level AS INTEGER) AS hit_level, m.support, CAST(m.total AS BIGINT) AS total
  FROM test t
  LEFT JOIN hits h USING (SALESDOCUMENT, SALESDOCUMENTITEM)
  LEFT JOIN probes p ON p.SALESDOCUMENT = t.SALESDOCUMENT AND p.SALESDOCUMENTITEM = t.SALESDOCUMENTITEM
                    AND p.probe_level = h.hit_level
  LEFT JOIN model m ON m.level = p.level AND m.k = p.k
),
rule_input AS (SELECT *, CASE WHEN CUSTOMERGROUP IS NOT NULL AND CUSTOMERGROUP <> '' THEN CUSTOMERGROUP ELSE ADDITIONALCUSTOMERGROUP1 END AS cg,
             CASE WHEN regexp_full_match(trim(NETAMOUNT), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(NETAMOUNT) AS DOUBLE) ELSE 0.0 END AS amount FROM test),
second_pred AS (
  SELECT SALESDOCUMENT, SALESDOCUMENTITEM,
    CASE WHEN COUNTRY IN ('DE', 'AT', 'CH') THEN '1000' WHEN COUNTRY IN ('US', 'CA') THEN '2000'
         WHEN COUNTRY IN ('GB', 'FR', 'IT', 'ES') THEN '3000' WHEN COUNTRY IN ('CN', 'JP', 'KR') THEN '4000' ELSE '1000' END AS rule_org,
    CASE WHEN SALESORGANIZATION = '1000' THEN CASE WHEN cg IN ('01', '02') THEN '100' ELSE '110' END
         WHEN SALESORGANIZATION = '2000' THEN '200' ELSE '100' END AS rule_group,
    CASE WHEN TOTALCREDITCHECKSTATUS IN ('B', 'R') THEN 'Z001' WHEN amount > 100000 THEN 'Z002'
         WHEN amount > 10000 THEN 'Z003' ELSE 'Z004' END AS rule_pay
  FROM rule_input
),
both_preds AS (
  SELECT t.CUSTOMERPAYMENTTERMS AS truth, f.prediction AS first, s.rule_pay AS second
  FROM test t
  JOIN first_pred f USING (SALESDOCUMENT, SALESDOCUMENTITEM)
  JOIN second_pred s USING (SALESDOCUMENT, SALESDOCUMENTITEM)
),
flags AS (
  SELECT (first = truth) IS TRUE AS r1, (second = truth) IS TRUE AS r2,
         first IS NOT NULL AS c1, (first = second) IS TRUE AS agree
  FROM both_preds
)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE r1)::DOUBLE / count(*) AS first_accuracy,
       count(*) FILTER (WHERE r2)::DOUBLE / count(*) AS second_accuracy,
       count(*) FILTER (WHERE r1 AND NOT r2) AS first_only,
       count(*) FILTER (WHERE r2 AND NOT r1) AS second_only,
       count(*) FILTER (WHERE c1)::DOUBLE / count(*) AS first_coverage,
       count(*) FILTER (WHERE agree)::DOUBLE / count(*) AS agreement
FROM flags
