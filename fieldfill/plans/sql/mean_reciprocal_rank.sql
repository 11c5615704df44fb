-- Mean reciprocal rank of the true payment terms among three candidates drawn from the cascade levels.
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
lv AS (
  SELECT 1 AS level, [coalesce(SOLDTOPARTY, ''), coalesce(SALESDOCUMENTTYPE, '')]::VARCHAR[] AS k, CUSTOMERPAYMENTTERMS AS v FROM train
  UNION ALL SELECT 2, [coalesce(SOLDTOPARTY, '')]::VARCHAR[], CUSTOMERPAYMENTTERMS FROM train
  UNION ALL SELECT 3, [coalesce(SALESDOCUMENTTYPE, ''), coalesce(SALESORGANIZATION, '')]::VARCHAR[], CUSTOMERPAYMENTTERMS FROM train
  UNION ALL SELECT 4, [coalesce(SALESORGANIZATION, '')]::VARCHAR[], CUSTOMERPAYMENTTERMS FROM train
  UNION ALL SELECT 5, []::VARCHAR[], CUSTOMERPAYMENTTERMS FROM train
),
cnt AS (SELECT level, k, v, count(*) AS n FROM lv GROUP BY ALL),
-- A key is kept when its winner (NULL counted as a value) reaches the level's support.
kept AS (
  SELECT level, k FROM (
    SELECT *, row_number() OVER (PARTITION BY level, k ORDER BY n DESC, v ASC NULLS LAST) AS rn FROM cnt)
  WHERE rn = 1 AND n >= CASE level WHEN 1 THEN 3 WHEN 2 THEN 2 ELSE 1 END
),
-- Top three non-NULL values of every key, by count, ties to the smallest text.
tops AS (
  SELECT level, k, v, r FROM (
    SELECT *, row_number() OVER (PARTITION BY level, k ORDER BY n DESC, v ASC) AS r FROM cnt WHERE v IS NOT NULL)
  WHERE r <= 3
),
probes AS (
  SELECT SALESDOCUMENT, SALESDOCUMENTITEM, 1 AS level, [coalesce(SOLDTOPARTY, ''), coalesce(SALESDOCUMENTTYPE, '')]::VARCHAR[] AS k FROM test
  UNION ALL SELECT SALESDOCUMENT, SALESDOCUMENTITEM, 2, [coalesce(SOLDTOPARTY, '')]::VARCHAR[] FROM test
  UNION ALL SELECT SALESDOCUMENT, SALESDOCUMENTITEM, 3, [coalesce(SALESDOCUMENTTYPE, ''), coalesce(SALESORGANIZATION, '')]::VARCHAR[] FROM test
  UNION ALL SELECT SALESDOCUMENT, SALESDOCUMENTITEM, 4, [coalesce(SALESORGANIZATION, '')]::VARCHAR[] FROM test
  UNION ALL SELECT SALESDOCUMENT, SALESDOCUMENTITEM, 5, []::VARCHAR[] FROM test
),
-- Candidates in level order then rank; a repeated value keeps its first place.
cands AS (
  SELECT p.SALESDOCUMENT, p.SALESDOCUMENTITEM, t.v, min(p.level * 100 + t.r) AS ord
  FROM probes p JOIN tops t ON t.level = p.level AND t.k = p.k
  WHERE p.level = 5 OR EXISTS (SELECT 1 FROM kept WHERE kept.level = p.level AND kept.k = p.k)
  GROUP BY ALL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY SALESDOCUMENT, SALESDOCUMENTITEM ORDER BY ord) AS position FROM cands
),
per_row AS (
  SELECT t.SALESDOCUMENT, t.SALESDOCUMENTITEM,
         coalesce(max(CASE WHEN p.position <= 3 AND p.v = t.CUSTOMERPAYMENTTERMS THEN 1.0::DOUBLE / p.position END), 0.0) AS rr,
         max(CASE WHEN p.position = 1 AND p.v = t.CUSTOMERPAYMENTTERMS THEN 1.0 ELSE 0.0 END)::DOUBLE AS hit1
  FROM test t LEFT JOIN placed p USING (SALESDOCUMENT, SALESDOCUMENTITEM)
  GROUP BY ALL
)
SELECT count(*) AS rows, avg(rr) AS mrr, avg(hit1) AS hit_at_1 FROM per_row
