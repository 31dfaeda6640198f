-- Contacts without identity, coarsened until few of them are in small groups.
WITH contacts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, accountid, lower(trim(isdeleted)) AS isdeleted,
      coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) AS created, row_number() OVER (
      PARTITION BY id
      ORDER BY coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST,
        coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST) AS rn
    FROM object_contact
  ) WHERE rn = 1
),
accounts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, billingcity, subscription__c, row_number() OVER (
      PARTITION BY id
      ORDER BY coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST,
        coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST) AS rn
    FROM object_account
  ) WHERE rn = 1
),
cases AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, contactid, row_number() OVER (
      PARTITION BY id
      ORDER BY coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST,
        coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST) AS rn
    FROM object_case
  ) WHERE rn = 1
),
traits AS (
  SELECT c.id, a.billingcity AS city, a.subscription__c AS subscription, c.created,
    (SELECT count(*) FROM cases k WHERE k.contactid = c.id) AS cases
  FROM contacts c LEFT JOIN accounts a ON a.id = c.accountid
  WHERE coalesce(c.isdeleted NOT IN ('true', 't', 'y', 'yes', '1'), true)
),
coarse AS (
  SELECT l.level, hc.hide AS hide_city, hs.hide AS hide_subscription, cases,
    CASE WHEN hc.hide THEN '*' ELSE city END AS city,
    CASE WHEN hs.hide THEN '*' ELSE subscription END AS subscription,
    CASE l.level WHEN 0 THEN strftime(created, '%Y-%m') WHEN 1 THEN year(created) || '-Q' || quarter(created)
      WHEN 2 THEN year(created)::VARCHAR ELSE '*' END AS created_period
  FROM traits, range(4) l(level), (VALUES (false), (true)) hc(hide), (VALUES (false), (true)) hs(hide)
),
sized AS (
  SELECT *, count(*) OVER (PARTITION BY level, hide_city, hide_subscription, city, subscription, created_period) AS size
  FROM coarse
),
chosen AS (
  SELECT level, hide_city, hide_subscription FROM sized
  GROUP BY ALL
  HAVING count(*) FILTER (WHERE size < 10) * 20 <= count(*)
  ORDER BY count(DISTINCT (coalesce(city, '~'), coalesce(subscription, '~'), created_period)) FILTER (WHERE size >= 10) DESC,
    count(*) FILTER (WHERE size < 10), level, hide_city, hide_subscription
  LIMIT 1
)
SELECT city, subscription, created_period, cases
FROM sized JOIN chosen USING (level, hide_city, hide_subscription)
WHERE size >= 10
