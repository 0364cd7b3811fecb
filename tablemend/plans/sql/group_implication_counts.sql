WITH RECURSIVE links AS (SELECT DISTINCT gid, hid FROM res_groups_implied_rel),
paths(gid, hid, hops) AS (
  SELECT gid, hid, 1 FROM links
  UNION
  SELECT p.gid, l.hid, p.hops + 1 FROM paths p JOIN links l ON p.hid = l.gid
  WHERE p.hops < (SELECT count(*) FROM links)),
reach AS (SELECT DISTINCT gid, hid FROM paths WHERE gid <> hid),
groups AS (SELECT gid AS g FROM links UNION SELECT hid FROM links)
SELECT g AS group_id,
       (SELECT count(*) FROM links WHERE gid = g) AS direct,
       (SELECT count(*) FROM reach WHERE gid = g) AS total,
       (SELECT count(*) FROM reach WHERE hid = g) AS implied_by
FROM groups
