WITH RECURSIVE links AS (SELECT DISTINCT gid, hid FROM res_groups_implied_rel),
paths(gid, hid, hops) AS (
  SELECT gid, hid, 1 FROM links
  UNION
  SELECT p.gid, l.hid, p.hops + 1 FROM paths p JOIN links l ON p.hid = l.gid
  WHERE p.hops < (SELECT count(*) FROM links))
SELECT gid AS group_id, min(hops) AS cycle_length FROM paths WHERE gid = hid GROUP BY gid
