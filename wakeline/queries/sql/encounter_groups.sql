WITH RECURSIVE meetings AS @rendezvous, links AS (
    SELECT mmsi_a AS mmsi, mmsi_b AS partner FROM meetings UNION SELECT mmsi_b, mmsi_a FROM meetings
), reachable AS (
    SELECT mmsi, partner FROM links
    UNION
    SELECT r.mmsi, l.partner FROM reachable r JOIN links l ON l.mmsi = r.partner
)
SELECT mmsi, min(partner) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.mmsi = r.mmsi) AS partners
FROM reachable r GROUP BY mmsi
