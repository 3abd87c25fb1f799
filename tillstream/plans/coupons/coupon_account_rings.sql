-- Every device takes the smallest label that it shares an account with, until none changes.
WITH RECURSIVE rings(mid, ring_id) USING KEY (mid) AS (
    SELECT DISTINCT mid, mid FROM claim_links
    UNION ALL
    SELECT link.mid, min(offer.ring_id)
    FROM (SELECT uid, min(ring_id) AS ring_id FROM rings JOIN claim_links USING (mid) GROUP BY uid) offer
    JOIN claim_links link USING (uid)
    JOIN recurring.rings held ON held.mid = link.mid AND offer.ring_id < held.ring_id
    GROUP BY link.mid
), members AS (
    SELECT 'device' AS kind, mid AS member, ring_id FROM rings
    UNION
    SELECT 'account', uid, ring_id FROM rings JOIN claim_links USING (mid)
)
SELECT *, count(*) FILTER (kind = 'device') OVER (PARTITION BY ring_id) AS ring_devices,
       count(*) FILTER (kind = 'account') OVER (PARTITION BY ring_id) AS ring_accounts
FROM members
