-- Every event once for each of the thirty windows that hold it.
SELECT mid, uid, evid, itemid, ts, (floor(ts / 10000)::BIGINT + unnest(range(1, 31))) * 10000 AS window_end
FROM usable_events
