SELECT DISTINCT mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts FROM usable_events
