SELECT DISTINCT mid, uid FROM usable_events WHERE evid = 'coupon' AND uid IS NOT NULL
