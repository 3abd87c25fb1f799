SELECT * FROM event_logs WHERE mid IS NOT NULL AND evid IS NOT NULL AND ts IS NOT NULL
