SELECT * FROM change_events WHERE age = 1 AND NOT gone
