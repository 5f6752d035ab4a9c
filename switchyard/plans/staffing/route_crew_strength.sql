SELECT route_id, crew_id, departure_time,
       (SELECT count(DISTINCT inn) FROM staff WHERE crew_id = r.crew_id)
       + (SELECT count(DISTINCT change_id) FROM staff_changes
          WHERE new_crew_id = crew_id AND op IN ('INSERT', 'UPDATE') AND changed_at <= departure_time)
       - (SELECT count(DISTINCT change_id) FROM staff_changes
          WHERE old_crew_id = crew_id AND op IN ('DELETE', 'UPDATE') AND changed_at <= departure_time)
       AS crew_size
FROM (SELECT DISTINCT * FROM routes) r
WHERE crew_id IS NOT NULL AND departure_time IS NOT NULL
