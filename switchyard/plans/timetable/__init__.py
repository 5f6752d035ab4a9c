"""Jobs that maintain and analyse the timetable of routes and stops."""
