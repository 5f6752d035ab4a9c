"""Graph analysis of the station network defined by the timetable."""
