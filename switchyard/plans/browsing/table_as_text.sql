SELECT COLUMNS(*)::VARCHAR FROM routes
