"""Jobs that process submitted spreadsheets."""
