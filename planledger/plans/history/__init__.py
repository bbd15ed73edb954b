"""Jobs that report on build history."""
