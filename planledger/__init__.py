"""Spark jobs for managing changes to benefit-plan incentive settings.

Spreadsheets of requested settings are validated and converted to builds (change sets with old and
new values). Builds are deployed to live tables, audited, and can be rolled back if nothing drifted.
"""

__version__ = "0.1.0"
