"""Default reporting periods for the built-in queries."""

VIEWING_MONTH = "202204"
SEARCH_MONTHS = ("202206", "202207")
