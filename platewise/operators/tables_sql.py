"""Check SQL (DuckDB dialect) for the table-writing jobs, used to check them."""

from __future__ import annotations

# The ratings table as stored: every given row, typed.
WRITE_RATINGS = "SELECT CAST(order_id AS BIGINT) AS order_id, CAST(rating AS INTEGER) AS rating FROM ratings"
