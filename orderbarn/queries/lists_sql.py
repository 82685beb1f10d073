"""DuckDB SQL equivalents of the queries in ``queries.lists`` that need no HTML parsing or NFKC normalisation."""

APPEND_SCRAPED_ROWS = """
SELECT DISTINCT row_id, user_id, platform, coalesce(order_id, '') AS order_id,
       coalesce(customer, '') AS customer_name, coalesce(total, '') AS total, job_id, order_date, status
FROM scraped_rows
"""
