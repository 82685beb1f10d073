"""DuckDB SQL equivalents of the ``queries.pages`` queries that do not require an HTML parser."""

CLASSIFY_PAGE_URLS = """
SELECT source, page_id,
       CASE WHEN regexp_matches(url, '(?i)shop_admin|/dashboard') THEN 'admin'
            WHEN regexp_matches(url, '(?i)two_factor') THEN 'two_factor'
            WHEN url ILIKE '%/login%' THEN 'login' ELSE 'other' END AS page_class,
       coalesce(url ILIKE '%login%', false) AS login_redirect
FROM (SELECT 'detail_pages' AS source, page_id, url FROM detail_pages
      UNION SELECT 'list_pages', page_id, url FROM list_pages)
"""
