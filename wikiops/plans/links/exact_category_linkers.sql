-- uses: page_links
-- The true counts that approx_category_linkers estimates.
SELECT cl_to AS category, count(DISTINCT dst) AS linked_members, count(DISTINCT src) AS linkers
FROM categorylinks JOIN page_links ON dst = cl_from
GROUP BY cl_to
