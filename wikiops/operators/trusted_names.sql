-- uses: extract_trusted_lists
SELECT DISTINCT entry AS user_name
FROM extract_trusted_lists JOIN wiki_page ON rev_id = page_latest
WHERE page_namespace = 4 AND page_title = 'New_pages_patrol/Redirect_autopatrol_list'
