SELECT wiki_page.*, rev_text AS page_text
FROM wiki_page LEFT JOIN revision ON rev_id = page_latest
