-- uses: triaged_redirects, extract_trusted_lists, trusted_names
WITH versions AS (
    SELECT revision.*
    FROM revision JOIN wiki_page ON page_id = rev_page
    WHERE page_namespace = 4 AND page_title = 'New_pages_patrol/Redirect_autopatrol_list'
), saves AS (
    SELECT page_id, user_name, saved.rev_timestamp AS saved_at,
           (SELECT rev_id FROM versions
            WHERE rev_timestamp <= saved.rev_timestamp
            ORDER BY rev_timestamp DESC, rev_id DESC LIMIT 1) AS list_rev_id
    FROM triaged_redirects
    JOIN wiki_page USING (page_id)
    JOIN revision AS saved ON saved.rev_id = page_latest
), compared AS (
    SELECT *,
           EXISTS (FROM extract_trusted_lists WHERE rev_id = list_rev_id AND entry = user_name)
               AS trusted_then,
           user_name IN (FROM trusted_names) AS trusted_now
    FROM saves
)
SELECT * FROM compared WHERE trusted_then OR trusted_now
