-- uses: feed_saves
SELECT rev_id, page_id, origin, strlen(text) AS text_bytes, sha256(text) AS digest
FROM (
    SELECT rev_id, rev_page AS page_id, 'snapshot' AS origin, rev_text AS text FROM revision
    UNION ALL (
        SELECT DISTINCT ON (rc_this_oldid) rc_this_oldid, rc_cur_id, 'feed', rc_text
        FROM feed_saves ANTI JOIN revision ON rev_id = rc_this_oldid
        WHERE rc_this_oldid IS NOT NULL
        ORDER BY rc_this_oldid, rc_id
    )
)
