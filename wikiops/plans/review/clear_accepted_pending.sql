SELECT page_id, stable_revid, revid, diff_size, polled_at,
       CASE WHEN diff_size IS DISTINCT FROM 0 THEN 'size'
            WHEN accepted.rev_text IS NULL OR waiting.rev_text IS NULL THEN 'unreadable'
            WHEN accepted.rev_text <> waiting.rev_text THEN 'text' END AS held_because
FROM (SELECT DISTINCT ON (page_id) * FROM pending_changes ORDER BY page_id, polled_at DESC)
LEFT JOIN revision AS accepted ON accepted.rev_id = stable_revid
LEFT JOIN revision AS waiting ON waiting.rev_id = revid
WHERE held_because IS NOT NULL
