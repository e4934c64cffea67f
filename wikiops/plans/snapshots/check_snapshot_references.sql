WITH known(kind, id) AS (
    SELECT 'page', page_id FROM wiki_page
    UNION SELECT 'revision', rev_id FROM revision
    UNION SELECT 'target', lt_id FROM linktarget
    UNION SELECT 'actor', actor_id FROM actor
), mentioned(source_column, kind, ids) AS (
    SELECT 'rev_page', 'page', list(rev_page) FROM revision
    UNION ALL SELECT 'cl_from', 'page', list(cl_from) FROM categorylinks
    UNION ALL SELECT 'pl_from', 'page', list(pl_from) FROM pagelinks
    UNION ALL SELECT 'tl_from', 'page', list(tl_from) FROM templatelinks
    UNION ALL SELECT 'ptrp_page_id', 'page', list(ptrp_page_id) FROM pagetriage_page
    UNION ALL SELECT 'page_id', 'page', list(page_id) FROM pending_changes
    UNION ALL SELECT 'page_latest', 'revision', list(page_latest) FROM wiki_page
    UNION ALL SELECT 'rev_parent_id', 'revision', list(rev_parent_id) FROM revision
    UNION ALL SELECT 'stable_revid', 'revision', list(stable_revid) FROM pending_changes
    UNION ALL SELECT 'revid', 'revision', list(revid) FROM pending_changes
    UNION ALL SELECT 'pl_target_id', 'target', list(pl_target_id) FROM pagelinks
    UNION ALL SELECT 'rev_actor', 'actor', list(rev_actor) FROM revision
), mentions AS (
    SELECT source_column, kind, unnest(list_append(ids, NULL)) AS id FROM mentioned
)
SELECT source_column,
       count(mentions.id) AS checked,
       count(mentions.id) FILTER (known.id IS NULL) AS dangling,
       count(DISTINCT mentions.id) FILTER (known.id IS NULL) AS dangling_ids
FROM mentions LEFT JOIN known ON known.kind = mentions.kind AND known.id = mentions.id
GROUP BY source_column
