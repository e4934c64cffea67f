-- uses: patrol_redirects, unreview_unearned_autopatrols
WITH actions AS (
    SELECT page_id, 'patrol' AS action_taken, 1 AS status, reason FROM patrol_redirects
    UNION
    SELECT page_id, 'unreview', 0, NULL FROM unreview_unearned_autopatrols
)
SELECT ptrp_page_id AS page_id, ptrp_reviewed AS reviewed_before,
       coalesce(status, ptrp_reviewed) AS reviewed_after, action_taken, reason
FROM pagetriage_page LEFT JOIN actions ON actions.page_id = ptrp_page_id
