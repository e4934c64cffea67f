-- uses: draft_polluted_categories, populated_container_categories
-- uses: populated_disambiguation_categories, linked_orphans
-- uses: patrol_redirects, unreview_unearned_autopatrols, accept_unchanged_pending
-- uses: fix_stub_names, disable_draft_categories, release_closed_cases, reset_sandbox_pages
-- uses: send_due_reminders
SELECT 'draft_polluted_categories' AS job, 'report' AS kind, count(*) AS result_rows, 1 AS effects
FROM draft_polluted_categories
UNION ALL SELECT 'populated_container_categories', 'report', count(*), 1
FROM populated_container_categories
UNION ALL SELECT 'populated_disambiguation_categories', 'report', count(*), 1
FROM populated_disambiguation_categories
UNION ALL SELECT 'linked_orphans', 'report', count(*), 1
FROM linked_orphans
UNION ALL SELECT 'patrol_redirects', 'actions', count(*), count(*)
FROM patrol_redirects
UNION ALL SELECT 'unreview_unearned_autopatrols', 'actions', count(*), count(*)
FROM unreview_unearned_autopatrols
UNION ALL SELECT 'accept_unchanged_pending', 'actions', count(*), count(*)
FROM accept_unchanged_pending
UNION ALL SELECT 'fix_stub_names', 'edits', count(*), count(*) FILTER (changed)
FROM fix_stub_names
UNION ALL SELECT 'disable_draft_categories', 'edits', count(*), count(*) FILTER (changed)
FROM disable_draft_categories
UNION ALL SELECT 'release_closed_cases', 'edits', count(*), count(*) FILTER (changed)
FROM release_closed_cases
UNION ALL SELECT 'reset_sandbox_pages', 'edits', count(*), count(*) FILTER (changed)
FROM reset_sandbox_pages
UNION ALL SELECT 'send_due_reminders', 'messages', count(*), count(*)
FROM send_due_reminders
